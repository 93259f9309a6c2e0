"""Readers for job inputs. Each input may be a Parquet path, a CSV path or a DataFrame.

Regardless of format, inputs are checked for required columns and conformed to their declared schema.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)

from panelcast.functions.numbers import finite, parse_id, parse_number
from panelcast.functions.text import normalize_name
from panelcast.operators.ranking import add_row_number
from panelcast.sources import folders
from panelcast.sources.csv_files import list_extra_headers, read_csv_by_header
from panelcast.sources.slug_paths import SLUG_FOLDER, slug_in_path
from panelcast.sources.tables import (
    AMOUNT_COLUMNS,
    SCHEMAS,
    StationSources,
    read_station_reports,
    read_table,
    get_table_path,
)

Source = str | DataFrame

# Maps column names to the alternative headers used in files.
HEADER_ALIASES = {
    "obs_date": "date",
    "province": "province/state",
    "week_start": "week",
}
PANEL_KEYS = ("obs_date", "location_id", "city_id")
_WEATHER_KEYS = ("obs_date", "city_id")

_STATION_OVERRIDES_SCHEMA = {"city_name": "string", "station_id": "bigint"}
_WEEKLY_SCHEMA = {
    "location_id": "bigint",
    "week_start": "date",
    "true_weekly": "double",
    "pred_weekly": "double",
    "n_days": "bigint",
    "true_avg_per_day": "double",
    "pred_avg_per_day": "double",
    "is_partial_week": "boolean",
}


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns in ``schema``, matching by normalized header. Missing optional columns are null.

    A missing ``row_id`` is generated from the read order.
    """
    fields_by_header = {
        _normalize_header(name): (name, dtype) for name, dtype in reversed(df.dtypes)
    }
    source_fields = {
        name: next(
            (
                fields_by_header[h]
                for h in _get_header_aliases(name)
                if h in fields_by_header
            ),
            None,
        )
        for name in schema
    }
    if missing := [name for name in required if source_fields[name] is None]:
        raise ValueError(
            f"Required columns are missing: {', '.join(missing)}. Found {df.columns}."
        )

    def cast_column(name: str) -> Column:
        if source_fields[name] is None:
            return (
                monotonically_increasing_id()
                if name == "row_id"
                else lit(None).cast(schema[name])
            )
        source_name, dtype = source_fields[name]
        if dtype == "string" and schema[name] in ("double", "bigint"):
            return (parse_number if schema[name] == "double" else parse_id)(
                f"`{source_name}`"
            )
        return expr(f"try_cast(`{source_name}` AS {schema[name]})")

    return df.select(*(cast_column(name).alias(name) for name in schema))


def read_panel(
    spark: SparkSession,
    source: Source,
    required: Sequence[str] = PANEL_KEYS + AMOUNT_COLUMNS,
) -> DataFrame:
    """Read a panel export, leaving the amount columns unparsed."""
    return _read_source(spark, source, "panel", SCHEMAS["daily_panel"], required)


def read_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Read city weather records, raising an error if the input is empty."""
    if isinstance(source, str) and not _is_parquet(spark, source):
        weather = read_weather_folder(spark, source).drop("file_city")
    else:
        weather = _read_source(
            spark, source, "weather", SCHEMAS["city_weather"], _WEATHER_KEYS
        )
    if weather.isEmpty():
        raise ValueError("There is no weather at all.")
    return weather


def read_weather_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read per-city weather files, adding a ``file_city`` column derived from the file path.

    The folder contains either ``weather_<city>.csv`` files or the partition directories written by the
    weather job. Measure columns are optional; files without a date or city ID column are logged and skipped.
    """
    folders.require_exists(spark, folder, "weather folder")
    file_pattern = "*.csv" if has_published_weather(spark, folder) else "weather_*.csv"
    schema = {**SCHEMAS["city_weather"], "file_city": "string"}
    raw_df = _read_csv(
        spark,
        folder,
        SCHEMAS["city_weather"],
        _WEATHER_KEYS,
        file_pattern,
        skip_unreadable=True,
    )
    city_columns = {
        "file_city": slug_in_path(col("file_path")),
        "city": normalize_name(expr("coalesce(city, '')")),
    }
    return conform_to_schema(raw_df.withColumns(city_columns), schema)


def has_published_weather(spark: SparkSession, folder: str) -> bool:
    if not folders.count_glob_matches(spark, f"{folder}/{SLUG_FOLDER}=*"):
        return False
    # Named files with very long slugs also use partition directories, but only Spark writes part files.
    return bool(
        folders.count_glob_matches(
            spark, f"{folder}/{{_SUCCESS,{SLUG_FOLDER}=*/part-*}}"
        )
    )


def read_cities(spark: SparkSession, source: Source) -> DataFrame:
    return _read_source(
        spark, source, "city list", SCHEMAS["cities"], ("city_id", "city_name")
    )


def read_station_overrides(spark: SparkSession, source: Source) -> DataFrame:
    """Read the manual station overrides, keyed by city name."""
    return _read_source(
        spark,
        source,
        "list of pinned stations",
        _STATION_OVERRIDES_SCHEMA,
        ("station_id", "city_name"),
    )


def read_weekly_predictions(
    spark: SparkSession, source: Source, extra_required: Sequence[str] = ()
) -> DataFrame:
    """Read the weekly actuals and predictions written by the training and scoring jobs."""
    required = ("location_id", "true_weekly", "pred_weekly", *extra_required)
    return _read_source(spark, source, "weekly table", _WEEKLY_SCHEMA, required)


def read_weekly_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a table keyed by location and week, normalizing headers and parsing all non-key columns as numbers."""
    folders.require_exists(spark, path, "weekly table")
    key_schema = {name: _WEEKLY_SCHEMA[name] for name in ("location_id", "week_start")}
    key_aliases = {name: _get_header_aliases(name) for name in key_schema}
    # Headers may contain any character, so measure columns use numbered placeholder names until they are parsed.
    if _is_parquet(spark, path):
        raw_df = spark.read.parquet(path)
        raw_df = raw_df.toDF(*map(_normalize_header, raw_df.columns))
        measure_headers = {
            f"measure_{n}": name
            for n, name in enumerate(
                sorted(set(raw_df.columns).difference(*key_aliases.values()))
            )
        }
        raw_df = raw_df.withColumnsRenamed(
            {header: name for name, header in measure_headers.items()}
        )
    else:
        measure_headers = {
            f"measure_{n}": name
            for n, name in enumerate(list_extra_headers(spark, path, key_aliases))
        }
        raw_df = read_csv_by_header(
            spark,
            path,
            key_aliases | {name: (header,) for name, header in measure_headers.items()},
            list(key_schema),
        )
    weekly_df = conform_to_schema(
        raw_df, key_schema | dict.fromkeys(measure_headers, "double"), list(key_schema)
    )
    return weekly_df.select(
        *key_schema,
        *(finite(name).alias(header) for name, header in measure_headers.items()),
    )


def read_shifts(spark: SparkSession, source: Source) -> DataFrame:
    return _read_source(
        spark, source, "shifts table", SCHEMAS["shifts"], list(SCHEMAS["shifts"])
    )


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read downloaded ``<station_id>_<year>.csv`` files as a reports table. Newer files get a higher ``report_id``."""
    path_pattern = r"/(\d+)_(\d{4})\.csv$"
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).filter(
        col("path").rlike(path_pattern)
    )
    report_ids = add_row_number(
        files.select("modificationTime", "path"),
        ["modificationTime", "path"],
        "report_id",
    )
    return files.join(report_ids, "path").select(
        "report_id",
        parse_id(regexp_extract("path", path_pattern, 1)).alias("station_id"),
        regexp_extract("path", path_pattern, 2).cast("int").alias("report_year"),
        expr("make_valid_utf8(string(content)) AS payload"),
    )


def read_station_sources(
    spark: SparkSession, data_dir: str, cities: Source | None = None
) -> StationSources:
    """Read the source tables used to build city weather. ``cities`` overrides the city list in ``data_dir``.

    If the reports table is missing, fall back to the downloaded files under ``station_reports``.
    """
    downloads_dir = f"{data_dir}/station_reports"
    use_downloads = folders.exists(spark, downloads_dir) and not folders.exists(
        spark, get_table_path(data_dir, "station_reports")
    )
    return StationSources(
        read_cities(
            spark, get_table_path(data_dir, "cities") if cities is None else cities
        ),
        read_table(spark, data_dir, "gazetteer"),
        read_table(spark, data_dir, "station_listings"),
        read_table(spark, data_dir, "station_catalog"),
        (
            read_report_files(spark, downloads_dir)
            if use_downloads
            else read_station_reports(spark, data_dir)
        ),
    )


def _read_source(
    spark: SparkSession,
    source: Source,
    description: str,
    schema: Mapping[str, str],
    required: Sequence[str],
) -> DataFrame:
    if isinstance(source, str):
        folders.require_exists(spark, source, description)
        is_parquet = _is_parquet(spark, source)
        source = (
            spark.read.parquet(source)
            if is_parquet
            else _read_csv(spark, source, schema, required)
        )
    return conform_to_schema(source, schema, required)


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    required: Sequence[str],
    file_pattern: str = "*",
    skip_unreadable: bool = False,
) -> DataFrame:
    aliases = {name: _get_header_aliases(name) for name in schema}
    raw_df = read_csv_by_header(
        spark, path, aliases, required, file_pattern, skip_unreadable
    )
    if "row_id" in schema:
        return raw_df.withColumn("row_id", coalesce(parse_id("row_id"), "line_order"))
    return raw_df


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or (
        folders.find_first_data_file(spark, path) or ""
    ).endswith(".parquet")


def _normalize_header(header: str) -> str:
    return header.strip().lower().replace(" ", "_")


def _get_header_aliases(column: str) -> tuple[str, ...]:
    return (HEADER_ALIASES[column], column) if column in HEADER_ALIASES else (column,)
