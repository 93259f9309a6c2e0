"""Parse downloaded station reports, each a CSV payload with its own header, into daily weather.

Each report is one row. Array functions tokenize it, validate it and map it to the common schema within that
row, so payloads are never shuffled for parsing and a malformed report does not affect the others.
"""

import math
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    broadcast,
    col,
    count,
    exists,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from panelcast.functions import expand_struct_once
from panelcast.functions.dates import DateRange, leading_date
from panelcast.functions.errors import EPSILON
from panelcast.functions.numbers import parse_number
from panelcast.functions.text import (
    NOT_SPACE,
    contains_any,
    has_open_quote,
    split_csv_line,
)
from panelcast.sources.tables import MEASURES

WEATHER_PERIOD = DateRange(date(2024, 1, 1), date(2025, 12, 31))
# A station needs more than this many numeric readings to be valid.
MIN_VALID_CELLS = 200
MAX_BROADCAST_REPORTS = 2_000_000

STATION_YEAR_KEYS = ["station_id", "report_year"]
_REPORTS_PER_TASK = 2000
_REPORT_KEYS = ["report_id", *STATION_YEAR_KEYS]
_LAYOUT_COLUMNS = [
    "is_long",
    "labels",
    *(f"{name}_at" for name in ("date", "metric", "value", *MEASURES)),
]

# Maps a lower-cased column or metric ``name`` to a measure. The first matching rule applies.
_MEASURE_FROM_NAME_SQL = """CASE
    WHEN name LIKE '%temp%' AND name LIKE '%max%' THEN 'temp_max'
    WHEN name LIKE '%temp%' AND name LIKE '%min%' THEN 'temp_min'
    WHEN name LIKE '%temp%' AND (name LIKE '%mean%' OR name LIKE '%avg%') THEN 'temp_mean'
    WHEN name LIKE '%precip%' AND (name LIKE '%mm%' OR name = 'precip') THEN 'precip_mm'
END"""
# Header keywords that identify a column of weather readings of any kind.
_WEATHER_KEYWORDS = ("temp", "precip", "rain", "snow")
_IS_HEADER_SQL = (
    "contains(line, ',') AND (contains(line, 'Date') OR contains(line, 'DATE'))"
)
_LAYOUT_FILTERS = {"wide": "NOT is_long", "long": "is_long", "any": "true"}


def get_latest_report_ids(
    reports: DataFrame, period: DateRange = WEATHER_PERIOD
) -> DataFrame:
    """Return the highest ``report_id`` per station and year in ``period``, without reading payloads."""
    in_period = reports.filter(period.has_year("report_year"))
    return in_period.groupBy(*STATION_YEAR_KEYS).agg(
        F.max("report_id").alias("report_id")
    )


def get_latest_reports(
    reports: DataFrame,
    period: DateRange = WEATHER_PERIOD,
    stations: DataFrame | None = None,
    by_id: bool = False,
) -> DataFrame:
    """Return the latest report, even if malformed, per station and year in ``period``, for ``stations`` if given.

    The latest IDs come from the key columns alone. Up to ``MAX_BROADCAST_REPORTS``, they are broadcast to avoid
    shuffling or sorting payloads. ``by_id`` repartitions the result into bounded partitions for per-report aggregation.
    """
    latest_ids = get_latest_report_ids(reports, period)
    if stations is not None:
        latest_ids = latest_ids.join(stations, "station_id", "left_semi")
    in_period = reports.filter(period.has_year("report_year"))
    n_reports = in_period.count()
    n_partitions = max(
        reports.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_reports / _REPORTS_PER_TASK),
    )
    if n_reports > MAX_BROADCAST_REPORTS:
        return in_period.repartition(n_partitions, "report_id").join(
            latest_ids, "report_id", "left_semi"
        )
    latest_reports = in_period.join(broadcast(latest_ids), "report_id", "left_semi")
    return (
        latest_reports.repartition(n_partitions, "report_id")
        if by_id
        else latest_reports
    )


def parse_report_cells(reports: DataFrame) -> DataFrame:
    """Return one row per non-empty field of each well-formed report, with its position and column header."""
    return (
        _tokenize_reports(reports)
        .selectExpr(
            *_REPORT_KEYS, "header", "posexplode(records) AS (row_index, record)"
        )
        .selectExpr(
            *_REPORT_KEYS,
            "header",
            "row_index",
            "posexplode(record) AS (col_index, cell)",
        )
        .filter("cell <> ''")
        .selectExpr(
            "report_id",
            "row_index + 1 AS row_no",
            "col_index + 1 AS col_no",
            *STATION_YEAR_KEYS,
            "header[col_index] AS header",
            "cell",
        )
    )


def parse_report_days(
    reports: DataFrame, layout: Literal["wide", "long", "any"] = "any"
) -> DataFrame:
    """Return one row per report and valid date, with the four measures.

    A *wide* report has a column per measure, and the first record per date is kept. A *long* report has
    the columns 'metric' and 'value', and duplicate readings for a date are averaged.
    """
    records = _add_column_indexes(_tokenize_reports(reports)).selectExpr(
        *_REPORT_KEYS,
        *_LAYOUT_COLUMNS,
        f"posexplode(if({_LAYOUT_FILTERS[layout]}, records, NULL)) AS (row_index, record)",
    )

    def parse_measure(name: str) -> Column:
        long_index_sql = (
            f"if(get(record, metric_at) = get(labels, {name}_at), value_at, NULL)"
        )
        return parse_number(
            expr(f"get(record, if(is_long, {long_index_sql}, {name}_at))")
        ).alias(name)

    return (
        records.filter("NOT is_long OR get(record, metric_at) <> ''")
        .select(
            *_REPORT_KEYS,
            "is_long",
            "row_index",
            _parse_record_date(col("record")).alias("obs_date"),
            *map(parse_measure, MEASURES),
        )
        .filter("obs_date IS NOT NULL")
        .groupBy("report_id", "obs_date", *STATION_YEAR_KEYS)
        .agg(
            *(
                expr(
                    f"if(any(is_long), avg({name}), min_by({name}, row_index)) AS {name}"
                )
                for name in MEASURES
            )
        )
    )


def build_station_days(
    reports: DataFrame,
    period: DateRange = WEATHER_PERIOD,
    stations: DataFrame | None = None,
) -> DataFrame:
    """Return daily weather within ``period`` from each station's latest reports, with the source ``report_id``."""
    days = parse_report_days(
        get_latest_reports(reports, period, stations, by_id=True)
    ).filter(period.has_day("obs_date"))
    return days.select(*STATION_YEAR_KEYS, "obs_date", *MEASURES, "report_id")


def diff_station_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every station-day in either snapshot with its ``row_change``. Deleted rows keep their old measures."""
    join_keys = [*STATION_YEAR_KEYS, "obs_date"]
    measures_sql = f"struct({', '.join(MEASURES)})"
    is_updated_sql = " OR ".join(
        f"coalesce(abs(old.{name} - new.{name}) > {EPSILON}, NOT old.{name} <=> new.{name})"
        for name in MEASURES
    )
    change_type_sql = f"""CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN {is_updated_sql} THEN 'updated'
        ELSE 'unchanged'
    END"""
    return (
        before.selectExpr(*join_keys, f"{measures_sql} AS old")
        .join(after.selectExpr(*join_keys, f"{measures_sql} AS new"), join_keys, "full")
        .selectExpr(
            *join_keys,
            "coalesce(new, old) AS latest",
            f"{change_type_sql} AS row_change",
        )
        .select(*join_keys, "latest.*", "row_change")
    )


def count_valid_cells(
    reports: DataFrame,
    period: DateRange = WEATHER_PERIOD,
    min_cells: int = MIN_VALID_CELLS,
) -> DataFrame:
    """Count the numeric weather cells in each station's latest reports, and flag counts above ``min_cells``."""

    def get_index_if_weather_column(header: Column, index: Column) -> Column:
        name = lower(header)
        return when(
            contains_any(name, _WEATHER_KEYWORDS) & ~name.startswith("flag"), index
        )

    weather_indexes = array_compact(transform("header", get_index_if_weather_column))
    cell_counts = (
        _tokenize_reports(get_latest_reports(reports, period))
        .select("station_id", "records", weather_indexes.alias("reading_columns"))
        .selectExpr("station_id", "reading_columns", "explode(records) AS record")
        .selectExpr("station_id", "record", "explode(reading_columns) AS index")
        .groupBy("station_id")
        .agg(count(parse_number(expr("get(record, index)"))).alias("valid_cells"))
    )
    stations = reports.select("station_id").distinct()
    with_counts = stations.join(cell_counts, "station_id", "left").fillna(
        0, ["valid_cells"]
    )
    return with_counts.withColumn("is_valid", col("valid_cells") > min_cells)


def _tokenize_reports(reports: DataFrame) -> DataFrame:
    """Split each report into a ``header`` array of fields and a ``records`` array of field arrays.

    ``records`` is null for a malformed report: one with no header, an unclosed quote, or a record with
    more fields than the header.
    """
    text = regexp_replace("payload", "^\N{BYTE ORDER MARK}", "")
    lines = F.filter(
        regexp_extract_all(text, lit(r"([^\r\n]++)")),
        lambda line: line.rlike(NOT_SPACE),
    )
    fields = when(~exists("lines", has_open_quote), transform("lines", split_csv_line))
    valid_width_sql = "forall(fields, record -> size(record) <= size(fields[0]))"
    records_sql = f"if({valid_width_sql}, slice(fields, 2, size(fields)), NULL)"
    return (
        reports.select(*_REPORT_KEYS, lines.alias("lines"))
        .withColumn(
            "header_at",
            expr(
                f"int(array_position(transform(lines, line -> {_IS_HEADER_SQL}), true))"
            ),
        )
        .withColumn(
            "lines",
            expr("if(header_at > 0, slice(lines, header_at, size(lines)), NULL)"),
        )
        .withColumn("fields", fields)
        .select(
            *_REPORT_KEYS,
            expand_struct_once(
                expr(f"struct(fields[0] AS header, {records_sql} AS records)")
            ),
        )
    )


def _add_column_indexes(reports: DataFrame) -> DataFrame:
    """Add the zero-based ``*_at`` indexes of the date and measures in tokenized reports, or -1 if not found.

    Each measure maps to its first match in ``labels``, which holds the headers of a wide report or
    the sorted metrics of a long one. Entirely empty columns are ignored.
    """

    def index_of(array_sql: str, element_sql: str) -> str:
        return f"int(array_position({array_sql}, {element_sql}) - 1)"

    def find_column_index(keyword: str) -> str:
        return index_of(
            f"transform(names, name -> contains(name, '{keyword}'))", "true"
        )

    names_sql = "transform(header, (title, i) -> if(exists(records, r -> get(r, i) <> ''), lower(title), NULL))"
    dated_records = F.filter(
        "records", lambda record: _parse_record_date(record).isNotNull()
    )
    metrics = array_sort(
        array_distinct(
            transform(dated_records, lambda record: get(record, "metric_at"))
        )
    )
    headers = expr("transform(names, (name, i) -> if(i = date_at, NULL, name))")
    measures_sql = f"transform(transform(labels, label -> lower(label)), name -> {_MEASURE_FROM_NAME_SQL})"
    return (
        reports.withColumn("names", expr(names_sql))
        .withColumns(
            {
                "date_at": expr(
                    f"nvl(nullif({find_column_index('date')}, -1), {find_column_index('time')})"
                ),
                "metric_at": expr(index_of("names", "'metric'")),
                "value_at": expr(index_of("names", "'value'")),
            }
        )
        .withColumn("is_long", expr("metric_at >= 0 AND value_at >= 0"))
        .withColumn("labels", when(col("is_long"), metrics).otherwise(headers))
        .withColumn("measures", expr(measures_sql))
        .withColumns(
            {f"{name}_at": expr(index_of("measures", f"'{name}'")) for name in MEASURES}
        )
        .select(*_REPORT_KEYS, "records", expand_struct_once(struct(*_LAYOUT_COLUMNS)))
    )


def _parse_record_date(record: Column) -> Column:
    return leading_date(get(record, "date_at"))
