"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import folders

LOCATION_ATTRIBUTES = (
    "location_name",
    "location_nickname",
    "location_city",
    "city_id",
    "province",
)
AMOUNT_COLUMNS = ("daily_sales", "daily_tips")
MEASURES = ("temp_max", "temp_min", "temp_mean", "precip_mm")

SCHEMAS: dict[str, dict[str, str]] = {
    "locations": {
        "location_id": "bigint",
        "location_name": "string",
        "nickname": "string",
        "city": "string",
        "province": "string",
        "is_active": "boolean",
        "is_simple_onboarding": "boolean",
        "metadata": "string",
        "event_location_id": "bigint",
    },
    "shifts": {
        "shift_id": "bigint",
        "location_id": "bigint",
        "business_date": "timestamp_ltz",
        "payments_paused": "boolean",
        "shift_period": "string",
        "is_simple_onboarding": "boolean",
    },
    "sales_facts": {
        "fact_id": "bigint",
        "shift_id": "bigint",
        "net_sales": "decimal(18,4)",
        "recorded_at": "timestamp_ltz",
    },
    "tip_facts": {
        "fact_id": "bigint",
        "shift_id": "bigint",
        "total_tips": "decimal(18,4)",
        "recorded_at": "timestamp_ltz",
    },
    "daily_panel": {
        "row_id": "bigint",
        "obs_date": "date",
        "location_id": "bigint",
        "location_name": "string",
        "location_nickname": "string",
        "location_city": "string",
        "city_id": "bigint",
        "province": "string",
        **dict.fromkeys(AMOUNT_COLUMNS, "string"),
    },
    "city_weather": {
        "row_id": "bigint",
        "obs_date": "date",
        **dict.fromkeys(MEASURES, "double"),
        "city_id": "bigint",
        "city": "string",
    },
    "forecast_log": {
        "location_id": "bigint",
        "city_id": "bigint",
        "obs_date": "date",
        "daily_tips": "double",
        "pred_tips": "double",
        "data_split": "string",
        "logged_at": "timestamp_ltz",
    },
    "cities": {
        "city_id": "bigint",
        "city_name": "string",
        "override_station_id": "bigint",
    },
    "gazetteer": {
        "place_id": "bigint",
        "place_name": "string",
        "country": "string",
        "lat": "double",
        "lon": "double",
    },
    "station_catalog": {"page_id": "bigint", "payload": "string"},
    "station_listings": {"city_id": "bigint", "radius_km": "int", "payload": "string"},
    "station_reports": {
        "report_id": "bigint",
        "station_id": "bigint",
        "report_year": "int",
        "payload": "string",
    },
}

# Below this size per core, the compressed reports table has too few row groups to parse on all cores in parallel.
_REPORT_BYTES_PER_CORE = 16 << 20


class OperationalTables(NamedTuple):
    locations: DataFrame
    shifts: DataFrame
    sales_facts: DataFrame
    tip_facts: DataFrame


class StationSources(NamedTuple):
    cities: DataFrame
    gazetteer: DataFrame
    station_listings: DataFrame
    station_catalog: DataFrame
    station_reports: DataFrame


def get_schema_ddl(name: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(get_schema_ddl(name)).parquet(
        get_table_path(data_dir, name)
    )


def read_operational_tables(spark: SparkSession, data_dir: str) -> OperationalTables:
    return OperationalTables(
        *(read_table(spark, data_dir, name) for name in OperationalTables._fields)
    )


def read_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports table. If small, repartition it across all cores, as parsing costs far more than reading."""
    reports = read_table(spark, data_dir, "station_reports")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        folders.get_size_in_bytes(spark, get_table_path(data_dir, "station_reports"))
        < n_cores * _REPORT_BYTES_PER_CORE
    ):
        return reports.repartition(n_cores, "report_id")
    return reports
