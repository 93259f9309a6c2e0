"""Queries over the raw weather sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.incremental.upserts import StationWeatherTable
from panelcast.operators import (
    geocoding,
    station_catalogs,
    station_choice,
    station_reports,
)
from panelcast.plans.weather import WeatherSearch, run_weather_ingestion
from panelcast.queries.shared import create_output_dir
from panelcast.sources import exports
from panelcast.sources.inputs import read_station_sources
from panelcast.sources.tables import read_station_reports, read_table


def parse_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each readable report into one row per cell, labeled with its column header."""
    return station_reports.parse_report_cells(read_station_reports(spark, data_dir))


def harmonize_wide_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse wide-format reports (one column per measure) into daily records."""
    return station_reports.parse_report_days(
        read_station_reports(spark, data_dir), layout="wide"
    )


def pivot_long_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot long-format reports (one row per measure) into daily records."""
    return station_reports.parse_report_days(
        read_station_reports(spark, data_dir), layout="long"
    )


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's daily time series from its latest downloads."""
    return station_reports.build_station_days(
        read_station_reports(spark, data_dir)
    ).drop("report_id")


def station_valid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings per station and flag the stations with enough to be usable."""
    return station_reports.count_valid_cells(read_station_reports(spark, data_dir))


def weather_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later downloads into a table built from the initial downloads and return the row-level diff."""
    reports = read_station_reports(spark, data_dir)
    first_report_ids = reports.groupBy(*station_reports.STATION_YEAR_KEYS).agg(
        F.min("report_id").alias("report_id")
    )
    table = StationWeatherTable(spark, create_output_dir(spark))
    table.apply(
        "first-downloads", reports.join(first_report_ids, "report_id", "left_semi")
    )
    initial_snapshot = table.read()
    table.apply(
        "later-downloads", reports.join(first_report_ids, "report_id", "left_anti")
    )
    return station_reports.diff_station_days(initial_snapshot, table.read())


def parse_station_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the GeoJSON catalog into stations with coordinates and date coverage."""
    return station_catalogs.catalog_stations(
        read_table(spark, data_dir, "station_catalog")
    )


def parse_station_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and score the stations returned by the search service for each city and radius."""
    return station_catalogs.listed_stations(
        read_table(spark, data_dir, "station_listings")
    )


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cities, with coordinates from the gazetteer where available."""
    return _load_geocoded_cities(spark, data_dir).drop("override_station_id")


def override_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual station overrides."""
    overrides = station_choice.pinned_stations(read_table(spark, data_dir, "cities"))
    return overrides.select("city_id", "station_id", "station_name")


def stations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's nearest catalog stations within increasing search radii."""
    return station_choice.stations_within_radius(
        _load_geocoded_cities(spark, data_dir), parse_station_geojson(spark, data_dir)
    )


def stations_within_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and score catalog stations within expanding bounding boxes around each city."""
    return station_choice.stations_within_box(
        _load_geocoded_cities(spark, data_dir), parse_station_geojson(spark, data_dir)
    )


def shortlist_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked candidate stations for each city."""
    return WeatherSearch(read_station_sources(spark, data_dir)).shortlist


def resolve_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station selected for each city."""
    return WeatherSearch(read_station_sources(spark, data_dir)).chosen


def build_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's daily weather from its selected station."""
    return WeatherSearch(read_station_sources(spark, data_dir)).weather


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and publish weather for all cities, and return the success or failure status of each."""
    return run_weather_ingestion(spark, data_dir, create_output_dir(spark))


def write_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather table as per-city files and return their manifest."""
    output_dir = f"{create_output_dir(spark)}/weather"
    exports.write_city_weather(
        read_table(spark, data_dir, "city_weather"), output_dir, tie_break="row_id"
    )
    return exports.city_weather_manifest(spark, output_dir)


def _load_geocoded_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.geocode_cities(
        read_table(spark, data_dir, "cities"), read_table(spark, data_dir, "gazetteer")
    )
