"""Queries that profile, clean and impute the raw panel."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import imputation, panel, weather_gaps
from panelcast.operators.panel import LOCATION_DAY_KEY
from panelcast.plans.preparation import run_preparation, materialize_panel
from panelcast.plans.weather import run_coverage_check
from panelcast.queries.shared import (
    load_daily_weather,
    load_imputed_panel,
    load_observed_panel,
    create_output_dir,
)
from panelcast.sources.tables import MEASURES, read_table, get_table_path


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and cities in the raw panel and weather tables."""
    return panel.table_counts(
        read_table(spark, data_dir, "daily_panel"),
        read_table(spark, data_dir, "city_weather"),
    )


def weather_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather data coverage for each city in the raw panel."""
    input_paths = get_table_path(data_dir, "daily_panel"), get_table_path(
        data_dir, "city_weather"
    )
    return run_coverage_check(spark, *input_paths, create_output_dir(spark))


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with typed columns, deduplicated by location and date."""
    return load_observed_panel(spark, data_dir)


def weather_for_panel_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather row per city-day for the cities in the panel."""
    return panel.filter_weather_to_panel_cities(
        load_daily_weather(spark, data_dir), read_table(spark, data_dir, "daily_panel")
    )


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each location-day to its reported weather, without filling gaps."""
    joined_df = panel.join_weather(
        _load_location_days_with_city(spark, data_dir),
        load_daily_weather(spark, data_dir),
    )
    return joined_df.select(*LOCATION_DAY_KEY, "city_id", *MEASURES, "has_weather_row")


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather for each location-day, filling missing values from the same city."""
    filled_df = weather_gaps.add_filled_weather(
        _load_location_days_with_city(spark, data_dir),
        load_daily_weather(spark, data_dir),
    )
    return filled_df.select(*LOCATION_DAY_KEY, "city_id", *weather_gaps.WEATHER_COLUMNS)


def fill_weather_gaps_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the legacy row-order weather fill, which carries values across cities, to reproduce older results."""
    filled_df = weather_gaps.add_row_order_filled_weather(
        _load_location_days_with_city(spark, data_dir),
        load_daily_weather(spark, data_dir),
    )
    return filled_df.select(*LOCATION_DAY_KEY, "city_id", *weather_gaps.WEATHER_COLUMNS)


def impute_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with missing amounts imputed from the tip rate."""
    return load_imputed_panel(spark, data_dir)


def tip_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each location's tip rate and how much of its data is imputed."""
    return imputation.tip_rate_summary(load_observed_panel(spark, data_dir))


def global_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median tip rate across all location-days."""
    return imputation.global_tip_rate(
        materialize_panel(load_observed_panel(spark, data_dir))
    )


def approx_tip_rate_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median tip rate per city and overall."""
    return imputation.approx_tip_rate_medians(load_observed_panel(spark, data_dir))


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned and imputed panel with its tip rates, and return the panel."""
    input_paths = get_table_path(data_dir, "daily_panel"), get_table_path(
        data_dir, "city_weather"
    )
    return run_preparation(spark, *input_paths, create_output_dir(spark))


def _load_location_days_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_observed_panel(spark, data_dir).select(*LOCATION_DAY_KEY, "city_id")
