"""Queries over the operational tables."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelcast.incremental.upserts import DailyTotalsTable
from panelcast.operators import extraction
from panelcast.operators.accuracy import weekly_rollup
from panelcast.operators.baselines import add_fallback_baseline
from panelcast.operators.dedup import deduplicate_by_key
from panelcast.operators.features import FEATURES, assemble_features
from panelcast.operators.imputation import fit_tip_rates, impute_amounts
from panelcast.operators.panel import CITY_DAY_KEY, LOCATION_DAY_KEY, parse_amounts
from panelcast.operators.rolling import add_rolling_features
from panelcast.operators.station_choice import weather_by_city_name
from panelcast.plans.extraction import run_extraction
from panelcast.plans.preparation import PANEL_COLUMNS
from panelcast.plans.weather import WeatherSearch
from panelcast.queries.shared import (
    NEW_DATA_START,
    SECOND_INCREMENT_START,
    create_output_dir,
)
from panelcast.session import run_concurrently
from panelcast.sources.inputs import read_station_sources
from panelcast.sources.tables import read_operational_tables, read_table


def eligible_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active restaurants, excluding test and other ineligible locations."""
    return extraction.eligible_locations(read_table(spark, data_dir, "locations"))


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities of eligible locations with their panel city IDs."""
    return extraction.city_dimension(eligible_locations(spark, data_dir))


def eligible_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shifts included in daily totals, with their location and date."""
    return extraction.eligible_shifts(read_table(spark, data_dir, "shifts"))


def scan_shift_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with its location, date and eligibility flag, for auditing daily totals."""
    return extraction.locate_facts(
        _load_facts(spark, data_dir), read_table(spark, data_dir, "shifts")
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and tips per location-day, before deducting event amounts."""
    return extraction.daily_totals(
        _load_facts(spark, data_dir), read_table(spark, data_dir, "shifts")
    )


def sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's date spine: all dates with sales at any location."""
    return extraction.sales_days(daily_totals(spark, data_dir))


def net_event_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's daily totals net of event sales and tips."""
    return extraction.net_event_amounts(
        daily_totals(spark, data_dir), eligible_locations(spark, data_dir)
    )


def extract_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dense panel with its location and city lists, and return the panel."""
    return run_extraction(spark, data_dir, create_output_dir(spark))


def extract_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an initial load and two increments, and return daily totals with their change type since that load."""
    facts = _load_facts(spark, data_dir)
    recorded_at = col("recorded_at")
    first_cutoff, second_cutoff = (
        datetime.combine(day, time(), UTC)
        for day in (NEW_DATA_START, SECOND_INCREMENT_START)
    )
    table = DailyTotalsTable(
        spark, create_output_dir(spark), read_table(spark, data_dir, "shifts")
    )
    table.apply("first-load", facts.filter(recorded_at < first_cutoff))
    table.apply(
        f"from-{NEW_DATA_START}",
        facts.filter((recorded_at >= first_cutoff) & (recorded_at < second_cutoff)),
    )
    table.apply(
        f"from-{SECOND_INCREMENT_START}", facts.filter(recorded_at >= second_cutoff)
    )
    return table.changes_since(0)


def weekly_baseline_from_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly tips with the moving-average baseline, computed directly from the facts without a model."""
    imputed_df, _ = _build_imputed_extract(spark, data_dir)
    baselines = add_fallback_baseline(add_rolling_features(imputed_df))
    return weekly_rollup(
        baselines.withColumn("pred_tips", expr("coalesce(ma_7_fallback, 0)"))
    )


def features_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's feature table from the operational tables and raw weather station files."""
    search = WeatherSearch(read_station_sources(spark, data_dir))
    (imputed_df, cities), weather = run_concurrently(
        spark, lambda: _build_imputed_extract(spark, data_dir), lambda: search.weather
    )
    city_weather = deduplicate_by_key(
        weather_by_city_name(weather, search.cities, cities),
        CITY_DAY_KEY,
        "report_year",
    )
    return assemble_features(imputed_df, city_weather).select(
        *LOCATION_DAY_KEY, "city_id", "daily_tips", *FEATURES, "offset_tips"
    )


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.union_facts(
        read_table(spark, data_dir, "sales_facts"),
        read_table(spark, data_dir, "tip_facts"),
    )


def _build_imputed_extract(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the extracted panel with imputed amounts, and its city dimension.

    Only days with facts have a tip rate, so fitting the rates does not scan the dense panel, which stays
    partitioned by location.
    """
    extract = extraction.extract(read_operational_tables(spark, data_dir))
    tip_rates = fit_tip_rates(parse_amounts(extract.amounts))
    return (
        impute_amounts(parse_amounts(extract.panel.select(*PANEL_COLUMNS)), tip_rates),
        extract.cities,
    )
