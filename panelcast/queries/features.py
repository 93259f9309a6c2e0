"""Queries for feature engineering and training set preparation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.incremental.appends import RollingFeatureTable
from panelcast.operators import features, id_codes, rolling, splits
from panelcast.operators.baselines import (
    add_fallback_baseline,
    city_day_means,
    city_day_totals,
    overall_day_means,
)
from panelcast.operators.calendar import add_calendar_features
from panelcast.operators.features import FEATURES, OPEN_DAY_FEATURES
from panelcast.operators.history import forecast_baselines, history_tail
from panelcast.operators.panel import (
    CITY_DAY_KEY,
    LOCATION_DAY_KEY,
    distinct_location_days,
)
from panelcast.operators.rolling import ROLLING_COLUMNS
from panelcast.operators.scaling import fit_scaler
from panelcast.plans.preparation import materialize_panel
from panelcast.queries.shared import (
    NEW_DATA_START,
    SECOND_INCREMENT_START,
    load_daily_weather,
    load_imputed_panel,
    load_observed_panel,
    create_output_dir,
)
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import read_table

_BASELINE_COLUMNS = ("city_ma_7", "global_mean", "ma_7_fallback")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday, week and month features for each location-day."""
    return add_calendar_features(
        distinct_location_days(read_table(spark, data_dir, "daily_panel"))
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling means and counts of each location's imputed tips."""
    return _build_rolling_features(spark, data_dir).select(
        *LOCATION_DAY_KEY, "daily_tips", *ROLLING_COLUMNS
    )


def series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows whose location has too few tip observations for a location-level baseline."""
    return rolling.add_observation_count(load_observed_panel(spark, data_dir)).select(
        *LOCATION_DAY_KEY, "n_obs", "needs_fallback"
    )


def city_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean tips per city-day, along with the mean for the city's previous date."""
    means = city_day_means(
        city_day_totals(
            load_imputed_panel(spark, data_dir).filter("city_id IS NOT NULL")
        )
    )
    return means.select(*CITY_DAY_KEY, "day_mean", "earlier_mean")


def global_day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean tips across all locations, along with the mean for the previous date."""
    means = overall_day_means(city_day_totals(load_imputed_panel(spark, data_dir)))
    return means.select("obs_date", "day_mean", "earlier_mean")


def fallback_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location-day's baseline, with the city and global fallbacks used when history is insufficient."""
    return add_fallback_baseline(_build_rolling_features(spark, data_dir)).select(
        *LOCATION_DAY_KEY, "city_id", *_BASELINE_COLUMNS
    )


def fallback_baseline_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy baseline, which leaks same-day tips, to reproduce older results."""
    baselines = add_fallback_baseline(
        _build_rolling_features(spark, data_dir), lag_by_row=True
    )
    return baselines.select(*LOCATION_DAY_KEY, "city_id", *_BASELINE_COLUMNS)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input table with features, offset and labels."""
    features_df = features.assemble_features(
        load_imputed_panel(spark, data_dir), load_daily_weather(spark, data_dir)
    )
    return features_df.select(
        *LOCATION_DAY_KEY,
        "city_id",
        "daily_tips",
        *FEATURES,
        "offset_tips",
        "residual_tips",
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the features and flag those that are missing, constant or mostly zero."""
    return features.profile_features(assemble_features(spark, data_dir))


def append_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rolling features after a historical load and two incremental appends."""
    raw_panel = read_table(spark, data_dir, "daily_panel")
    obs_date = col("obs_date")
    table = RollingFeatureTable(spark, create_output_dir(spark))
    table.apply("history", raw_panel.filter(obs_date < NEW_DATA_START))
    table.apply(
        f"from-{NEW_DATA_START}",
        raw_panel.filter(
            (obs_date >= NEW_DATA_START) & (obs_date < SECOND_INCREMENT_START)
        ),
    )
    table.apply(
        f"from-{SECOND_INCREMENT_START}",
        raw_panel.filter(obs_date >= SECOND_INCREMENT_START),
    )
    return table.read().selectExpr(
        *LOCATION_DAY_KEY,
        "increment > 0 AS is_appended",
        "daily_tips",
        *ROLLING_COLUMNS,
    )


def recursive_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of tips per location using recursive baselines instead of a model."""
    return forecast_baselines(
        history_tail(_build_rolling_features(spark, data_dir)), horizon=28
    )


def open_day_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling means and counts computed over open days only."""
    rolling_df = rolling.add_open_day_rolling_features(
        materialize_panel(load_observed_panel(spark, data_dir))
    )
    return rolling_df.select(*LOCATION_DAY_KEY, "is_open", *ROLLING_COLUMNS)


def open_day_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback baseline computed over open days only."""
    rolling_df = rolling.add_open_day_rolling_features(
        materialize_panel(load_observed_panel(spark, data_dir))
    )
    return add_fallback_baseline(rolling_df).select(
        *LOCATION_DAY_KEY, "city_id", "is_open", *_BASELINE_COLUMNS
    )


def open_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the open-day model."""
    observed_df = materialize_panel(load_observed_panel(spark, data_dir))
    features_df = features.assemble_open_day_features(
        observed_df, load_daily_weather(spark, data_dir)
    )
    return features_df.select(
        *LOCATION_DAY_KEY, "city_id", "is_open", "daily_tips", *OPEN_DAY_FEATURES
    )


def split_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split each location's days into training, validation and test sets."""
    return splits.split_at_random(
        distinct_location_days(read_table(spark, data_dir, "daily_panel"))
    )


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each location's days chronologically, holding out the most recent."""
    return splits.split_by_time(
        distinct_location_days(read_table(spark, data_dir, "daily_panel"))
    )


def fit_id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the panel's location and city IDs to contiguous integer codes."""
    return id_codes.fit_id_codes(load_observed_panel(spark, data_dir))


def apply_id_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the IDs in the new data using codes fitted on the historical data."""
    location_days = materialize(
        load_observed_panel(spark, data_dir).select(*LOCATION_DAY_KEY, "city_id"),
        "days",
    )
    is_new = col("obs_date") >= NEW_DATA_START
    encoded_df = id_codes.apply_id_codes(
        location_days.filter(is_new),
        id_codes.fit_id_codes(location_days.filter(~is_new)),
    )
    return encoded_df.select(
        *LOCATION_DAY_KEY,
        "city_id",
        "loc_code",
        "city_code",
        "is_new_location",
        "is_new_city",
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all features using a scaler fitted on the training split."""
    split_df = splits.split_by_time(load_imputed_panel(spark, data_dir))
    features_df = features.assemble_features(
        split_df, load_daily_weather(spark, data_dir)
    )
    materialized_df = materialize(
        features_df.select(*LOCATION_DAY_KEY, "data_split", *FEATURES), "features"
    )
    return fit_scaler(
        materialized_df.filter("data_split = 'train'"), FEATURES
    ).transform(materialized_df)


def _build_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.add_rolling_features(load_imputed_panel(spark, data_dir))
