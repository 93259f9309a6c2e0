"""Build the model's feature table and profile it before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.errors import EPSILON
from panelcast.operators.baselines import add_fallback_baseline, city_day_totals
from panelcast.operators.calendar import add_calendar_features
from panelcast.operators.panel import join_weather
from panelcast.operators.rolling import (
    add_open_day_rolling_features,
    add_open_flag,
    add_open_week_features,
    add_rolling_features,
)
from panelcast.operators.weather_gaps import add_weather_flags, fill_city_weather_gaps

# Input features, in the order the model expects.
HISTORY_FEATURES = ("ma_7_fallback", "ma_28", "ewma_03", "baseline")
WEATHER_FEATURES = ("temperature", "precip_mm", "rain_flag", "storm_flag")
CALENDAR_FEATURES = ("dow_sin", "dow_cos", "woy_sin", "woy_cos", "mon_sin", "mon_cos")
FEATURES = HISTORY_FEATURES + WEATHER_FEATURES + CALENDAR_FEATURES
OPEN_DAY_FEATURES = (*FEATURES, "days_open_this_week", "pct_open_week")

MOSTLY_ZERO_PCT = 90.0


def assemble_features(imputed_panel: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``FEATURES``, ``offset_tips`` and ``residual_tips`` to the imputed panel."""
    return _add_city_day_context(
        add_rolling_features(imputed_panel),
        build_city_day_context(imputed_panel, weather),
    )


def assemble_open_day_features(panel: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``OPEN_DAY_FEATURES`` to an unimputed panel, excluding closed days from all means."""
    flagged_df = add_open_flag(panel)
    rolling_df = add_open_week_features(add_open_day_rolling_features(flagged_df))
    return _add_city_day_context(
        rolling_df, build_city_day_context(flagged_df, weather), panel.count()
    )


def build_city_day_context(panel: DataFrame, weather: DataFrame) -> DataFrame:
    """Combine tip totals and weather per city and day, so that the panel needs only one join for both."""
    return join_weather(city_day_totals(panel), weather).drop("has_weather_row")


def add_derived_features(df: DataFrame) -> DataFrame:
    """Add the offset and the row-level features derived from the date, weather and moving averages."""
    return add_calendar_features(add_weather_flags(df)).withColumns(
        {
            "baseline": expr("coalesce(ma_dow_4, ma_7_fallback)"),
            "offset_tips": expr("coalesce(ma_7_fallback, 0)"),
        }
    )


def _add_city_day_context(
    rolling_df: DataFrame, city_days: DataFrame, n_rows: int = 0
) -> DataFrame:
    features = add_derived_features(
        add_fallback_baseline(
            rolling_df, fill_city_weather_gaps(city_days), n_rows=n_rows
        )
    )
    return features.withColumn("residual_tips", expr("daily_tips - offset_tips"))


def profile_features(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    mostly_zero_pct: float = MOSTLY_ZERO_PCT,
) -> DataFrame:
    """Return summary statistics and a ``verdict`` per feature: 'missing', 'constant', 'mostly_zero' or 'fine'.

    One aggregation covers all features, and only its single result row is unpivoted.
    """
    existing_cols = set(df.columns)

    def build_stats_sql(name: str) -> str:
        value = f"CAST({name if name in existing_cols else 'NULL'} AS double)"
        return f"""struct(
            '{name}' AS feature,
            count({value}) AS n_values,
            avg({value}) AS mean_value,
            stddev_samp({value}) AS std_value,
            try_divide(100D * count_if(abs({value}) < {EPSILON}), count(*)) AS pct_zero
        )"""

    verdict_sql = f"""CASE
        WHEN n_values = 0 THEN 'missing'
        WHEN std_value < {EPSILON} THEN 'constant'
        WHEN pct_zero > {mostly_zero_pct} THEN 'mostly_zero'
        ELSE 'fine'
    END"""
    summary = df.selectExpr(
        f"array({', '.join(map(build_stats_sql, features))}) AS features"
    )
    return summary.selectExpr("inline(features)").withColumn(
        "verdict", expr(verdict_sql)
    )
