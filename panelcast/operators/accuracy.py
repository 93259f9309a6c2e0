"""Accuracy of daily predictions, by day, week and weather.

Predictions have one row per location and day, with ``location_id``, ``obs_date``, the actual
``daily_tips`` and ``pred_tips``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from panelcast.functions.dates import week_start
from panelcast.functions.errors import EPSILON, UNDERPREDICTION_WEIGHT, error_metrics
from panelcast.functions.numbers import finite
from panelcast.operators.panel import LOCATION_DAY_KEY, join_weather
from panelcast.operators.weather_gaps import RAIN_THRESHOLD_MM, STORM_THRESHOLD_MM

# A week with fewer actual values than this is partial.
COMPLETE_WEEK_DAYS = 5
BASELINE_PREDICTORS = ("ma_7", "ma_28", "ewma_03", "ma_7_fallback", "baseline")
ERROR_BAND_PCTS = (5, 25, 50, 75, 95)


def clean_prediction_log(log_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the predictions and ``extra_cols`` from a log, set non-finite amounts to null and drop duplicates."""
    amounts = (finite(name).alias(name) for name in ("daily_tips", "pred_tips"))
    return log_df.select(*LOCATION_DAY_KEY, *extra_cols, *amounts).distinct()


def add_errors(predictions: DataFrame) -> DataFrame:
    """Add ``error`` (predicted minus actual), dropping rows where either amount is null."""
    return predictions.withColumn("error", expr("pred_tips - daily_tips")).filter(
        "error IS NOT NULL"
    )


def daily_metrics(
    predictions: DataFrame,
    by: Sequence[str] = ("data_split",),
    underweight: float = UNDERPREDICTION_WEIGHT,
) -> DataFrame:
    return (
        add_errors(predictions).groupBy(*by).agg(*error_metrics("error", underweight))
    )


def weekly_rollup(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute sums and means per location and week. Nulls in actuals and predictions are skipped independently."""
    return predictions.groupBy(
        *by, "location_id", week_start("obs_date").alias("week_start")
    ).agg(
        expr("coalesce(sum(daily_tips), 0) AS true_weekly"),
        expr("coalesce(sum(pred_tips), 0) AS pred_weekly"),
        expr("count(daily_tips) AS n_days"),
        expr("avg(daily_tips) AS true_avg_per_day"),
        expr("avg(pred_tips) AS pred_avg_per_day"),
        expr(f"count(daily_tips) < {COMPLETE_WEEK_DAYS} AS is_partial_week"),
    )


def weekly_metrics(
    weekly_df: DataFrame, by: Sequence[str] = ("data_split",)
) -> DataFrame:
    """Compute the mean absolute error over complete weeks, from a ``weekly_rollup`` with the same ``by`` columns."""
    complete_filter = "FILTER (WHERE NOT is_partial_week)"
    return weekly_df.groupBy(*by).agg(
        expr("count(*) AS n_total_weeks"),
        expr("count_if(is_partial_week) AS n_partial_weeks"),
        expr(
            f"avg(abs(true_weekly - pred_weekly)) {complete_filter} AS mae_weekly_sum"
        ),
        expr(
            f"avg(abs(true_avg_per_day - pred_avg_per_day)) {complete_filter} AS mae_weekly_avg"
        ),
    )


def error_by_open_day_share(weekly_df: DataFrame) -> DataFrame:
    """Return each week's absolute error and the percentage of its days that have an actual value."""
    return weekly_df.selectExpr(
        "location_id",
        "week_start",
        "int(n_days) AS days_open",
        "100D * n_days / 7 AS pct_open_week",
        "abs(true_weekly - pred_weekly) AS abs_weekly_error",
    )


def error_by_weather(predictions: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute daily metrics per city and weather category: 'dry', 'rain', 'storm' or 'unknown'."""
    weather_kind_sql = f"""CASE
        WHEN precip_mm IS NULL THEN 'unknown'
        WHEN precip_mm > {STORM_THRESHOLD_MM} THEN 'storm'
        WHEN precip_mm > {RAIN_THRESHOLD_MM} THEN 'rain'
        ELSE 'dry'
    END"""
    joined_df = join_weather(predictions.filter("city_id IS NOT NULL"), weather)
    return daily_metrics(
        joined_df.withColumn("weather_kind", expr(weather_kind_sql)),
        by=("city_id", "weather_kind"),
    )


def compare_baselines(baselines: DataFrame) -> DataFrame:
    """Evaluate each moving average as a next-day forecast, returning daily metrics per month.

    ``baselines`` must have the rolling features and the fallback baseline. Each location's first day is excluded.
    """
    forecasts = (
        baselines.filter("ma_7 IS NOT NULL")
        .selectExpr(
            "*",
            "coalesce(ma_dow_4, ma_7_fallback) AS baseline",
            "trunc(obs_date, 'month') AS month_start",
        )
        .unpivot(
            ["month_start", "daily_tips"],
            list(BASELINE_PREDICTORS),
            "predictor",
            "pred_tips",
        )
    )
    # Averaging identical values can introduce floating-point error, which must not count as an under-prediction.
    errors = add_errors(forecasts).withColumn(
        "error", expr(f"if(abs(error) < {EPSILON}, 0, error)")
    )
    return errors.groupBy("predictor", "month_start").agg(*error_metrics("error"))


def approx_error_quantiles(
    predictions: DataFrame,
    pct_levels: Sequence[int] = ERROR_BAND_PCTS,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate residual (actual minus predicted) quantiles per split, with relative rank error ``1 / accuracy``."""
    quantiles = percentile_approx(
        -col("error"), [level / 100 for level in pct_levels], accuracy
    )
    quantiles_by_level = map_from_arrays(lit(list(pct_levels)), "quantiles")
    return (
        add_errors(predictions)
        .groupBy("data_split")
        .agg(expr("count(*) AS n_rows"), quantiles.alias("quantiles"))
        .select(
            "data_split",
            "n_rows",
            explode(quantiles_by_level).alias("pct_level", "residual_value"),
        )
        .select("data_split", "pct_level", "n_rows", "residual_value")
    )
