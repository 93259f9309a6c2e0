"""Accuracy queries for logged predictions and the baselines a model is compared against."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import accuracy, location_reports, residuals
from panelcast.operators.baselines import add_fallback_baseline
from panelcast.operators.rolling import add_rolling_features
from panelcast.plans.reporting import run_location_report, run_residual_report
from panelcast.queries.shared import (
    load_daily_weather,
    load_imputed_panel,
    create_output_dir,
)
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import read_table


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily error metrics per split."""
    return accuracy.daily_metrics(_load_predictions(spark, data_dir, "data_split"))


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual and predicted tips per location and week."""
    # Deduplication spreads a week's rows across partitions, so repartition by location, which all reports need anyway.
    return accuracy.weekly_rollup(
        _load_predictions(spark, data_dir).repartition("location_id")
    )


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for complete weeks per split."""
    weekly = accuracy.weekly_rollup(
        _load_predictions(spark, data_dir, "data_split"), by=["data_split"]
    )
    return accuracy.weekly_metrics(weekly)


def location_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location report and return prediction accuracy per location."""
    return run_location_report(
        spark, weekly_rollup(spark, data_dir), create_output_dir(spark)
    )


def best_worst_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best and ten worst locations by prediction accuracy."""
    return location_reports.best_worst_locations(
        _compute_location_performance(spark, data_dir)
    )


def relative_error_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five locations with the largest relative error."""
    return location_reports.relative_error_outliers(
        _compute_location_performance(spark, data_dir)
    )


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the charts of actual versus predicted tips."""
    weekly = materialize(weekly_rollup(spark, data_dir), "weeks")
    return location_reports.comparison_series(
        weekly, location_reports.location_performance(weekly)
    )


def paired_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residuals for the weeks that have both actuals and predictions."""
    return residuals.paired_residuals(
        residuals.pair_rollup(weekly_rollup(spark, data_dir))
    )


def residual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the residual report and return a summary of systematic over- and underprediction."""
    return run_residual_report(
        spark, weekly_rollup(spark, data_dir), create_output_dir(spark)
    )


def fit_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a constant bias correction per location on the validation split."""
    return residuals.fit_bias_correction(
        _load_predictions(spark, data_dir, "data_split").filter("data_split = 'val'")
    )


def error_by_openness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly error by the share of open days, to show whether closures reduce accuracy."""
    return accuracy.error_by_open_day_share(weekly_rollup(spark, data_dir))


def error_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily error by weather, to show whether rain or storms reduce accuracy."""
    return accuracy.error_by_weather(
        _load_predictions(spark, data_dir, "city_id"),
        load_daily_weather(spark, data_dir),
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate error quantiles for building prediction intervals."""
    return accuracy.approx_error_quantiles(
        _load_predictions(spark, data_dir, "data_split")
    )


def compare_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly forecast error of each moving-average baseline."""
    return accuracy.compare_baselines(
        add_fallback_baseline(add_rolling_features(load_imputed_panel(spark, data_dir)))
    )


def _load_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return accuracy.clean_prediction_log(
        read_table(spark, data_dir, "forecast_log"), *columns
    )


def _compute_location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_reports.location_performance(weekly_rollup(spark, data_dir))
