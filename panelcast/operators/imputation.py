"""Tip rate estimation and rate-based imputation of missing sales or tips."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, lit, percentile_approx

from panelcast.functions.numbers import safe_divide
from panelcast.operators.quantiles import exact_median, series_median
from panelcast.sources import folders

# The customary tip rate, used when no row in the panel has both sales and tips.
DEFAULT_TIP_RATE = 0.15


class TipRates(NamedTuple):
    """Median tip rates: ``location_rate`` per ``location_id``, and the overall median across all rows."""

    by_location: DataFrame
    overall: float

    def save(self, path: str) -> None:
        self.by_location.write.mode("overwrite").parquet(f"{path}/by_location")
        folders.write_bytes(
            self.by_location.sparkSession,
            f"{path}/overall.txt",
            repr(self.overall).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TipRates":
        by_location = spark.read.schema(
            "location_id bigint, location_rate double"
        ).parquet(f"{path}/by_location")
        return cls(by_location, float(folders.read_bytes(spark, f"{path}/overall.txt")))


def tip_rate() -> Column:
    return safe_divide("daily_tips", "daily_sales")


def overall_tip_rate(panel: DataFrame) -> float:
    """Compute the exact median tip rate. This takes several passes, so ``panel`` should be cheap to read."""
    median = exact_median(panel, tip_rate())
    return DEFAULT_TIP_RATE if median is None else median


def fit_tip_rates(panel: DataFrame) -> TipRates:
    rates = panel.withColumn("tip_rate", tip_rate())
    by_location = rates.groupBy("location_id").agg(
        series_median("tip_rate").alias("location_rate")
    )
    return TipRates(by_location, overall_tip_rate(panel))


def impute_amounts(panel: DataFrame, rates: TipRates) -> DataFrame:
    """Impute missing sales from tips or vice versa, and flag the imputed value. If both are null, set both to 0.

    Uses the location's rate if available, otherwise the overall rate. Sales cannot be derived from a zero
    rate, so they fall back to the overall rate, and are set to 0 if that is also zero.
    """
    overall_rate = f"{rates.overall!r}D"
    sales_rate = f"coalesce(nullif(location_rate, 0), {overall_rate})"
    tips_rate = f"coalesce(location_rate, {overall_rate})"
    imputed_cols = {
        "daily_sales": expr(
            f"coalesce(daily_sales, try_divide(daily_tips, {sales_rate}), 0)"
        ),
        "daily_tips": expr(f"coalesce(daily_tips, daily_sales * {tips_rate}, 0)"),
        "tip_rate": tip_rate(),
        "imputed_sales": expr("daily_sales IS NULL AND daily_tips IS NOT NULL"),
        "imputed_tips": expr("daily_tips IS NULL AND daily_sales IS NOT NULL"),
    }
    return (
        panel.join(rates.by_location, "location_id", "left")
        .withColumns(imputed_cols)
        .drop("location_rate")
    )


def tip_rate_summary(panel: DataFrame) -> DataFrame:
    """Return tip rate statistics and counts of values to impute per location. Expects an unimputed panel."""
    return (
        panel.withColumn("tip_rate", tip_rate())
        .groupBy("location_id")
        .agg(
            series_median("tip_rate").alias("tip_rate_median"),
            expr("avg(tip_rate) AS tip_rate_mean"),
            expr("stddev_samp(tip_rate) AS tip_rate_std"),
            expr("count(tip_rate) AS n_rates"),
            expr(
                "count_if(daily_sales IS NULL AND daily_tips IS NOT NULL) AS imputed_sales"
            ),
            expr(
                "count_if(daily_tips IS NULL AND daily_sales IS NOT NULL) AS imputed_tips"
            ),
        )
    )


def global_tip_rate(panel: DataFrame) -> DataFrame:
    """Return a single row with summary counts for ``panel`` and its ``overall_tip_rate``."""
    return (
        panel.groupBy("location_id", "city_id")
        .agg(expr("count(*) AS n_rows"), count(tip_rate()).alias("n_rates"))
        .selectExpr(
            "coalesce(sum(n_rows), 0) AS n_rows",
            "count(DISTINCT location_id) AS n_locations",
            "count(DISTINCT city_id) AS n_cities",
            "coalesce(sum(n_rates), 0) AS n_rates",
        )
        .withColumn("global_tip_rate", lit(overall_tip_rate(panel)))
    )


def approx_tip_rate_medians(panel: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median rate per city and overall ('all') in one pass, with relative rank error ``1 / accuracy``."""
    keyed_rates = panel.select(
        expr("explode(array('all', CAST(city_id AS string))) AS group_key"),
        tip_rate().alias("tip_rate"),
    ).dropna()
    # Ensure the 'all' row exists even if the panel has no valid rates.
    placeholder_df = panel.sparkSession.sql(
        "SELECT 'all' AS group_key, CAST(NULL AS double) AS tip_rate"
    )
    median = coalesce(
        percentile_approx("tip_rate", 0.5, accuracy), lit(DEFAULT_TIP_RATE)
    )
    return (
        keyed_rates.unionByName(placeholder_df)
        .groupBy("group_key")
        .agg(count("tip_rate").alias("n_rates"), median.alias("median_rate"))
    )
