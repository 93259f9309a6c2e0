"""Baseline for the residual model: a location's moving average, with city and global cold-start fallbacks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, isnull, lag

from panelcast.operators.panel import CITY_DAY_KEY
from panelcast.operators.rolling import SHORT_WINDOW
from panelcast.operators.series import repartition_by_row_count

_TOTAL_COLUMNS = (
    "tips_sum",
    "n_tips",
    "open_tips_sum",
    "n_open_tips",
    "first_location_id",
)


def city_day_totals(panel: DataFrame) -> DataFrame:
    """Aggregate tip sums and counts per city and day, for computing both city and global means.

    Rows with a null city are kept as a separate group because they count towards the global mean.
    """
    open_tips = (
        "if(is_open, daily_tips, NULL)" if "is_open" in panel.columns else "daily_tips"
    )
    return panel.groupBy(*CITY_DAY_KEY).agg(
        expr("sum(daily_tips) AS tips_sum"),
        expr("count(daily_tips) AS n_tips"),
        expr(f"sum({open_tips}) AS open_tips_sum"),
        expr(f"count({open_tips}) AS n_open_tips"),
        expr("min(location_id) AS first_location_id"),
    )


def merge_city_day_totals(partial_totals: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge partial ``city_day_totals`` into totals for the full panel, with any extra ``aggregates``."""
    totals = (
        (F.min if name == "first_location_id" else F.sum)(name).alias(name)
        for name in _TOTAL_COLUMNS
    )
    return partial_totals.groupBy(*CITY_DAY_KEY).agg(*totals, *aggregates)


def city_day_means(city_days: DataFrame) -> DataFrame:
    """Add each city's mean tips for the current day and for its previous observed day."""
    mean = expr("if(city_id IS NULL, NULL, try_divide(open_tips_sum, n_open_tips))")
    city_window = Window.partitionBy("city_id").orderBy("obs_date")
    return city_days.withColumn("day_mean", mean).withColumn(
        "earlier_mean", lag("day_mean").over(city_window)
    )


def overall_day_means(city_days: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute global mean tips for each day and the previous observed day, with any extra ``aggregates``."""
    mean = expr("try_divide(sum(tips_sum), sum(n_tips)) AS day_mean")
    daily_means = city_days.groupBy("obs_date").agg(mean, *aggregates)
    # Collect into a single array, which has only one entry per calendar day.
    collected_df = daily_means.selectExpr("sort_array(collect_list(struct(*))) AS days")
    return collected_df.selectExpr(
        "days", "posexplode(days) AS (index, day)"
    ).selectExpr("day.*", "get(days, index - 1).day_mean AS earlier_mean")


def fallback_mean() -> Column:
    """Return ``ma_7`` if its window is full, otherwise ``city_ma_7``, falling back to ``global_mean`` on null."""
    return expr(f"coalesce(if(n_obs_7 < {SHORT_WINDOW}, city_ma_7, ma_7), global_mean)")


def add_fallback_baseline(
    rolling_df: DataFrame,
    city_days: DataFrame | None = None,
    lag_by_row: bool = False,
    n_rows: int = 0,
) -> DataFrame:
    """Add ``city_ma_7``, ``global_mean`` and ``ma_7_fallback`` to rows that have the rolling features.

    The city and global means cover only the previous observed day. ``city_days`` defaults to the
    ``city_day_totals`` of ``rolling_df``; any extra columns it has are added in the same join.
    ``n_rows``, if known, is the row count of ``rolling_df`` and limits the number of sort tasks for that join.

    ``lag_by_row`` reproduces legacy results: only the lowest location id of each day gets the previous
    day's mean. All other locations get the current day's mean, which causes target leakage.
    """
    city_days = city_day_totals(rolling_df) if city_days is None else city_days
    lagged_mean = expr(
        "if(location_id = first_location_id, earlier_mean, day_mean)"
        if lag_by_row
        else "earlier_mean"
    )
    temp_cols = ("day_mean", "earlier_mean", *_TOTAL_COLUMNS)

    city_means = city_day_means(city_days).withColumnsRenamed(
        {"city_id": "_city_id", "obs_date": "_obs_date"}
    )
    if n_rows:
        # Partition by the same key expressions Spark generates for the null-safe join, to avoid another shuffle.
        rolling_df = repartition_by_row_count(
            rolling_df,
            n_rows,
            expr("coalesce(city_id, 0)"),
            isnull("city_id"),
            "obs_date",
        )
    # With a null-safe join, Spark filters neither use of ``city_days`` and can compute it once for both.
    joined_df = (
        rolling_df.join(
            city_means, expr("city_id <=> _city_id AND obs_date = _obs_date"), "left"
        )
        .withColumn("city_ma_7", lagged_mean)
        .drop("_city_id", "_obs_date", *temp_cols)
    )
    legacy_aggregates = (
        [F.min("first_location_id").alias("first_location_id")] if lag_by_row else []
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of locations.
    global_means = broadcast(overall_day_means(city_days, *legacy_aggregates))
    return (
        joined_df.join(global_means, "obs_date", "left")
        .withColumn("global_mean", lagged_mean)
        .drop(*temp_cols)
        .withColumn("ma_7_fallback", fallback_mean())
    )
