"""Rolling window features for each location's time series.

The input has one row per location and day. Window frames count rows, not calendar days, and exclude the
current row to prevent target leakage. All windows share one shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, last, weekday

from panelcast.functions.dates import week_start
from panelcast.operators.series import by_location

SHORT_WINDOW = 7
LONG_WINDOW_SIZE = 28
WEEKDAY_WINDOW_SIZE = 4
# Weight of the latest value in the exponentially weighted moving average (EWMA).
EWMA_ALPHA = 0.3

ROLLING_MEAN_COLUMNS = ("ma_7", "ma_28", "ma_dow_4", "ewma_03")
ROLLING_COLUMNS = ("ma_7", "ma_28", "n_obs_7", "n_obs_28", "ma_dow_4", "ewma_03")

# Number of steps for a weight to decay by a factor of 1e-100, far below double precision.
_DECAY_STEPS = int(math.log(1e-100) / math.log(1 - EWMA_ALPHA))


def add_rolling_features(
    df: DataFrame,
    series: Sequence[str] = ("location_id",),
    target: str = "daily_tips",
    ewma_input: str | None = None,
) -> DataFrame:
    """Add ``ROLLING_COLUMNS``, partitioned by the key columns in ``series``. Nulls are ignored.

    ``ewma_input`` names the column to use for the EWMA instead of ``target``.
    """
    by_date = Window.partitionBy(*series).orderBy("obs_date")
    short_window = by_date.rowsBetween(-SHORT_WINDOW, -1)
    long_window = by_date.rowsBetween(-LONG_WINDOW_SIZE, -1)
    rolling_df = df.withColumns(
        {
            "ma_7": avg(target).over(short_window),
            "ma_28": avg(target).over(long_window),
            "n_obs_7": count(target).over(short_window),
            "n_obs_28": count(target).over(long_window),
            "_n_earlier": count(ewma_input or target).over(
                by_date.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    weekday_window = Window.partitionBy(*series, weekday("obs_date")).orderBy(
        "obs_date"
    )
    return _add_ewma(rolling_df, series, ewma_input or target).withColumn(
        "ma_dow_4",
        avg(target).over(weekday_window.rowsBetween(-WEEKDAY_WINDOW_SIZE, -1)),
    )


def _add_ewma(df: DataFrame, series: Sequence[str], value_col: str) -> DataFrame:
    """Add ``ewma_03`` at a constant cost per row. Requires ``_n_earlier``, the count of preceding values.

    The EWMA recurrence expands to a geometrically weighted sum, which a running sum can compute if all
    weights are relative to one fixed step. Those weights would underflow in a long series, so it is split
    into blocks, each weighted relative to its own end. Each row combines its block's running sum with the
    previous block's total; older values have weights below 1e-100.
    """
    decay, steps = f"{1 - EWMA_ALPHA}D", _DECAY_STEPS
    weighted = df.selectExpr(
        "*",
        f"_n_earlier DIV {steps} AS _block",
        f"_n_earlier % {steps} AS _step",
        f"{value_col} * if(_n_earlier = 0, 1, {EWMA_ALPHA}D) * pow({decay}, {steps} - 1 - _step) AS _term",
    )
    current_block_window = (
        Window.partitionBy(*series, "_block")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_block_window = (
        Window.partitionBy(*series).orderBy("_block").rangeBetween(-1, -1)
    )
    # Derive the block total from the running sum to avoid an extra sort.
    block_total = expr("max_by(nvl(_so_far, 0) + nvl(_term, 0), obs_date)")
    ewma_sql = f"nvl(_so_far, 0) / pow({decay}, {steps} - _step) + nvl(_before, 0) * pow({decay}, _step)"
    return (
        weighted.withColumn("_so_far", F.sum("_term").over(current_block_window))
        .withColumn("_before", block_total.over(previous_block_window))
        .withColumn("ewma_03", expr(f"if(_n_earlier > 0, {ewma_sql}, NULL)"))
        .drop("_n_earlier", "_block", "_step", "_term", "_so_far", "_before")
    )


def add_observation_count(panel: DataFrame) -> DataFrame:
    """Add each location's count of non-null tips, and flag locations with too few for their own baseline."""
    with_counts = panel.withColumn(
        "n_obs", count("daily_tips").over(Window.partitionBy("location_id"))
    )
    return with_counts.withColumn("needs_fallback", col("n_obs") < SHORT_WINDOW)


def add_open_flag(panel: DataFrame) -> DataFrame:
    """Add ``is_open`` if absent: true when sales or tips are non-null. Only meaningful before imputation."""
    if "is_open" in panel.columns:
        return panel
    return panel.withColumn(
        "is_open", expr("daily_sales IS NOT NULL OR daily_tips IS NOT NULL")
    )


def add_open_day_rolling_features(panel: DataFrame) -> DataFrame:
    """Add ``ROLLING_COLUMNS`` over open days only. Means are forward-filled across gaps; counts are not.

    This triggers a count of ``panel``, so it should be materialized.
    """
    rolling_df = add_rolling_features(
        by_location(add_open_flag(panel), panel.count()),
        series=("location_id", "is_open"),
    )
    masked_df = rolling_df.withColumns(
        {name: expr(f"if(is_open, {name}, NULL)") for name in ROLLING_COLUMNS}
    )
    fill_window = (
        Window.partitionBy("location_id")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return masked_df.withColumns(
        {
            name: last(name, ignorenulls=True).over(fill_window)
            for name in ROLLING_MEAN_COLUMNS
        }
    )


def add_open_week_features(df: DataFrame) -> DataFrame:
    """Add the location's count and percentage of open days in the row's full Monday-to-Sunday week."""
    week_window = Window.partitionBy("location_id", week_start("obs_date"))
    with_counts = df.withColumn(
        "days_open_this_week", count_if("is_open").over(week_window).cast("int")
    )
    return with_counts.withColumn(
        "pct_open_week", expr("100D * days_open_this_week / 7")
    )
