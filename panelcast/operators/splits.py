"""Split each location's days into 'train', 'val' and 'test' sets of exact sizes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, xxhash64

HOLDOUT_PCT = 15
SEED = 42


def split_at_random(
    rows: DataFrame,
    test_pct: int = HOLDOUT_PCT,
    val_pct: int = HOLDOUT_PCT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``n_rows`` and ``data_split``. Assignment uses a seeded key hash, so it is independent of partitioning."""
    return _assign_splits(
        rows,
        [xxhash64(lit(seed), "location_id", "obs_date"), col("obs_date")],
        test_pct,
        val_pct,
    )


def split_by_time(
    rows: DataFrame, test_pct: int = HOLDOUT_PCT, val_pct: int = HOLDOUT_PCT
) -> DataFrame:
    """Add ``n_rows`` and ``data_split``, using the latest days for testing and the preceding days for validation."""
    return _assign_splits(rows, [desc("obs_date")], test_pct, val_pct)


def _assign_splits(
    rows: DataFrame, order_by: list[Column], test_pct: int, val_pct: int
) -> DataFrame:
    if min(test_pct, val_pct) < 0 or test_pct + val_pct >= 100:
        raise ValueError(
            f"Holding out {test_pct}% and {val_pct}% does not leave a training set."
        )
    window = Window.partitionBy("location_id").orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_test = f"(n_rows * {test_pct} DIV 100)"
    n_val = f"(n_rows * {val_pct} DIV 100)"
    split_sql = f"CASE WHEN _draw <= {n_test} THEN 'test' WHEN _draw <= {n_test} + {n_val} THEN 'val' ELSE 'train' END"
    return (
        rows.withColumns(
            {
                "n_rows": expr("count(*)").over(full_window),
                "_draw": row_number().over(window),
            }
        )
        .withColumn("data_split", expr(split_sql))
        .drop("_draw")
    )
