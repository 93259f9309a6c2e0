"""Repartitioning helpers that bound partition size for a panel's windows, joins and sorts."""

import math

from pyspark.sql import DataFrame

from panelcast.functions import ColumnOrName

TASK_ROWS = 500_000


def get_partition_count(n_rows: int) -> int:
    return math.ceil(n_rows / TASK_ROWS)


def by_location(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition ``df`` (about ``n_rows`` rows) by location, so downstream per-location windows share one shuffle."""
    return repartition_by_row_count(df, n_rows, "location_id")


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *keys: ColumnOrName, ordered: bool = False
) -> DataFrame:
    """Hash-partition ``df`` (about ``n_rows`` rows) by ``keys`` or, if ``ordered``, range-partition and sort by them.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count. Daily rows compress
    well, but every window holds a sorted copy in memory, so large panels are partitioned by row count instead.
    """
    n_partitions = get_partition_count(n_rows)
    args = (
        keys
        if n_partitions <= df.sparkSession.sparkContext.defaultParallelism
        else (n_partitions, *keys)
    )
    return (
        df.repartitionByRange(*args).sortWithinPartitions(*keys)
        if ordered
        else df.repartition(*args)
    )
