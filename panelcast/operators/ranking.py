"""Global row numbering and ranking without moving all rows into a single partition."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from panelcast.sources.scratch import materialize

_OFFSETS_SCHEMA = pa.schema(
    [("_range", pa.int32()), ("_group", pa.string()), ("_offset", pa.int64())]
)


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, per: str | None = None
) -> DataFrame:
    """Add a zero-based row number as ``output_col``, ordered by ``order_by``. The ordering must have no ties.

    Range partitions are sorted in parallel, and each is offset by the row count of the preceding partitions.
    ``per`` names a low-cardinality string column; numbering restarts for each of its values.
    """
    grouped = df.withColumn("_group", col(per) if per else lit(""))
    sorted_df = grouped.orderBy("_group", *order_by).selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    # Spark resamples the range boundaries on every evaluation, so materialize to keep counts and rows consistent.
    sorted_df = materialize(sorted_df, "ranges")
    partition_stats = (
        sorted_df.groupBy("_range", "_group")
        .agg(F.min("_serial"), count("_serial"))
        .collect()
    )

    offsets, running_counts = [], Counter()
    for partition_id, group, first_serial, size in sorted(partition_stats):
        offsets.append(
            {
                "_range": partition_id,
                "_group": group,
                "_offset": running_counts[group] - first_serial,
            }
        )
        running_counts[group] += size
    # Small enough to broadcast: one row per shuffle partition and group.
    offsets_df = broadcast(
        df.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, _OFFSETS_SCHEMA))
    )
    numbered = sorted_df.join(offsets_df, ["_range", "_group"]).withColumn(
        output_col, expr("_serial + _offset")
    )
    return numbered.drop("_range", "_group", "_serial", "_offset")


def rank_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted ascending by ``order_by``, with a one-based ``list_rank``."""
    entry = struct(struct(*order_by).alias("key"), struct(*df.columns).alias("row"))
    top = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top.selectExpr("posexplode(entries.row)").selectExpr(
        "pos + 1 AS list_rank", "col.*"
    )
