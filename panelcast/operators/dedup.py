"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_col: str, **aggregates: Column
) -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each key. ``order_col`` must be unique within a key.

    ``aggregates`` are computed over all rows of a key and added as columns, replacing any with the same name.
    Using an aggregation instead of a window means each task shuffles one row per key, regardless of how many
    duplicates it reads.
    """
    first_values = {
        name: expr(f"min_by(`{name}`, `{order_col}`)")
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*keys).agg(
        *(value.alias(name) for name, value in (first_values | aggregates).items())
    )
