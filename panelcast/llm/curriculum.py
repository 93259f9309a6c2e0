"""Curriculum sampling: mix data sources using weights that vary over the course of training."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.operators.ranking import add_row_number
from panelcast.session import get_shuffle_partitions
from panelcast.sources.scratch import materialize

_PLAN_COLUMNS = ("source_size", "target", "taken", "positions")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources in ``docs``, sorted by code point with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", col("source").isNull())
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    ranked = add_row_number(sources, ["unnamed", "source"], "rank")
    return ranked.select(
        "source", schedule_array[col("rank") % len(schedules)].alias("weights")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_ratio: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, and at which positions in training.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (token count). ``schedules`` holds the ``weights`` of each
    ``source`` at evenly spaced points from the start to the end of training, linearly interpolated in between.

    The token budget, ``budget_ratio`` times the total token count, is allocated to sources in proportion to the
    integrals of their schedules. Each source's ``target`` is capped at ``max_repeats`` times its ``source_size``, and
    the excess is redistributed to the others. Each source cycles through its documents in a seeded random order until
    the target is met to within half a document. Its cumulative token demand follows the integral of its schedule, and
    each sample is placed at the training progress, from 0 to 1, at which that demand reaches the sample's midpoint.
    ``positions`` lists these values for each document, and ``taken`` is their count times the document's size.

    Running totals are computed per hash range within each source, so a large source is spread over many tasks. The
    result does not depend on how the input is partitioned.

    A null source is treated as a regular source. Null and negative sizes are treated as 0. Documents with size 0, or
    whose source has no schedule, are never sampled. Null and negative weights are treated as 0. If a source has several
    schedules, the lexicographically greatest is used. Duplicate rows are treated as separate documents. Other columns
    pass through, unless their names collide with an output column.
    """
    range_bits = (8 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    keyed = docs.drop(*_PLAN_COLUMNS).select(
        struct("*").alias("doc"),
        # Wrap the source in a struct to make the join key null-safe.
        struct("source").alias("origin"),
        greatest(col("size").cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), "doc_id", "size").alias("draw"),
    )
    keyed = keyed.withColumn("range", shiftright("draw", 64 - range_bits))
    ranges = materialize(
        keyed.groupBy("origin", "range").agg(F.sum("size").alias("range_size")),
        "ranges",
    )
    targets = _compute_source_targets(ranges, schedules, budget_ratio, max_repeats)
    range_start = _exclusive_running_sum(
        "range_size", Window.partitionBy("origin").orderBy("range")
    )
    ranges = ranges.withColumn("range_start", range_start).join(targets, "origin")

    offset_in_range = _exclusive_running_sum(
        "size", Window.partitionBy("origin", "range").orderBy("draw")
    )
    joined = keyed.join(ranges, ["origin", "range"])
    joined = joined.withColumn(
        "middle", col("range_start") + offset_in_range + col("size") / 2
    )
    offsets = array(
        *(
            col("middle") + epoch * col("source_size")
            for epoch in range(math.ceil(max_repeats))
        )
    )
    offsets = F.filter(
        offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        offsets, lambda offset: _inverse_schedule_cdf(offset / col("target"))
    )
    tokens_used = col("size") * size("positions")
    return (
        joined.withColumn("positions", positions)
        .withColumn("taken", tokens_used)
        .select("doc.*", *_PLAN_COLUMNS)
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per sample, globally sorted by ``position`` with ``doc_id`` as the tiebreaker."""
    return (
        plan.withColumn("position", explode("positions"))
        .drop(*_PLAN_COLUMNS)
        .orderBy("position", "doc_id")
    )


def _exclusive_running_sum(column: str, window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _compute_source_targets(
    ranges: DataFrame, schedules: DataFrame, budget_ratio: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, ``weights`` and cumulative schedule integrals (``areas``)."""
    source_schedules = schedules.groupBy(struct("source").alias("origin")).agg(
        F.max("weights").alias("weights")
    )
    weights = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    constant_weights = array_repeat(coalesce(get(weights, 0), lit(0.0)), 2)
    weights = when(size(weights) > 1, weights).otherwise(constant_weights)
    areas_sql = """aggregate(
        sequence(1, size(weights) - 1), array(0D),
        (areas, k) -> array_append(areas, areas[k - 1] + (weights[k - 1] + weights[k]) / 2))"""
    sources = (
        ranges.groupBy("origin")
        .agg(F.sum("range_size").alias("source_size"))
        .join(source_schedules, "origin", "left")
        .withColumn("weights", weights)
        .withColumn("areas", expr(areas_sql))
        .withColumn("weight", expr("element_at(areas, -1) / (size(areas) - 1)"))
    )
    sources = materialize(sources, "sources")
    weight = col("weight")
    cap = max_repeats * col("source_size")

    # Water-filling: the tokens per unit of weight increase whenever more sources reach their cap.
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (cap <= tokens_per_weight * weight).cast("int")
        sums = [
            F.sum(term)
            for term in (
                is_capped,
                col("source_size"),
                is_capped * cap,
                (1 - is_capped) * weight,
            )
        ]
        n_capped, total_tokens, capped_tokens, uncapped_weight = sources.agg(
            *sums
        ).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            return sources.withColumn(
                "target", least(cap.cast("double"), tokens_per_weight * weight)
            )
        tokens_per_weight = (
            budget_ratio * total_tokens - capped_tokens
        ) / uncapped_weight
        prev_n_capped = n_capped


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Invert the schedule's piecewise quadratic CDF to find when a source reaches ``fraction`` of its target."""
    weights, areas = col("weights"), col("areas")
    target_area = fraction * element_at(areas, -1)
    index = size(F.filter(areas, lambda area: area < target_area)) - 1
    remainder = target_area - areas[index]
    intercept = weights[index]
    slope = weights[index + 1] - weights[index]
    offset = (
        2
        * remainder
        / (
            intercept
            + sqrt(greatest(intercept * intercept + 2 * slope * remainder, lit(0.0)))
        )
    )
    return (index + offset) / (size(weights) - 1)
