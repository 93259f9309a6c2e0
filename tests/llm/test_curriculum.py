import random

import numpy as np
import pytest

from panelcast.llm import queries
from panelcast.llm.curriculum import (
    assign_schedules_round_robin,
    plan_curriculum,
    build_training_order,
)
from tests.llm.made_up import add_conflicting_columns

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def test_assigns_schedules_in_code_point_order_with_nulls_last(frame):
    docs = frame(
        "source string", [(name,) for name in ("b", None, "😀", "￿", "B", "b")]
    )
    weights_by_source = dict(
        assign_schedules_round_robin(docs, [(5,), (2,), (1,)]).collect()
    )
    assert weights_by_source == {"B": [5], "b": [2], "￿": [1], "😀": [5], None: [2]}


def test_redistributes_excess_budget_until_no_target_exceeds_its_cap(frame):
    sizes = {"a": 10, "b": 90, "c": 300, None: 200}
    docs = frame(
        SIZED_DOCS_SCHEMA,
        [(n, source, 10) for source, size in sizes.items() for n in range(size // 10)],
    )
    schedules = frame(
        SCHEDULES_SCHEMA,
        [("a", [5.0]), ("b", [0.0, 2.0]), ("c", [1.0]), (None, [1.0, 1.0, 1.0])],
    )
    totals_df = (
        plan_curriculum(docs, schedules, budget_ratio=1.5)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    assert set(map(tuple, totals_df.collect())) == {
        ("a", 10, 20.0, 20),
        ("b", 90, 180.0, 180),
        ("c", 300, 350.0, 350),
        (None, 200, 350.0, 350),
    }


def test_cumulative_tokens_match_schedule_integral(frame):
    rng = random.Random(1)
    weights_by_source = {
        "rising": [0.0, 4.0],
        "paused": [4.0, 0.0, 0.0, 8.0],
        "level": [2.0, 2.0],
    }
    rows = [
        (n, rng.choice(list(weights_by_source)), rng.randint(1, 40))
        for n in range(1500)
    ]
    schedules = frame(SCHEDULES_SCHEMA, weights_by_source.items())
    training_order = build_training_order(
        plan_curriculum(frame(SIZED_DOCS_SCHEMA, rows), schedules, 1.5)
    ).toPandas()

    assert (
        training_order.position.is_monotonic_increasing
        and training_order.doc_id.value_counts().max() == 2
    )
    position_grid = np.linspace(0, 1, 60_001)
    target = sum(size for *_, size in rows) / 2
    for source, weights in weights_by_source.items():
        cumulative_weights = np.interp(
            position_grid, np.linspace(0, 1, len(weights)), weights
        ).cumsum()
        source_rows = training_order[training_order.source == source]
        expected_tokens = np.interp(
            source_rows.position,
            position_grid,
            target * cumulative_weights / cumulative_weights[-1],
        )
        assert expected_tokens == pytest.approx(
            source_rows["size"].cumsum() - source_rows["size"] / 2, abs=2
        )
        assert abs(source_rows["size"].sum() - target) <= 20
    repartitioned_order = build_training_order(
        plan_curriculum(
            frame(SIZED_DOCS_SCHEMA, rows[::-1]).repartition(3), schedules, 1.5
        )
    ).toPandas()
    assert repartitioned_order.equals(training_order)


def test_handles_edge_case_rows_and_conflicting_columns(frame):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 10**12),
        (2, "a", None),
        (3, "a", -4),
        (4, "b", 0),
        (5, "unplanned", 9),
    ]
    schedules = frame(
        SCHEDULES_SCHEMA,
        [("a", [None, -1.0, 3.0]), ("a", None), ("b", [1.0]), ("absent", [])],
    )
    plan_df = plan_curriculum(
        add_conflicting_columns(
            frame(SIZED_DOCS_SCHEMA, rows), "target", "doc", "range", "weights"
        ),
        schedules,
        5.0,
    )
    result = plan_df.orderBy("doc_id").collect()
    assert [row.taken for row in result] == [2 * 10**12, 10, 10, 0, 0, 0, 0]
    assert result[1].positions != result[2].positions
    assert (result[-1].target, result[-1].doc, result[-1].weights) == (
        0.0,
        "doc",
        "weights",
    )


def test_empty_table(frame):
    docs = frame(SIZED_DOCS_SCHEMA, [])
    assert (
        build_training_order(
            plan_curriculum(docs, assign_schedules_round_robin(docs, [(1,)]))
        ).collect()
        == []
    )


def test_curriculum_mix_allocates_full_budget(spark, small_dir):
    mix = queries.curriculum_mix(spark, small_dir).toPandas()
    source_stats = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest / 2
    ).all() and (mix.taken <= 2 * mix["size"]).all()
