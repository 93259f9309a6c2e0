"""Check operators that avoid single-task bottlenecks against brute force, using low limits to cover every code path."""

import math
import random
import statistics

import pytest
from pyspark.sql.functions import col, count

from panelcast.operators.dedup import deduplicate_by_key
from panelcast.operators.quantiles import exact_median
from panelcast.operators.ranking import add_row_number, rank_top_n
from tests.comparison import collect_sorted_rows

INF = float("inf")
_rng = random.Random(3)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("max_sorted", [1, 200_000])
@pytest.mark.parametrize(
    "values",
    [
        [4.0],
        [1.0] * 500 + [3.0] * 500,
        [0.0] * 3000 + [_rng.gauss(0.5, 1) for _ in range(6001)],
        [_rng.paretovariate(0.1) for _ in range(20_000)],
    ],
    ids=["single", "two-values", "hot-value", "heavy-tail"],
)
def test_exact_median(frame, values, max_sorted):
    df = frame("x double", [(value,) for value in [*values, None]])
    assert exact_median(df, col("x"), max_sorted) == statistics.median(values)


def test_median_of_all_null_column_is_none(frame):
    assert exact_median(frame("x double", [(None,)]), col("x")) is None


def test_deduplicate_keeps_entire_first_row_including_nulls(frame):
    df = frame("key int, turn int, x int", [(1, 2, 5), (1, 1, None), (None, 3, 7)])
    assert collect_sorted_rows(
        deduplicate_by_key(df, ["key"], "turn", n=count("turn"))
    ) == [(None, 3, 7, 1), (1, 1, None, 2)]


def test_add_row_number_across_partitions(frame, uncoalesced):
    ids = _rng.sample(range(10**6), 900)
    df = frame(
        "kind string, id bigint",
        [("ab"[index % 3 == 0], value) for index, value in enumerate(ids)],
    )
    assert collect_sorted_rows(
        add_row_number(df, ["id"], "code"), "code", "id"
    ) == list(enumerate(sorted(ids)))
    per_kind_df = add_row_number(df, ["id"], "code", per="kind").filter("kind = 'b'")
    assert collect_sorted_rows(per_kind_df, "code", "id") == list(
        enumerate(sorted(ids[::3]))
    )
    assert add_row_number(df.filter("id < 0"), ["id"], "code").count() == 0


def test_rank_top_n_breaks_ties_by_sort_columns(frame):
    df = frame("id int, x double", [(3, 9.0), (1, 2.0), (2, 9.0)])
    assert collect_sorted_rows(rank_top_n(df, [-col("x"), col("id")], 2)) == [
        (1, 2, 9.0),
        (2, 3, 9.0),
    ]


def _reference_distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute great-circle distance from the chord between unit vectors, independently of the haversine formula."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )
