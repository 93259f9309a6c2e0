"""Tests for Spark query plans with automatic broadcast joins disabled and skewed partitions split."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from panelcast.operators import lookups
from panelcast.operators.rolling import add_rolling_features
from panelcast.queries import (
    extraction,
    extraction_sql,
    features,
    features_sql,
    panel,
    panel_sql,
)
from panelcast.sources.scratch import materialize
from tests.comparison import assert_matches_sql

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@pytest.fixture(autouse=True)
def large_scale(spark):
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_shift_scans_use_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of
):
    plan = plan_of(extraction.daily_totals(spark, awkward_dir), "formatted")
    pushed_filters, read_schema = (
        " ".join(re.findall(f"{label}: (.*)", plan))
        for label in ("PushedFilters", "ReadSchema")
    )
    for predicate in (
        "GreaterThanOrEqual(business_date",
        "LessThan(business_date",
        "EqualTo(shift_period",
    ):
        assert predicate in pushed_filters
    assert (
        "net_sales" in read_schema
        and "recorded_at" not in read_schema
        and "fact_id" not in read_schema
    )


def test_dense_panel_is_not_shuffled(spark, awkward_dir, plan_of):
    dense_df = extraction.extract_panel(spark, awkward_dir)
    plan = plan_of(dense_df, "formatted")
    assert plan.index("Generate") < plan.index("Exchange")
    assert_matches_sql(dense_df, extraction_sql.DENSE_PANEL, awkward_dir)


def test_rolling_features_use_one_shuffle_and_three_sorts(frame, plan_of):
    df = frame(
        "location_id long, obs_date date, daily_tips double",
        [(1, date(2025, 1, 1), 2.0)],
    )
    plan = plan_of(add_rolling_features(materialize(df, "series")))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 3)


def test_features_scan_panel_and_weather_once(spark, awkward_dir, plan_of):
    features_df = features.assemble_features(spark, awkward_dir)
    assert_matches_sql(features_df, features_sql.FEATURE_TABLE, awkward_dir)
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        plan_of(features_df).split("== Initial Plan ==")[0],
    )
    assert sum("daily_tips" in scan and "obs_date" in scan for scan in scans) == 1
    assert sum("precip_mm" in scan for scan in scans) == 1


def find_city_only_shuffle_joins(plan: str) -> list[str]:
    return re.findall(
        r"(?:SortMerge|ShuffledHash)Join\S* \[city_id#\w+\], .*LeftOuter", plan
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 1000])
def test_id_encoding_avoids_shuffle_join_on_city_id_alone(
    spark, awkward_dir, plan_of, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    encoded_df = features.apply_id_codes(spark, awkward_dir)
    assert not find_city_only_shuffle_joins(plan := plan_of(encoded_df))
    assert ("_salt" in plan) == (max_broadcast_keys == 0)
    assert_matches_sql(encoded_df, features_sql.APPLIED_ID_CODES, awkward_dir)


def test_legacy_fill_propagates_values_across_partitions(spark, awkward_dir):
    filled_df = panel.fill_weather_gaps_literal(spark, awkward_dir)
    assert_matches_sql(filled_df, panel_sql.ROW_ORDER_FILLED_WEATHER, awkward_dir)
