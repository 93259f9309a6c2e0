"""Check that window functions over a large panel keep task sizes bounded, even with few shuffle partitions."""

import csv
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from panelcast.operators import series
from panelcast.operators.features import assemble_open_day_features
from panelcast.operators.rolling import (
    add_open_day_rolling_features,
    add_open_week_features,
    add_rolling_features,
)
from panelcast.plans.preparation import repair_panel
from panelcast.sources.tables import get_schema_ddl
from tests.comparison import assert_same_rows

PANEL_SCHEMA = "row_id bigint, location_id bigint, obs_date date, city_id bigint, daily_sales double, daily_tips double"
FIRST_DAY = date(2025, 1, 1)
TASK_ROWS = 80


@pytest.fixture
def panel(frame, monkeypatch):
    monkeypatch.setattr(series, "TASK_ROWS", TASK_ROWS)
    rows = [
        (n, n // 4, FIRST_DAY + timedelta(days=n % 4), 1, 100.0, n % 13 or None)
        for n in range(6000)
    ]
    return frame(PANEL_SCHEMA, rows)


def get_max_partition_size(
    df: DataFrame, partition_expr: str = "spark_partition_id()"
) -> int:
    return (
        df.selectExpr("*", f"{partition_expr} AS part")
        .toPandas()
        .part.value_counts()
        .max()
    )


def test_open_day_windows_have_bounded_partition_size(panel):
    assert (
        get_max_partition_size(
            add_open_week_features(add_open_day_rolling_features(panel))
        )
        <= 2 * TASK_ROWS
    )


def test_open_day_join_on_city_day_has_bounded_partition_size(
    spark, frame, panel, capsys
):
    multi_city_df = panel.withColumn("city_id", expr("nullif(location_id DIV 2, 0)"))
    weather_df = frame(
        get_schema_ddl("city_weather"), [(1, FIRST_DAY, 9.0, 1.0, 5.0, 0.0, 1, "ashby")]
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features_df = assemble_open_day_features(multi_city_df, weather_df)
        features_df.explain("formatted")
        assert get_max_partition_size(features_df) <= 2 * TASK_ROWS
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        sum(
            ") Exchange" in node and "ma_28" in node
            for node in capsys.readouterr().out.split("\n\n")
        )
        == 1
    )


def test_training_features_have_bounded_partition_size(panel):
    repaired = repair_panel(panel)
    rolling_df = add_rolling_features(repaired.with_stored_rates().series())
    assert get_max_partition_size(rolling_df) <= 2 * TASK_ROWS
    assert_same_rows(rolling_df, add_rolling_features(repaired.imputed))
