"""Check that large report payloads are shuffled only when necessary, even with automatic broadcast joins disabled."""

import re

import pytest

from panelcast.operators import station_reports
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import get_schema_ddl
from tests.comparison import collect_sorted_rows


@pytest.fixture
def reports(spark, frame):
    """Yield two synthetic reports for each of three stations. Each report's only reading equals its ID."""
    report_rows = [(n, n % 3, 2024, f"Date,Max Temp\n2024-01-01,{n}") for n in range(6)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield materialize(frame(get_schema_ddl("station_reports"), report_rows), "reports")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def moves_of_texts(capsys):
    """Return a helper that lists a plan's payload shuffles, payload sorts and report_id joins in execution order."""

    def get_payload_plan_nodes(df) -> list[str]:
        df.explain("formatted")
        pattern = (
            r"\) (?:(Exchange|Sort)\nInput .*payload|\w+(Join)\nLeft keys .*report_id)"
        )
        return [
            exchange_or_sort or join
            for exchange_or_sort, join in re.findall(pattern, capsys.readouterr().out)
        ]

    return get_payload_plan_nodes


def test_count_valid_cells_does_not_shuffle_payloads(reports, moves_of_texts):
    counts_df = station_reports.count_valid_cells(reports)
    assert moves_of_texts(counts_df) == ["Join"]
    assert collect_sorted_rows(counts_df, "station_id", "valid_cells") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


def test_build_station_days_filters_payloads_before_shuffle(
    frame, reports, moves_of_texts
):
    station_days_df = station_reports.build_station_days(
        reports, stations=frame("station_id bigint", [(1,)])
    )
    assert moves_of_texts(station_days_df) == ["Join", "Exchange"]
    assert collect_sorted_rows(station_days_df, "station_id", "temp_max") == [(1, 4.0)]


def test_payloads_are_shuffled_once_when_ids_exceed_broadcast_limit(
    reports, moves_of_texts, monkeypatch
):
    monkeypatch.setattr(station_reports, "MAX_BROADCAST_REPORTS", 5)
    station_days_df = station_reports.build_station_days(reports)
    assert moves_of_texts(station_days_df) == ["Exchange", "Sort", "Join"]
    assert collect_sorted_rows(station_days_df, "station_id", "temp_max") == [
        (0, 3.0),
        (1, 4.0),
        (2, 5.0),
    ]
