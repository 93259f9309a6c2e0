"""Tests for persisted tables and their streaming ingestion, including failures between write and commit."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr
from panelcast.incremental.upserts import (
    CleanPanelTable,
    DailyTotalsTable,
    StationWeatherTable,
)
from panelcast.queries import panel_sql
from panelcast.sources import folders
from panelcast.sources.tables import read_table, get_schema_ddl
from tests.comparison import assert_matches_sql, collect_sorted_rows

JUNE_START = date(2025, 6, 1)
# The first batch includes only some of the locations for its last date.
FIRST_BATCH_FILTER = (
    "(obs_date < '2025-06-03' OR obs_date = '2025-06-03' AND location_id % 2 = 0)"
)


@pytest.fixture
def stop_before_recording(monkeypatch):
    """Return a helper that makes the next increment fail after writing its files but before committing."""

    def inject_failure() -> None:
        def fail_once(*_) -> None:
            monkeypatch.undo()
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(folders, "mark", fail_once)

    return inject_failure


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, stop_before_recording):
    """Return a helper that runs a streaming job on one batch per filter, failing and retrying the last batch once."""

    def run_batches(start_stream, table_names: list[str], batch_filters: list[str]):
        input_dirs = [str(tmp_path / name) for name in table_names]
        for batch_filter in batch_filters:
            for name, input_dir in zip(table_names, input_dirs, strict=True):
                read_table(spark, awkward_dir, name).filter(batch_filter).write.mode(
                    "append"
                ).parquet(input_dir)
            if batch_filter == batch_filters[-1]:
                stop_before_recording()
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    start_stream(
                        spark, *input_dirs, table_dir=str(tmp_path / "table")
                    ).query.awaitTermination()
            query, table = start_stream(
                spark, *input_dirs, table_dir=str(tmp_path / "table")
            )
            query.awaitTermination()
        return table

    return run_batches


def test_upsert_is_idempotent_and_preserves_unaffected_partitions(
    spark, awkward_dir, tmp_path
):
    panel_df = read_table(spark, awkward_dir, "daily_panel")
    table = CleanPanelTable(spark, str(tmp_path))
    assert (
        table.apply("nothing", panel_df.filter("false")) and table.read().count() == 0
    )
    is_late = expr("month(obs_date) = 6 AND row_id < 300")
    table.apply("first", panel_df.filter(~is_late))
    august_files = set(tmp_path.glob("rows/part=2025-08-*/*/*"))
    assert [table.apply("late", panel_df.filter(is_late)) for _ in range(2)] == [
        True,
        False,
    ]
    assert table.applied() == ["nothing", "first", "late"]
    assert set(tmp_path.glob("rows/part=2025-08-*/*/*")) == august_files != set()
    assert_matches_sql(table.read(), panel_sql.CLEAN_PANEL, awkward_dir)
    with pytest.raises(ValueError, match="name"):
        table.apply("../elsewhere", panel_df)


def make_panel_df(frame, row_id: int, days: list[date]):
    return frame(
        get_schema_ddl("daily_panel"),
        [(row_id, day, 7, *[None] * 6, str(row_id)) for day in days],
    )


def test_rows_read_per_upsert_do_not_grow_with_table_history(spark, frame, tmp_path):
    rows_read = []

    class ReadCountingTable(CleanPanelTable):
        def _merge(self, existing_df, updates_df):
            rows_read.append(existing_df.count())
            return super()._merge(existing_df, updates_df)

    table = ReadCountingTable(spark, str(tmp_path))
    for batch_id in range(20):
        table.apply(
            f"step-{batch_id}",
            make_panel_df(
                frame,
                batch_id,
                [JUNE_START, JUNE_START + timedelta(weeks=batch_id + 1)],
            ),
        )
    assert rows_read == [0] + [1] * 19
    assert collect_sorted_rows(table.read(), "n_copies") == [(1,)] * 20 + [(20,)]


def test_uncommitted_increment_stays_invisible_after_later_commit(
    spark, frame, tmp_path, stop_before_recording
):
    table, (week_1, week_2, week_3) = CleanPanelTable(spark, str(tmp_path)), (
        JUNE_START + timedelta(weeks=n) for n in range(3)
    )
    table.apply("old", make_panel_df(frame, 9, [week_1, week_2]))
    stop_before_recording()
    with pytest.raises(InterruptedError):
        table.apply("stopped", make_panel_df(frame, 1, [week_1, week_2, week_3]))
    assert collect_sorted_rows(table.read(), "obs_date", "daily_tips") == [
        (week_1, 9),
        (week_2, 9),
    ]
    table.apply("other", make_panel_df(frame, 5, [week_1]))
    assert collect_sorted_rows(table.read(), "obs_date", "daily_tips") == [
        (week_1, 5),
        (week_2, 9),
    ]
    assert table.apply("stopped", make_panel_df(frame, 1, [week_1, week_2, week_3]))
    assert collect_sorted_rows(table.read(), "obs_date", "daily_tips", "n_copies") == [
        (week_1, 1, 3),
        (week_2, 1, 2),
        (week_3, 1, 1),
    ]


def test_daily_totals_include_shifts_added_between_increments(spark, frame, tmp_path):
    table = DailyTotalsTable(spark, str(tmp_path / "table"), str(tmp_path / "shifts"))
    for shift_id in (1, 2):
        row = shift_id, 7, datetime(2025, 6, shift_id, 12, tzinfo=UTC), False, "", False
        frame(get_schema_ddl("shifts"), [row]).write.mode("append").parquet(
            str(tmp_path / "shifts")
        )
        facts_df = frame(
            "shift_id bigint, fact_kind string, amount decimal(18,4)",
            [(shift_id, "tips", Decimal(shift_id))],
        )
        table.apply(f"step-{shift_id}", facts_df)
    assert collect_sorted_rows(table.totals(), "daily_tips") == [(1,), (2,)]


def test_failed_download_deletes_station_year_until_newer_report(
    spark, frame, tmp_path
):
    table = StationWeatherTable(spark, str(tmp_path))
    valid_payload = "Date,Max Temp\n2024-01-01,5"
    for report_id, payload, n_days in (
        (2, valid_payload, 1),
        (3, None, 0),
        (1, valid_payload, 0),
        (4, valid_payload, 1),
        (4, valid_payload, 1),
    ):
        report_df = frame(
            get_schema_ddl("station_reports"), [(report_id, 7, 2024, payload)]
        )
        table.apply(f"step-{table.n_applied()}", report_df)
        assert table.read().count() == n_days
    with pytest.raises(ValueError, match="is partitioned by"):
        StationWeatherTable(spark, str(tmp_path), n_buckets=3).apply(
            "resized", report_df
        )
