"""Tests for reading and writing CSV files. All file contents, including the malformed ones, are synthetic."""

import gzip
import os
from datetime import date

import pytest
from pyspark.sql.functions import lit, month, nullif, spark_partition_id

from panelcast.operators.panel import clean_panel
from panelcast.operators.station_reports import build_station_days
from panelcast.queries.shared_sql import finite_or_null_sql, format_per_measure
from panelcast.session import run_concurrently
from panelcast.sources import folders
from panelcast.sources.csv_files import write_csv
from panelcast.sources.inputs import (
    PANEL_KEYS,
    read_panel,
    read_report_files,
    read_weather_folder,
)
from panelcast.sources.scratch import ScratchFolder, scratch_scope
from panelcast.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_sorted_rows

HEADER = "date,location_id,city_id,daily_sales,daily_tips"


def test_csv_round_trip_preserves_arbitrary_text(spark, awkward_dir, tmp_path):
    panel_df = read_table(spark, awkward_dir, "daily_panel")
    write_csv(panel_df.repartition(3), str(tmp_path / "panel"))
    string_columns = [name for name, dtype in panel_df.dtypes if dtype == "string"]
    expected = panel_df.withColumns(
        {name: nullif(name, lit("")) for name in string_columns}
    )
    assert_same_rows(read_panel(spark, str(tmp_path / "panel")), expected)


def test_columns_are_resolved_by_header_and_earlier_files_take_precedence(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(
        "\N{BYTE ORDER MARK}Date, Daily Tips ,DAILY SALES,City ID,Location_ID\r\n2024-05-01,1,10,3.0,7\r\n".encode()
    )
    lines = [
        "",
        f"{HEADER},extra",
        "2024-05-01,7,4,20,2,x",
        "2024-05-02,7,,N/A,3",
        "2024-05-02,7,,9,9",
        "3 rows",
    ]
    (tmp_path / "b c.csv").write_text("\n".join(lines))
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n2024-05-03 00:00:00,7,4,40,4\n".encode())
    )
    assert collect_sorted_rows(
        clean_panel(read_panel(spark, str(tmp_path))).drop("row_id")
    ) == [
        (7, date(2024, 5, 1), 3, 10, 1, 2),
        (7, date(2024, 5, 2), None, None, 3, 2),
        (7, date(2024, 5, 3), 4, 40, 4, 1),
    ]


def test_large_file_is_split_across_partitions_and_preserves_row_order(spark, tmp_path):
    (tmp_path / "panel.csv").write_text(
        "\n".join([HEADER, *(f"2024-05-01,{n},1,1,1" for n in range(3000))])
    )
    (tmp_path / "with_break.csv").write_text(
        f'{HEADER},location_name\n2024-05-01,3000,1,1,1,"two\nlines"'
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        panel_pdf = (
            read_panel(spark, str(tmp_path))
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert panel_pdf.task.nunique() > 4
    assert panel_pdf.row_id.is_unique
    assert list(panel_pdf.sort_values("row_id").location_id) == list(range(3001))
    assert list(panel_pdf.location_name.dropna()) == ["two\nlines"]


def test_data_rows_are_not_treated_as_headers(spark, tmp_path):
    (tmp_path / "panel.csv").write_text(
        "\n".join([HEADER, "no date,1,1,1,1", "date,2,1,1,1"])
    )
    assert collect_sorted_rows(
        read_panel(spark, str(tmp_path / "panel.csv")), "location_id"
    ) == [(1,), (2,)]


def test_read_panel_detects_partitioned_parquet(spark, awkward_dir, tmp_path):
    panel_df = read_table(spark, awkward_dir, "daily_panel")
    panel_df.withColumn("month", month("obs_date")).write.partitionBy("month").parquet(
        str(tmp_path / "panel")
    )
    assert_same_rows(read_panel(spark, str(tmp_path / "panel")), panel_df)


def test_read_panel_validates_path_and_required_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no panel"):
        read_panel(spark, str(tmp_path / "panel.csv"))
    (tmp_path / "panel.csv").write_text(
        "date,location_id,city_id,daily_tips\n2024-05-01,7,4,2\n"
    )
    with pytest.raises(ValueError, match="lacks daily_sales"):
        read_panel(spark, str(tmp_path))
    lenient_df = read_panel(spark, str(tmp_path), required=PANEL_KEYS)
    assert collect_sorted_rows(lenient_df, "daily_sales", "daily_tips") == [(None, "2")]
    with pytest.raises(ValueError, match="missing: city_id"):
        read_panel(spark, lenient_df.drop("city_id"))


def test_unreadable_weather_files_are_skipped_and_logged(spark, tmp_path, caplog):
    (tmp_path / "weather_no-date.csv").write_text("temp_max,city_id\n1,1\n")
    (tmp_path / "weather_noise.csv").write_bytes(bytes(range(256)) + b"," * 30_000)
    (tmp_path / "notes.csv").write_text("date,city_id\n2024-05-01,9\n")
    with pytest.raises(FileNotFoundError, match="no readable"):
        read_weather_folder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no weather folder"):
        read_weather_folder(spark, str(tmp_path / "absent"))

    (tmp_path / "weather_a+b c.csv").write_text(
        'City,Precip MM,city_id,DATE\n" A\nb ",2.5,1,2024-05-01\n'
    )
    (tmp_path / "weather_.csv").write_text("date,temp_max,city_id\n2024-05-02,M,2\n")
    weather_df = read_weather_folder(spark, str(tmp_path))
    assert collect_sorted_rows(
        weather_df, "city_id", "temp_max", "precip_mm", "city", "file_city"
    ) == [
        (1, None, 2.5, "a\nb", "a+b c"),
        (2, None, None, "", ""),
    ]
    assert "weather_no-date.csv lacks date" in caplog.text
    assert "weather_noise.csv lacks date, city_id" in caplog.text


def test_report_ids_are_assigned_in_download_order(spark, tmp_path):
    downloads = {
        "again/7_2024.csv": (20, b"Date,Max Temp (\xb0C)\n2024-01-01,5"),
        "7_2024.csv": (10, b"busy"),
    }
    for name, (mtime, content) in {**downloads, "notes.csv": (30, b"x")}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))
    station_days_df = build_station_days(read_report_files(spark, str(tmp_path)))
    assert collect_sorted_rows(
        station_days_df, "report_id", "station_id", "report_year", "temp_max"
    ) == [(1, 7, 2024, 5)]


def test_scratch_folders_are_created_in_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert ScratchFolder(spark, "test").path.startswith(
        f"{checkpoint_dir.rstrip('/')}/panelcast-test-"
    )


def test_scratch_scope_deletes_only_its_own_folders_across_threads_and_failures(spark):
    before_scope = ScratchFolder(spark, "test")
    with pytest.raises(InterruptedError), scratch_scope():
        (in_thread,) = run_concurrently(spark, lambda: ScratchFolder(spark, "test"))
        with scratch_scope():
            nested = ScratchFolder(spark, "test")
        assert folders.exists(spark, in_thread.path) and not folders.exists(
            spark, nested.path
        )
        raise InterruptedError
    after_scope = ScratchFolder(spark, "test")
    assert [
        folders.exists(spark, folder.path)
        for folder in (before_scope, in_thread, after_scope)
    ] == [True, False, True]
