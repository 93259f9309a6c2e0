"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import csv
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.sources.tables import SCHEMAS, get_table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{get_table_path(data_dir, name)}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir), tolerance)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame, tolerance: float = 1e-9
) -> None:
    assert_same_table(
        actual.toArrow(), expected.select(*actual.columns).toArrow(), tolerance
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and values match, ignoring row order. Floats may differ within ``tolerance``."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col, strict=True))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(index, 1).to_pylist()} is not {expected.slice(index, 1).to_pylist()}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def compute_reference_loss(
    predicted, actual, underprediction_weight: float = 1.5
) -> float:
    """Compute the asymmetric Huber training loss independently of the library, ignoring missing values."""
    error = np.asarray(predicted, float) - np.asarray(actual, float)
    loss = np.where(np.abs(error) < 5, error**2 / 10, np.abs(error) - 2.5)
    return float(np.nanmean(np.where(error < 0, underprediction_weight, 1) * loss))


def read_csv_folder(csv_dir) -> list[dict[str, str]]:
    """Read a directory of CSV files with headers, in file order, as an external consumer would."""
    records = []
    for path in sorted(Path(csv_dir).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records
