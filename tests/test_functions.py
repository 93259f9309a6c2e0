from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from panelcast.functions.dates import (
    DateRange,
    leading_date,
    leading_year,
    utc_day,
    week_start,
)
from panelcast.functions.errors import error_metrics
from panelcast.functions.json import has_truthy_flag
from panelcast.functions.numbers import finite, parse_id, parse_number
from panelcast.functions.text import lookup_name, slug, split_csv_line, trim


@pytest.fixture
def check(frame):
    """Return a helper asserting that ``column_fn`` maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, dtype: str = "string") -> None:
        results = (
            frame(f"x {dtype}", [(value,) for value in cases])
            .select(column_fn(col("x")))
            .collect()
        )
        assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases

    return assert_cases


def test_parse_number_accepts_only_decimal_numbers(check):
    valid_cases = {
        " 12.5\t": 12.5,
        "+3": 3,
        ".5": 0.5,
        "7.": 7,
        "-1e3": -1000,
        "\N{NO-BREAK SPACE}2\n": 2,
    }
    invalid_inputs = [
        "",
        " ",
        None,
        "Missing Data",
        "N/A",
        "nan",
        "inf",
        "1,200",
        "$5",
        "1d",
        "1e999",
        ".",
        "1 2",
        "0x1",
    ]
    check(parse_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_id_preserves_64_bit_precision(check):
    max_long = 2**63 - 1
    check(parse_id, {" 12.9 ": 12, "-1.5": -1, "1e3": 1000, "7": 7, "7b": None})
    check(
        parse_id,
        {f"{max_long}": max_long, f"{max_long}.0": max_long, f"{max_long + 1}": None},
    )


def test_finite_replaces_nan_and_infinity_with_null(check):
    check(
        finite,
        {
            1e308: 1e308,
            -2.5: -2.5,
            float("inf"): None,
            float("-inf"): None,
            float("nan"): None,
        },
        "double",
    )


def test_name_normalization(check):
    check(trim, {"\t a  b \r\n": "a  b", " ": ""})
    check(slug, {" St. Vell's\t": "st__vell_s", "Île (Nord)": "_le__nord_", "": ""})
    check(
        lookup_name, {"St. Vell's": "st vells", " Éclair-Sud ": "clair-sud", "? a": "a"}
    )


def test_split_csv_line(check):
    cases = {
        "a, b ,": ["a", "b", ""],
        '" a,b ","""",""': ["a,b", '"', ""],
        '5" deep, 3" more': ['5" deep', '3" more'],
    }
    check(
        split_csv_line, cases | {f'"{"x, " * 20_000}y",z': ["x, " * 20_000 + "y", "z"]}
    )


def test_flag_truthiness_depends_on_json_type(check):
    falsy = {
        f'{{"k": {value}}}': False
        for value in ("null", "false", "0", "0e3", '""', "[]", "{ }")
    }
    truthy = {
        f'{{"k": {value}}}': True
        for value in ("true", '"false"', '"0"', '"null"', "[0]", "-1")
    }
    invalid = dict.fromkeys(
        [None, "", '{"k": true', '{"k": true}}', '{"k": true}, {}', "true"], False
    )
    check(
        lambda text: has_truthy_flag(text, ["k"]),
        falsy | truthy | invalid | {'{"k": 0, "k": 1}': True},
    )


def test_date_functions(check):
    boundary_timestamps = [
        datetime(2024, 5, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    check(
        utc_day,
        {timestamp: timestamp.date() for timestamp in boundary_timestamps},
        "timestamp",
    )
    check(
        week_start,
        {date(2024, 1, 7): date(2024, 1, 1), date(2021, 1, 3): date(2020, 12, 28)},
        "date",
    )
    check(
        leading_date,
        {
            "2024-02-29 06:00": date(2024, 2, 29),
            "2025-02-29": None,
            "2024-2-1": None,
            "2024": None,
        },
    )
    check(leading_year, {"2024-01-01": 2024, "soon": 0, None: 0})


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2025, 1, 2), date(2025, 1, 1))


def test_error_metrics(frame):
    metrics = (
        frame("e double", [(2,), (-3,), (10,), (-10,)])
        .agg(*error_metrics("e"))
        .first()
        .asDict()
    )
    assert metrics == pytest.approx(
        dict(
            n_rows=4,
            mae=6.25,
            rmse=7.29726,
            asymmetric_mae=7.875,
            bias=-0.25,
            underpred_pct=50,
            smooth_l1=5.125,
        )
    )
