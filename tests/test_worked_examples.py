"""Operator unit tests on small inputs with hand-computed expected values."""

from datetime import date, timedelta

import pytest

from panelcast.operators.baselines import add_fallback_baseline
from panelcast.operators.features import profile_features
from panelcast.operators.id_codes import apply_id_codes, fit_id_codes
from panelcast.operators.imputation import (
    approx_tip_rate_medians,
    fit_tip_rates,
    impute_amounts,
)
from panelcast.operators.rolling import add_rolling_features
from panelcast.operators.scaling import fit_scaler
from panelcast.operators.station_reports import parse_report_days, count_valid_cells
from panelcast.operators.weather_gaps import (
    add_filled_weather,
    add_row_order_filled_weather,
    add_weather_flags,
)
from panelcast.sources.tables import MEASURES, get_schema_ddl
from tests.comparison import collect_sorted_rows

PANEL_SCHEMA = "location_id bigint, obs_date date, city_id bigint, daily_tips double"
WEATHER_SCHEMA = (
    f"city_id bigint, obs_date date, {', '.join(f'{name} double' for name in MEASURES)}"
)


def make_date(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is Monday, 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def collect_column(df, column_name: str) -> list:
    return [
        row[-1]
        for row in collect_sorted_rows(df, "location_id", "obs_date", column_name)
    ]


def test_imputation_falls_back_from_location_to_global_rate(frame):
    cases = [
        ((1, 100, 10), (100, 10, False, False)),
        ((1, 100, 30), (100, 30, False, False)),
        ((1, None, 30), (150, 30, True, False)),
        ((1, 200, None), (200, 40, False, True)),
        ((1, None, None), (0, 0, False, False)),
        ((1, 0, 5), (0, 5, False, False)),
        ((2, 50, None), (50, 5, False, True)),
        ((3, 100, 0), (100, 0, False, False)),
        ((3, None, 5), (50, 5, True, False)),
    ]
    schema = "n int, location_id bigint, daily_sales double, daily_tips double"
    panel_df = frame(
        schema, [(n, *input_row) for n, (input_row, _) in enumerate(cases)]
    )
    imputed_df = impute_amounts(panel_df, fit_tip_rates(panel_df))
    actual = collect_sorted_rows(
        imputed_df, "n", "daily_sales", "daily_tips", "imputed_sales", "imputed_tips"
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(expected) for _, expected in cases
    ]

    zero_rate_df = panel_df.filter("location_id = 3")
    assert collect_sorted_rows(
        impute_amounts(zero_rate_df, fit_tip_rates(zero_rate_df)), "daily_sales"
    ) == [(0,), (100,)]


def test_panel_without_tip_rates_uses_default_rate(frame):
    panel_df = frame(
        "location_id bigint, city_id bigint, daily_sales double, daily_tips double",
        [(1, 1, 200, None)],
    )
    assert impute_amounts(panel_df, fit_tip_rates(panel_df)).first().daily_tips == 30
    assert collect_sorted_rows(approx_tip_rate_medians(panel_df)) == [("all", 0, 0.15)]


def test_rolling_features_on_increasing_series(frame):
    rolling_df = add_rolling_features(
        frame(PANEL_SCHEMA, [(1, make_date(n), 0, 10 * n) for n in range(1, 10)])
    )
    assert collect_column(rolling_df, "ma_7") == [None, 10, 15, 20, 25, 30, 35, 40, 50]
    assert collect_column(rolling_df, "ma_28") == [None, 10, 15, 20, 25, 30, 35, 40, 45]
    assert collect_column(rolling_df, "n_obs_7") == [0, 1, 2, 3, 4, 5, 6, 7, 7]
    assert collect_column(rolling_df, "ma_dow_4") == [None] * 7 + [10, 20]
    assert collect_column(rolling_df, "ewma_03") == pytest.approx(
        [None, 10, 13, 18.1, 24.67, 32.269, 40.5883, 49.41181, 58.588267]
    )


def test_city_mean_lags_by_day_or_by_row_in_legacy_mode(frame):
    panel_df = frame(
        PANEL_SCHEMA,
        [
            (1, make_date(1), 0, 10),
            (1, make_date(2), 0, 50),
            (2, make_date(1), 0, 30),
            (2, make_date(2), 0, 70),
        ],
    )
    rolling_df = add_rolling_features(panel_df)
    assert collect_column(add_fallback_baseline(rolling_df), "ma_7_fallback") == [
        None,
        20,
        None,
        20,
    ]
    assert collect_column(
        add_fallback_baseline(rolling_df, lag_by_row=True), "ma_7_fallback"
    ) == [None, 20, 20, 60]


def test_only_legacy_weather_fill_leaks_across_cities(frame):
    panel_df = frame(
        PANEL_SCHEMA,
        [
            (location_id, make_date(n), city_id, 0)
            for location_id, city_id in ((1, 0), (2, 1), (3, 0))
            for n in (1, 2, 3)
        ],
    )
    weather_df = frame(
        WEATHER_SCHEMA,
        [
            (0, make_date(n), value, None, None, None)
            for n, value in ((0, 9), (2, 2), (3, 4))
        ],
    )
    assert collect_column(add_filled_weather(panel_df, weather_df), "temp_max") == [
        2,
        2,
        4,
        None,
        None,
        None,
        2,
        2,
        4,
    ]
    for n_ranges in (1, 9):
        assert collect_column(
            add_row_order_filled_weather(panel_df, weather_df, n_ranges), "temp_max"
        ) == [2, 2, 4, 4, 4, 4, 4, 2, 4]


def test_rain_and_storm_thresholds_are_exclusive(frame):
    flagged_df = add_weather_flags(
        frame(
            WEATHER_SCHEMA,
            [(0, make_date(1), 5, 0, None, mm) for mm in (None, 1, 1.1, 10, 10.1)],
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            flagged_df, "precip_mm", "rain_flag", "storm_flag", "temperature"
        )
    ] == [
        (0, 0, 5),
        (0, 0, 5),
        (1, 0, 5),
        (1, 0, 5),
        (1, 1, 5),
    ]


def test_parses_report_with_preamble_duplicates_and_invalid_values(frame):
    payload = """Station,ALPHA

Date/Time,Max Temp (C),Max Temp Flag,Min Temp (C),Mean Temp (C),Total Rain (mm),Total Precip (mm)
2024-01-01,5,E,-1,,2,2
2024-01-01,6,,0,,0,0
not a date,7,,1,,0,0
2024-01-02,M,,-3,,,12
"""
    reports_df = frame(get_schema_ddl("station_reports"), [(1, 1, 2024, payload)])
    daily_rows = collect_sorted_rows(
        parse_report_days(reports_df), "obs_date", *MEASURES
    )
    assert daily_rows == [
        (make_date(1), 5, -1, None, 2),
        (make_date(2), None, -3, None, 12),
    ]
    assert collect_sorted_rows(count_valid_cells(reports_df)) == [(1, 14, False)]


def test_unseen_ids_get_next_codes_in_first_seen_order(frame):
    codes = fit_id_codes(
        frame(PANEL_SCHEMA, [(10, make_date(1), None, 0), (2, make_date(1), None, 0)])
    )
    new_df = frame(
        PANEL_SCHEMA,
        [
            (2, make_date(2), None, 0),
            (5, make_date(3), 8, 0),
            (7, make_date(2), 9, 0),
            (10, make_date(2), 9, 0),
        ],
    )
    assert collect_sorted_rows(
        apply_id_codes(new_df, codes),
        "location_id",
        "loc_code",
        "is_new_location",
        "city_code",
    ) == [
        (2, 0, False, None),
        (5, 3, True, 1),
        (7, 2, True, 0),
        (10, 1, False, 0),
    ]


def test_scaler_treats_missing_values_as_zero(frame):
    df = frame(
        "a double, b double, c double, d double",
        [(1, None, 5, float("nan")), (3, 4, 5, float("-inf"))],
    )
    scaler = fit_scaler(df, "abcd")
    assert (scaler.means, scaler.scales) == ((2, 2, 5, 0), (1, 2, 1, 1))
    assert collect_sorted_rows(scaler.transform(df.drop("b")), "a", "b") == [
        (-1, -1),
        (1, -1),
    ]


def test_profile_flags_constant_sparse_and_missing_features(frame):
    df = frame(
        "flat double, sparse double, rich double",
        [(3, int(n == 0), n) for n in range(20)],
    )
    assert dict(
        collect_sorted_rows(
            profile_features(df, ["flat", "sparse", "rich", "absent"]),
            "feature",
            "verdict",
        )
    ) == {
        "flat": "constant",
        "sparse": "mostly_zero",
        "rich": "fine",
        "absent": "missing",
    }
