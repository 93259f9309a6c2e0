"""End-to-end query tests on small synthetic tables with hand-computed expected values."""

import json
from datetime import UTC, datetime

import pytest

from panelcast.operators.splits import split_by_time
from panelcast.queries import accuracy, extraction, features, panel, stations
from tests.awkward_tables import write_table
from tests.comparison import collect_sorted_rows
from tests.test_worked_examples import make_date

NOON = datetime(2025, 1, 5, 12, tzinfo=UTC)
# (location, day, actual tips, predicted tips). Location 1 has one complete week; location 2 has a duplicate row.
FORECAST_LOG_ROWS = [
    *((1, n, 10.0 * n, 10.0 * n + 2) for n in range(1, 6)),
    (1, 8, 10.0, 4.0),
]
FORECAST_LOG_ROWS += [(2, 1, 100.0, 90.0), (2, 1, 100.0, 90.0), (2, 2, None, 110.0)]
# (location, day, tips), all in one city. Location 1 is closed on day 2.
PANEL_ROWS = [
    (1, 1, "10"),
    (1, 2, None),
    (1, 3, "20"),
    (1, 8, "30"),
    (2, 1, "30"),
    (2, 2, "50"),
]


def make_station_feature(station_id, coordinates: list, **properties) -> dict:
    return {
        "properties": {"STN_ID": station_id, **properties},
        "geometry": {"coordinates": coordinates},
    }


CATALOG = [
    make_station_feature(
        "12.0",
        [-75, 45],
        STATION_NAME='The "Hill"',
        dly_first_date="2024-12-31",
        DLY_LAST_DATE="2025-01-01",
    ),
    make_station_feature(
        13, [1, 2, 3], DLY_FIRST_DATE="2025-01-01", DLY_LAST_DATE="2026-01-01"
    ),
    make_station_feature(14, [1]),
    json.dumps(make_station_feature(15, [1, 2])),
]
LISTING = {
    "Airport": {"id": 8, "proximity": 2.5, "dlyRange": "1990|2025"},
    "C": '{"id":9}',
    "D": "{'id':10}",
}
METADATA = [
    '{"allow_event_shifts":true}',
    '{"x":NaN,"allow_event_shifts":true}',
    '{"allow_event_shifts":0}',
]
TABLES = {
    "forecast_log": [
        (location_id, location_id - 1, make_date(n), actual, predicted, "val", NOON)
        for location_id, n, actual, predicted in FORECAST_LOG_ROWS
    ],
    "daily_panel": [
        (
            row_id,
            make_date(n),
            location_id,
            None,
            None,
            None,
            0,
            None,
            tips and tips + "0",
            tips,
        )
        for row_id, (location_id, n, tips) in enumerate(PANEL_ROWS)
    ],
    "city_weather": [
        (n, make_date(n), None, None, mean_temp, precipitation, 0, "a")
        for n, mean_temp, precipitation in (
            (1, 5.0, 1.0),
            (2, 5.0, 10.0),
            (3, None, 10.5),
        )
    ],
    "shifts": [
        (1, 7, NOON.replace(hour=23, minute=59), False, "", False),
        (2, 7, NOON, True, "", False),
        (3, 7, NOON, False, "AM", False),
        (4, 7, NOON, False, "", None),
        (5, 7, NOON.replace(year=2020), False, "", False),
    ],
    "locations": [
        (n, "name", None, "a", None, True, False, metadata, None)
        for n, metadata in enumerate(METADATA)
    ],
    "cities": [(0, " St. Vell's ", None), (1, "abroad", None)],
    "gazetteer": [
        (3, "ST VELLS", "Canada", 50.0, -60.0),
        (4, "st vells", "Canada", 1.0, 1.0),
        (5, "abroad", "X", 1.0, 1.0),
    ],
    "station_catalog": [(1, json.dumps({"features": CATALOG}))],
    "station_listings": [(0, 50, json.dumps(LISTING))],
    "station_reports": [
        (
            1,
            7,
            2024,
            "Date,metric,value\n2024-01-01,max temp,4\n2024-01-01,max temp,7\n2024-01-02,precip,3",
        )
    ],
}

# (query, columns to compare or "" for all columns, expected rows in ascending order).
EXPECTED = [
    (
        accuracy.weekly_rollup,
        "",
        [
            (1, make_date(1), 150, 160, 5, 30, 32, False),
            (1, make_date(8), 10, 4, 1, 10, 4, True),
            (2, make_date(1), 100, 200, 1, 100, 100, True),
        ],
    ),
    (accuracy.weekly_metrics, "", [("val", 3, 2, 10, 2)]),
    (
        accuracy.location_performance_report,
        "",
        [(1, 2, 3, 0.5, 8, 80, 0.1, 4, 20, 0.2), (2, 1, 1, 1, 100, 100, 1, 0, 100, 0)],
    ),
    (
        accuracy.best_worst_locations,
        "list_name list_rank location_id mae_avg_per_day",
        [("best", 1, 2, 0), ("best", 2, 1, 4), ("worst", 1, 1, 4), ("worst", 2, 2, 0)],
    ),
    (accuracy.relative_error_outliers, "", [(1, 1, 20, 4, 20), (2, 2, 0, 0, 100)]),
    (
        accuracy.comparison_series,
        "location_id week_start pred_weekly rel_mae_pct avg_days_per_week is_best",
        [
            (1, make_date(1), 160, 20, 3, True),
            (1, make_date(8), 4, 20, 3, True),
            (2, make_date(1), 200, 0, 1, True),
        ],
    ),
    (
        accuracy.residual_report,
        "",
        [(1, 4, 0, 2, (176 / 3) ** 0.5, 6), (2, 2, -50, -50, 5000**0.5, 50)],
    ),
    (
        accuracy.error_by_openness,
        "",
        [
            (1, make_date(1), 5, 500 / 7, 10),
            (1, make_date(8), 1, 100 / 7, 6),
            (2, make_date(1), 1, 100 / 7, 100),
        ],
    ),
    (
        accuracy.error_by_weather,
        "city_id weather_kind n_rows mae bias asymmetric_mae smooth_l1",
        [
            *((0, kind, 1, 2, 2, 2, 0.4) for kind in ("dry", "rain", "storm")),
            (0, "unknown", 3, 10 / 3, -2 / 3, 13 / 3, 6.05 / 3),
            (1, "unknown", 1, 10, -10, 15, 11.25),
        ],
    ),
    (
        accuracy.compare_baselines,
        "predictor n_rows mae bias",
        [
            ("baseline", 4, 18.75, -6.25),
            ("ewma_03", 4, 15.525, -10.525),
            ("ma_28", 4, 16.25, -11.25),
            ("ma_7", 4, 16.25, -11.25),
            ("ma_7_fallback", 4, 16.25, -3.75),
        ],
    ),
    (
        features.open_day_rolling,
        "location_id obs_date is_open ma_7 n_obs_7 ma_dow_4 ewma_03",
        [
            (1, make_date(1), True, None, 0, None, None),
            (1, make_date(2), False, None, None, None, None),
            (1, make_date(3), True, 10, 1, None, 10),
            (1, make_date(8), True, 15, 2, 10, 13),
            (2, make_date(1), True, None, 0, None, None),
            (2, make_date(2), True, 30, 1, None, 30),
        ],
    ),
    (
        features.open_day_fallback,
        "obs_date city_ma_7 ma_7_fallback",
        [
            *[(make_date(1), None, None)] * 2,
            *[(make_date(2), 20, 20)] * 2,
            (make_date(3), 50, 50),
            (make_date(8), 20, 20),
        ],
    ),
    (
        features.open_week_features,
        "obs_date days_open_this_week pct_open_week baseline",
        [
            *[(make_date(1), 2, 200 / 7, None)] * 2,
            *[(make_date(2), 2, 200 / 7, 20)] * 2,
            (make_date(3), 2, 200 / 7, 50),
            (make_date(8), 1, 100 / 7, 10),
        ],
    ),
    (
        features.series_count,
        "location_id n_obs needs_fallback",
        [(1, 3, True)] * 4 + [(2, 2, True)] * 2,
    ),
    (
        features.calendar_features,
        "day_of_week week_of_year month_of_year dow_cos mon_sin",
        [
            *[(0, 1, 1, 1, 0.5)] * 2,
            (0, 2, 1, 1, 0.5),
            *[(1, 1, 1, 0.6234898, 0.5)] * 2,
            (2, 1, 1, -0.2225209, 0.5),
        ],
    ),
    (
        panel.weather_coverage_check,
        "",
        [(0, 6, 4, make_date(1), make_date(8), 200 / 3, True)],
    ),
    (extraction.eligible_shifts, "", [(1, 7, NOON.date())]),
    (extraction.eligible_locations, "location_id", [(1,), (2,)]),
    (
        stations.geocode_cities,
        "city_id place_id lat lon",
        [(0, 3, 50, -60), (1, None, None, None)],
    ),
    (
        stations.parse_station_geojson,
        "station_id station_name lat lon has_coverage",
        [(12, 'The "Hill"', 45, -75, True), (13, "?", 2, 1, False)],
    ),
    (stations.parse_station_listing, "", [(0, 50, 8, "Airport", 2.5, 5)]),
    (
        stations.pivot_long_reports,
        "obs_date temp_max precip_mm",
        [(make_date(1), 5.5, None), (make_date(2), None, 3)],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in TABLES.items():
        write_table(tables_dir, name, rows)
    return str(tables_dir)


@pytest.mark.parametrize(
    ("query", "columns", "expected"),
    EXPECTED,
    ids=[case[0].__name__ for case in EXPECTED],
)
def test_query_returns_expected_rows(spark, data_dir, query, columns, expected):
    assert collect_sorted_rows(query(spark, data_dir), *columns.split()) == [
        pytest.approx(row) for row in expected
    ]


def test_recursive_baseline_forecast_uses_previous_predictions(spark, data_dir):
    forecasts_df = features.recursive_baseline_forecast(spark, data_dir).filter(
        "days_ahead IN (1, 3)"
    )
    assert collect_sorted_rows(
        forecasts_df, "location_id", "obs_date", "pred_trailing", "pred_weekday"
    ) == [
        (1, make_date(9), 15, 0),
        (1, make_date(11), 15, pytest.approx(80 / 6)),
        (2, make_date(3), 40, 40),
        (2, make_date(5), 40, 40),
    ]


def test_time_split_holds_out_latest_days(frame):
    days_df = frame(
        "location_id bigint, obs_date date",
        [
            (location_id, make_date(n))
            for location_id in (6, 7)
            for n in range(location_id)
        ],
    )
    splits = [
        split
        for *_, split in collect_sorted_rows(
            split_by_time(days_df), "location_id", "obs_date", "data_split"
        )
    ]
    assert splits == ["train"] * 11 + ["val", "test"]
