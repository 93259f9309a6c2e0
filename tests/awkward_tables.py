"""Generates a small dataset of edge cases. All values, including the malformed payloads, are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
BIG_ID = 2**62 + 1

EDGE_CASE_NAMES = [
    'Café "Nord", Bar\\',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "",
    None,
    "麺処 🍜",
    "#1",
    '\\"',
    "x" * 1000,
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in SCHEMAS[name].items()
        ]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    shifts = _shifts(rng)
    tables = {
        "locations": _generate_locations(rng),
        "shifts": shifts,
        "sales_facts": _generate_facts(rng, len(shifts)),
        "tip_facts": _generate_facts(rng, len(shifts)),
        "daily_panel": _generate_panel(rng),
        "city_weather": _generate_weather(rng),
        "forecast_log": _generate_forecast_log(rng),
        "cities": _CITIES,
        "gazetteer": _GAZETTEER,
        "station_catalog": _generate_catalog(rng),
        "station_listings": _LISTINGS,
        "station_reports": _generate_reports(rng),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))


def _date_from_offset(offset_days: int) -> date:
    return date(2025, 5, 1) + timedelta(days=offset_days)


def _generate_locations(rng: random.Random) -> list[tuple]:
    eligible_metadata = [
        None,
        "{}",
        '{"allow_event_shifts": true, "allow_event_shifts": 0}',
        '{"allow_event_shifts": -0.0, "is_comparison_location": [ ]}',
        '{"allow_event_shifts": true, "cut": ',
        '{"allow_event_shifts": true} trailing',
        '[{"allow_event_shifts": true}]',
        "{'allow_event_shifts': true}",
        '{"old": {"allow_event_shifts": true}, "Is_Comparison_Location": 1}',
    ]
    truthy_values = ['"false"', '"0"', "[0]", '{"a": 1, "a": 2}', "0.1"]
    excluded_metadata = [
        f'{{"is_comparison_location": {value}}}' for value in truthy_values
    ]
    cities = [
        " Alpha\t",
        "alpha",
        "ÉCLAIR",
        "beta",
        "",
        None,
        "zeta",
        "St. Vell's",
        "gamma",
    ]
    event_location_ids = [20, 20, 3, 5, 20, 999, None, None, 1]
    rows = [
        (
            index + 1,
            rng.choice(EDGE_CASE_NAMES),
            rng.choice(EDGE_CASE_NAMES),
            city,
            "ON",
            True,
            False,
            metadata,
            event_location_id,
        )
        for index, (metadata, city, event_location_id) in enumerate(
            zip(eligible_metadata, cities, event_location_ids, strict=True)
        )
    ]
    rows += [
        (20 + index, "x", "x", "omega", "ON", True, False, metadata, None)
        for index, metadata in enumerate(excluded_metadata)
    ]
    return rows + [
        (
            30,
            "Updated Design TEST Location",
            None,
            "omega",
            None,
            True,
            False,
            None,
            None,
        ),
        (
            31,
            " updated design test location",
            None,
            "alpha",
            None,
            True,
            False,
            None,
            None,
        ),
        (32, "x", None, "omega", None, None, False, None, None),
        (33, "x", None, "omega", None, True, None, None, None),
        (BIG_ID, "x", None, "beta", None, True, False, None, None),
    ]


def _shifts(rng: random.Random) -> list[tuple]:
    days = [
        datetime(2024, 4, 30, tzinfo=UTC) + timedelta(days=n)
        for n in (*range(14), 488, 489, 490)
    ]
    times = [timedelta(0), timedelta(hours=6), timedelta(days=1, microseconds=-1)]
    return [
        (
            shift_id,
            rng.choice([1, 1, 2, 3, 4, 5, 6, 9, 20, 77, BIG_ID]),
            None if shift_id % 40 == 0 else rng.choice(days) + rng.choice(times),
            rng.choice([False] * 12 + [True, None]),
            rng.choice([""] * 12 + [" ", "AM", None]),
            rng.choice([False] * 12 + [True, None]),
        )
        for shift_id in range(400)
    ]


def _generate_facts(rng: random.Random, n_shifts: int) -> list[tuple]:
    timestamps = [
        datetime(2025, month, 1, tzinfo=UTC) - timedelta(microseconds=n)
        for month in (6, 8)
        for n in (0, 1)
    ]
    return [
        (
            fact_id,
            rng.randrange(n_shifts + 10),
            rng.choice(
                [
                    None,
                    Decimal(0),
                    *(Decimal(rng.randint(-(10**5), 10**7)) / 10**4 for _ in range(6)),
                ]
            ),
            rng.choice(timestamps),
        )
        for fact_id in range(450)
    ]


def _generate_panel(rng: random.Random) -> list[tuple]:
    invalid_amounts = [
        None,
        "",
        "Missing Data",
        "nan",
        "inf",
        "1e999",
        "1,200",
        "$5",
        "1d",
        "٣",
    ]
    edge_case_amounts = ["0", "-3.5", " .5\t", "+7.", "1E2"]

    def generate_amount(baseline: float) -> str | None:
        return (
            rng.choice(invalid_amounts + edge_case_amounts)
            if rng.random() < 0.25
            else f"{baseline * rng.uniform(0.5, 1.5):.2f}"
        )

    # location_id -> (city IDs, day offsets from 2025-05-01, baseline sales, baseline tips)
    location_specs = {
        1: ([0], range(100), 900, 120),
        2: ([0, 1, None], range(0, 120, 2), 500, 60),
        10: ([1], [*range(5), *range(95, 104)], 300, 30),
        11: ([None], range(20, 60), 700, 90),
        12: ([2], [0, 1, 2, *range(3, 115, 7)], 400, 50),
        13: ([0], range(25, 45), None, 40),
        14: ([3], range(25, 45), 200, 0),
        15: ([4], range(28, 40), None, None),
        16: (
            [0],
            [day for day in range(120) if day % 7 != 3 or day < 20 or day > 90],
            650,
            70,
        ),
        3: ([9], range(40, 50), 800, 100),
        BIG_ID: ([BIG_ID], [35], 100, 10),
    }
    rows = []
    for location_id, (city_ids, days, *baselines) in location_specs.items():
        for day in days:
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                names = [rng.choice(EDGE_CASE_NAMES) for _ in range(3)]
                amounts = [
                    None if baseline is None else generate_amount(baseline)
                    for baseline in baselines
                ]
                rows.append(
                    (
                        _date_from_offset(day),
                        location_id,
                        *names,
                        rng.choice(city_ids),
                        "QC",
                        *amounts,
                    )
                )
    return [(row_id, *row) for row_id, row in enumerate(rng.sample(rows, len(rows)))]


def _generate_weather(rng: random.Random) -> list[tuple]:
    city_names = {
        0: [" Alpha\t", "alpha"],
        1: ["St. Vell's", 'a,"b"\nc'],
        2: ["  "],
        3: ["Île " + "x" * 300],
        8: ["ALPHA"],
    }
    rows = []
    for city_id, spellings in city_names.items():
        for day in rng.choices(range(-10, 130), k=110):
            measures = [
                rng.choice([None, NAN, INF, 1.0, 10.0, round(rng.uniform(0, 25), 1)])
                for _ in range(4)
            ]
            measures[2] = None if city_id == 1 else measures[2]
            rows.append(
                (_date_from_offset(day), *measures, city_id, rng.choice(spellings))
            )
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_forecast_log(rng: random.Random) -> list[tuple]:
    def generate_amount() -> float | None:
        return rng.choice(
            [None, NAN, -INF, 50.0, *(round(rng.uniform(-5, 90), 2) for _ in range(12))]
        )

    actual_overrides = {1: lambda: 0.0, 2: lambda: None, 3: lambda: -20.0}
    rows = []
    for location_id in range(1, 15):
        for day in rng.sample(range(30), 1 if location_id == 4 else 26):
            split = "val" if day < 14 else "test"
            actual = actual_overrides.get(location_id, generate_amount)()
            city_id = rng.choice([0, 1, 5, None])
            row = (
                location_id,
                city_id,
                _date_from_offset(day),
                actual,
                generate_amount(),
                split,
                datetime(2025, 7, 1, tzinfo=UTC),
            )
            rows += [row] * rng.choice([1, 1, 3])
    return rows


_CITIES = [
    (0, " Alpha\t", None),
    (1, "alpha", 3),
    (2, "beta", 2),
    (3, "St. Vell's", 1),
    (4, "éclair", 8),
    (5, "nowhere", 1),
    (6, "?!", None),
    (7, "date-line", None),
    (8, "pole", None),
    (9, "gamma", 9),
]

_GAZETTEER = [
    (1, "Alpha", "Veldoria", 10.0, 10.0),
    (2, "ALPHA.", "Canada", NAN, -75.0),
    (3, "alpha", "Canada", 45.0, -75.0),
    (4, "Alpha", "Canada", 55.0, -75.0),
    (5, "Beta", "Canada", 95.0, -75.0),
    (6, "Beta", "Canada", 46.0, -74.0),
    (7, "st vells", "Canada", 44.5, -75.5),
    (8, "Éclair", "Canada", 30.0, -60.0),
    (9, "", "Canada", 45.0, -75.0),
    (10, None, None, None, None),
    (11, "date-line", "Canada", -10.0, 179.9),
    (12, "pole", "Canada", 89.7, 20.0),
    (13, "gamma", "Canada", 20.0, 20.0),
]

_LISTINGS = [
    (
        0,
        50,
        '{"A": {"id": "4", "proximity": 1}, "A": {"id": " 2.9 ", "proximity": "3", "dlyRange": "junk|2025"}}',
    ),
    (
        0,
        100,
        '{"MA\'KEL": {"id": 5, "dlyRange": "2024-01-01|2025-01-01|x"}, "B": 7, "C": null, "D": {"id": "n/a"}}',
    ),
    (0, 100, '{"MA\'KEL": {"id": 5, "dlyRange": "2024-01-01|2025-01-01|x"}}'),
    (0, 75, '{"OTHER RADIUS": {"id": 1}}'),
    (
        2,
        200,
        json.dumps(
            {
                f"AIRPORT {n}": {"id": 100 - n, "proximity": n % 3, "dlyRange": "|"}
                for n in range(12)
            }
        ),
    ),
    (2, 50, '{"CUT": {"id": 1}, "OFF'),
    (2, 100, "[]"),
    (3, 50, None),
    (5, 50, '{"NOT GEOCODED": {"id": 1, "proximity": 2.5}}'),
]


def _generate_catalog(rng: random.Random) -> list[tuple]:
    def build_feature(station_id, coordinates, name=None, **properties) -> dict:
        return {
            "properties": {"STN_ID": station_id, "STATION_NAME": name, **properties},
            "geometry": {"coordinates": coordinates},
        }

    names = ["ALPHA INTL", "X A Y", "X A", "BETA AUTO", "ST. VELL'S CDA", " AP ", None]
    random_features = [
        build_feature(
            200 + n,
            [round(rng.uniform(-78, -72), 3), round(rng.uniform(42, 48), 3)],
            rng.choice(names),
        )
        for n in range(120)
    ]
    mixed_case_dates = {
        "DLY_FIRST_DATE": "",
        "dly_first_date": "2001",
        "DLY_LAST_DATE": "2025",
    }
    edge_case_features = [
        build_feature("1.0", [-75.1, 45.1, "high"], "ALPHA AUTO", **mixed_case_dates),
        build_feature(
            3,
            [-74.0, 46.0],
            "BETA",
            DLY_FIRST_DATE="unknown",
            DLY_LAST_DATE="2026-01-01",
        ),
        build_feature(5, ["-75", "45"]),
        build_feature(5, [-75.0, 91.0]),
        build_feature(
            " 5 ",
            [-75.6, 45.6],
            DLY_FIRST_DATE="2025-01-01",
            DLY_LAST_DATE="2025-01-01",
        ),
        build_feature(6, [-179.95, -10.1], "ACROSS"),
        build_feature(7, [180, -10.0], "ON THE LINE"),
        build_feature(BIG_ID, [-160.0, 89.8], "OVER THE POLE"),
        build_feature("1e30", [-75, 45]),
        build_feature("7b", [-75, 45]),
        build_feature(11, [-75]),
        *(build_feature(40 - n, [-75.0, 45.02], "SAME SPOT") for n in range(25)),
        {"properties": None, "geometry": None},
        None,
    ]
    pages = [
        json.dumps({"features": edge_case_features}, indent=1),
        json.dumps(
            {"features": [build_feature(1, [0, 0], "RENAMED"), *random_features]}
        ),
        json.dumps(
            {"features": [build_feature(12, [-75, 45]), build_feature(13, [-75, 45])]}
        )[:-20],
        '{"features": "none"}',
        "gateway timed out",
        None,
    ]
    return list(enumerate(pages))


_MESSY_REPORT = "\r\n".join(
    [
        '\N{BYTE ORDER MARK}Station,"4',
        "Date of issue unknown",
        '"Review Date", Obs Time ,"Max Temp, ""old""",Max Temp,Max Temp Flag,'
        "min temp flag,Min Temp,precip,flag_temp",
        " \t",
        ',2024-05-01 06:00,,"5",E,M,1, 2 ,1',
        ",2024-05-01,,6,,,0,0",
        ",2024-02-30,,7",
        ",2024-5-2,,7",
        ',2023-12-31,,8\r,2024-05-03,," 1e1 ",,,,T',
        "end of report",
    ]
)

_LONG_FORMAT_REPORT = "\n".join(
    [
        "DATE,Metric,Value,value",
        "2024-05-01,max_temp,1,9",
        "2024-05-01,Max Temp,2",
        "2024-05-01,Max Temp,4",
        "2024-05-02,max_temp,5",
        "2024-05-03,wind,5",
        "2024-05-04,,5",
        "never,AVG TEMP,5",
        "2024-05-05,mean temp,M",
        "2024-05-06,mean temp,3",
    ]
)


def _generate_reports(rng: random.Random) -> list[tuple]:
    def generate_wide_report(
        year: int,
        n_days: int,
        header: str = "Date,Max Temp,Min Temp,Mean Temp,Precip (mm)",
    ) -> str:
        days = (date(year, 4, 20) + timedelta(days=n) for n in range(n_days))
        return "\n".join(
            [
                header,
                *(
                    f"{day}," + ",".join(str(rng.randint(-9, 30)) for _ in range(4))
                    for day in days
                ),
            ]
        )

    reports = [
        (1, 2024, generate_wide_report(2024, 70)),
        (1, 2024, generate_wide_report(2024, 60)),
        (1, 2025, generate_wide_report(2024, 20)),
        (1, 2023, generate_wide_report(2024, 5)),
        (2, 2024, generate_wide_report(2024, 50)),
        (3, 2024, generate_wide_report(2024, 50) + "\n2026-01-01,1"),
        (4, 2024, _MESSY_REPORT),
        (4, 2025, _LONG_FORMAT_REPORT),
        (5, 2024, generate_wide_report(2024, 60)),
        (5, 2024, None),
        (5, 2025, ""),
        (5, 2025, generate_wide_report(2025, 3)),
        (6, 2024, generate_wide_report(2024, 60) + "\n2024-09-01,1,2,3,4,5"),
        (6, 2025, generate_wide_report(2025, 60) + '\n2025-09-01,"1'),
        (
            7,
            2024,
            generate_wide_report(
                2024, 60, "date,max temp,min temp,mean temp,precip mm"
            ),
        ),
        (7, 2025, "Date,Max Temp"),
        (8, 2024, generate_wide_report(2022, 60)),
        (9, 2025, generate_wide_report(2024, 60, "Date,Rain,Snow,Precip (in),Temp")),
        (10, 2023, generate_wide_report(2023, 60)),
    ]
    return [(report_id, *report) for report_id, report in enumerate(reports)]
