"""Generators for a synthetic snapshot dense in edge cases.

Codes, dates and times are sampled from small pools, so ties, boundary values, duplicates and keys
that collide after normalization are frequent. Some files are intentionally corrupt.
"""

import json
import random
from datetime import date, timedelta
from itertools import pairwise

from airledger.schemas import DELAY_CAUSES, FLIGHT_COLUMNS
from tests import made_up
from tests.made_up import NOW

CARRIER_CODES = ["C1", "C1", "C1", " c1", "C2", "c2 ", "C3", "C1\t", "NAN", "", "ALL"]
AIRPORT_CODES = [
    "AAA",
    "AAA",
    "AAA",
    " aaa",
    "BBB",
    "bbb ",
    "CCC",
    "DDD",
    "ÉEE",
    "éee",
    "NAN",
    "",
]
VALID_HHMM_TIMES = [
    0,
    5,
    30,
    100,
    145,
    400,
    900,
    930,
    931,
    1000,
    1045,
    1300,
    2300,
    2330,
    2359,
    2400,
]
INVALID_HHMM_TIMES = [None, -5, 1275, 2401]
DELAYS = [
    None,
    -20.0,
    -0.0,
    0.0,
    0.5,
    14.5,
    15.0,
    15.5,
    16.0,
    30.0,
    60.0,
    61.0,
    150.0,
    2000.0,
]
DURATIONS = [None, 0.0, 60.0, 61.0, 75.0, 90.0]
PRECIPITATION_VALUES = [None, 0, 1.5, 12]
FLAGS = [0.0] * 9 + [None, 1.0, 1.0, 2.0, 0.5]
NUMERIC_STRINGS = [None, "", " ", "0851", "850.5", "851.5", "1.2e3", "+16", " -3 "]
NUMERIC_STRINGS += ["1d", "NaN", "1e999", "3e9"]
RUN_NOTES = ["2024-03", "2024-05", "2024-11", "2024-3", "2024-07\n", "2024", None]

# Covers two month boundaries, a leap day, both DST transitions, and months with no flights.
START_DATES = [(2023, 11, 27), (2024, 2, 26), (2024, 3, 6), (2024, 7, 1), (2024, 11, 1)]
DATES = [
    date(*start) + timedelta(days=offset)
    for start in START_DATES
    for offset in range(7)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    flights = _generate_flights(rng)
    return {
        "flights": _add_durations(random.Random(seed), flights),
        "flight_records": _generate_flight_records(rng, flights),
        "flight_archives": _generate_flight_archives(rng),
        "weather_daily": _generate_daily_weather(rng),
        "weather_files": _generate_weather_files(rng),
        "ingestion_runs": _generate_ingestion_runs(rng),
        "airports": [
            made_up.make_airport("AAA", state="S2"),
            made_up.make_airport("aaa ", state="S1", is_hub=False, latitude=10.0),
            made_up.make_airport("BBB", state=None, airport_name=None, latitude=42.0),
            made_up.make_airport("CCC", state="ALL", is_hub=False, latitude=40.4),
            made_up.make_airport("DDD", state="S1", is_hub=False, latitude=-60.0),
            made_up.make_airport("DRY", state="", latitude=0.0, longitude=179.9),
            made_up.make_airport("FAR", is_hub=False, latitude=0.0, longitude=-179.9),
        ],
        "hub_list": [
            made_up.make_airport("CCC", list_pos=1, city="Old"),
            made_up.make_airport("CCC", list_pos=3, airport_name=None),
            made_up.make_airport(
                " new", list_pos=2, airport_name='A "quoted",\nlong name'
            ),
        ],
        "carrier_names": [
            {"carrier_code": code, "carrier_name": name}
            for code, name in [
                ("C1", ' Première, "First" '),
                ("C1", ""),
                ("c2", "Second"),
                ("C3", None),
                (None, "Nobody"),
                (None, None),
            ]
        ],
    }


def _generate_flights(rng: random.Random) -> list[dict]:
    choice = rng.choice
    flights = [
        made_up.make_flight(
            choice(DATES),
            op_unique_carrier=choice(CARRIER_CODES),
            op_carrier_fl_num=choice(["12", "12", "12", "12.0", "", None]),
            origin=choice(AIRPORT_CODES),
            dest=choice([*AIRPORT_CODES, "END"]),
            crs_dep_time=choice(VALID_HHMM_TIMES + INVALID_HHMM_TIMES),
            crs_arr_time=choice(VALID_HHMM_TIMES + INVALID_HHMM_TIMES),
            cancelled=choice(FLAGS),
            diverted=choice(FLAGS),
            distance=choice([None, 0.0, -1.0, rng.randint(50, 3000)]),
            source_file=choice(["stored.zip"] * 9 + [None]),
            loaded_at=NOW
            - timedelta(hours=choice([24, 30, 200]), microseconds=choice([0, 1])),
            **{name: choice(DELAYS) for name in ("dep_delay", "arr_delay", "taxi_out")},
            **{f"{cause}_delay": choice(DELAYS) for cause in DELAY_CAUSES},
        )
        | choice([{}] * 60 + [{"year": None}, {"month": None}])
        for _ in range(2500)
    ]
    peripheral_flights = [
        made_up.make_flight(
            date(2024, 7, 8 + offset), origin=origin, dest=dest, arr_delay=None
        )
        for offset, (origin, dest) in enumerate(
            [*pairwise(["BBB", "X1", "X2", "X3"]), ("Y1", "Y2")]
        )
    ]
    late_reported_flight = made_up.make_flight(date(2024, 10, 30), month=11)
    return [
        *flights,
        *rng.choices(flights, k=200),
        *peripheral_flights,
        late_reported_flight,
    ]


def _add_durations(rng: random.Random, flights: list[dict]) -> list[dict]:
    """Add random durations. Duplicate flights get the same values so they remain duplicates."""
    columns = ("crs_elapsed_time", "actual_elapsed_time", "air_time", "taxi_in")
    durations = {
        id(flight): {name: rng.choice(DURATIONS) for name in columns}
        for flight in flights
    }
    return [flight | durations[id(flight)] for flight in flights]


def _generate_flight_records(rng: random.Random, flights: list[dict]) -> list[dict]:
    choice = rng.choice
    dates = ["11/2/2024", "11/02/2024 12:00:00 AM", " 2024-11-03 23:59:59"]
    dates += ["2024-02-30", "2024", ""]
    codes = [None, "", " ", "\u00a0aaa\t", "bbb"]
    records = []
    for flight in flights:
        if flight["fl_date"].month in (2, 11) and rng.random() < 0.9:
            non_null_columns = (
                name for name in FLIGHT_COLUMNS if flight.get(name) is not None
            )
            raw_values = {name: str(flight[name]) for name in non_null_columns}
            overrides = choice(
                [{}] * 9
                + [{"fl_date": choice(dates)}, {"dest": choice(codes)}]
                + [
                    {name: choice(NUMERIC_STRINGS)}
                    for name in ("dep_time", "arr_delay", "month")
                ]
            )
            filename = (
                "clean.csv"
                if not overrides and choice([0, 1])
                else choice(["a.csv", "A.csv "])
            )
            metadata = {
                "record_id": len(records),
                "source_file": filename,
                "received_at": NOW,
            }
            records.append(raw_values | overrides | metadata)
    return records


def _generate_flight_archives(rng: random.Random) -> list[dict]:
    def make_records(month: int, /, **overrides) -> list[dict]:
        days = [date(2024, month, rng.randint(1, 28)) for _ in range(5)]
        records = [
            made_up.make_raw_record(day, dep_time=rng.choice(NUMERIC_STRINGS))
            for day in days
        ]
        return [*records, records[0] | overrides]

    path = made_up.archive_path
    archive = made_up.archive
    files = {
        path(1): archive(make_records(1)),
        path(1, "b c"): archive(
            make_records(1, dest=""), columns=FLIGHT_COLUMNS[::-1], spelling=-1
        ),
        path(1, "c"): b"",
        path(2): archive([]),
        path(3): archive(make_records(3)),
        path(3, "b"): archive(make_records(3, month="4")),
        path(4): archive(make_records(4), columns=FLIGHT_COLUMNS[:-1]),
        path(5): made_up.make_zip_archive(
            {"a.csv": made_up.make_archive_csv(make_records(5)).encode() + b"\xff"}
        ),
        path(6): made_up.make_zip_archive({"readme.txt": "nothing here"}),
        path(7): archive(make_records(7)),
        path(7, "b"): bytes(2000),
        path(8): archive(make_records(8, fl_date="2024-08-32")),
        path(11, "_hidden"): archive(make_records(11)),
        path(11, year=2023): archive([made_up.make_raw_record(date(2023, 11, 2))]),
        path(13): archive(make_records(1)),
        "a/BTS_ONTIME_2024_09.ZIP": archive(make_records(9)),
    }
    return [
        {"path": name, "landed_at": NOW, "content": content}
        for name, content in files.items()
    ]


def _generate_daily_weather(rng: random.Random) -> list[dict]:
    return [
        made_up.make_weather_day(
            code,
            day,
            temp_max_c=rng.choice([None, 12.5]),
            precip_mm=rng.choice([None, 0.0, 0.9, 1.0, 9.9, 10.0]),
            wind_max_kmh=rng.choice([None, 5.0, 24.9, 25.0, 39.9, 40.0]),
        )
        | ({"precip_mm": 0.1} if code == "DDD" else {})
        for code in ("AAA", " aaa", "BBB", "DDD", "BBB\t")
        for day in [*DATES, date(2022, 1, 1), date(2025, 1, 1)]
        if rng.random() < 0.8
    ]


def _generate_weather_files(rng: random.Random) -> list[dict]:
    def make_body() -> str:
        blocks = [
            {
                "airport_iata": rng.choice(["AAA", " aaa", "CCC"]),
                "daily": {
                    "time": [str(day) for day in rng.choices(DATES, k=12)],
                    "temperature_2m_max": None,
                    "precipitation_sum": rng.choices(
                        PRECIPITATION_VALUES, k=rng.randint(8, 14)
                    ),
                    "weather_code": rng.choices([None, 61.0, 2.5, -2.5], k=12),
                },
            }
            for _ in range(3)
        ]
        return json.dumps(
            [{"airport_iata": "BBB"}, *blocks], indent=rng.choice([None, 1])
        )

    files = {f"d{index}/hubs_daily_2024.json": make_body() for index in range(5)}
    files |= {
        "d0/other.json": make_body(),
        "d1/hubs_daily_2023.json": make_body()[:-9],
        "d2/empty.json": "",
    }
    return [
        {
            "path": path,
            "landed_at": NOW - rng.randint(0, 2) * timedelta.resolution,
            "body": body,
        }
        for path, body in files.items()
    ]


def _generate_ingestion_runs(rng: random.Random) -> list[dict]:
    return [
        made_up.make_ingestion_run(
            run_id,
            source_name=rng.choice(["bts_flights", " BTS_Flights ", "weather_daily"]),
            finished_at=rng.choice([None, NOW - timedelta(days=rng.randint(1, 3))]),
            status=rng.choice(["ok", "ok", " OK", "Error ", "", "ok\t", "running"]),
            row_count=rng.choice([None, 0, 500]),
            notes=rng.choice(RUN_NOTES),
        )
        for run_id in rng.sample(range(1, 500), 120)
    ]
