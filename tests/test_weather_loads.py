from datetime import date

import pytest

from airledger.jobs.audit import REJECTED_FILES
from airledger.jobs.weather import merge_weather, reload_weather_year, upsert_hubs
from airledger.warehouse import AIRPORTS, INGESTION_RUNS, WEATHER_DAILY
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    DEFAULT_DATE,
    EARLIER,
    NOW,
    make_airport,
    write_landing_file,
    write_landing_lookups,
    table,
    make_weather_json,
    make_weather_day,
)

LAST_YEAR = date(2023, 12, 31)
EXISTING_ROWS = [
    ("AAA", LAST_YEAR, 1.0, EARLIER),
    ("AAA", DEFAULT_DATE, 1.0, EARLIER),
    ("BBB", DEFAULT_DATE, 1.0, EARLIER),
]


@pytest.fixture(autouse=True)
def stored_weather(spark, warehouse, landing):
    rows = [
        make_weather_day(iata_code, weather_date, precip_mm=precip_mm)
        for iata_code, weather_date, precip_mm, _ in EXISTING_ROWS
    ]
    warehouse.table(WEATHER_DAILY).append(table(spark, "weather_daily", rows))
    write_landing_lookups(landing)


def get_stored_weather_rows(warehouse) -> list[tuple]:
    weather_df = warehouse.table(WEATHER_DAILY).read()
    return collect_sorted_rows(
        weather_df, "airport_iata", "weather_date", "precip_mm", "loaded_at"
    )


def get_audit_rows(warehouse) -> list[tuple]:
    runs_df = warehouse.table(INGESTION_RUNS).read()
    return collect_sorted_rows(runs_df, "run_id", "source_name", "row_count", "notes")


def test_reload_deletes_year_and_upserts_latest_revisions(warehouse, landing):
    newer_json = make_weather_json(
        ("AAA", {"2024-03-05": 7}), ("AAA", {"2024-03-05": None, "2025-01-01": 3})
    )
    write_landing_file(landing, "weather/a/hubs_daily_2024.json", newer_json, at=NOW)
    older_json = make_weather_json(("AAA", {"2024-03-05": 9}))
    write_landing_file(
        landing, "weather/b/hubs_daily_2024.json", older_json, at=EARLIER
    )
    write_landing_file(landing, "weather/b/hubs_daily_2023.json", "not for this year")
    expected = [
        EXISTING_ROWS[0],
        ("AAA", DEFAULT_DATE, None, NOW),
        ("AAA", date(2025, 1, 1), 3.0, NOW),
    ]

    assert reload_weather_year(warehouse, landing, 2024, NOW) == ("loaded", 4)
    assert get_stored_weather_rows(warehouse) == expected
    assert get_audit_rows(warehouse) == [(1, "weather_daily", 4, "2024")]

    reload_weather_year(warehouse, landing, 2024, NOW)
    assert get_stored_weather_rows(warehouse) == expected


def test_reload_clears_year_when_file_has_no_records(warehouse, landing):
    write_landing_file(landing, "weather/hubs_daily_2024.json", "[]")
    assert reload_weather_year(warehouse, landing, 2024, NOW) == ("loaded", 0)
    assert get_stored_weather_rows(warehouse) == EXISTING_ROWS[:1]


def test_reload_with_missing_or_unreadable_file_preserves_weather_and_upserts_hubs(
    warehouse, landing
):
    assert reload_weather_year(warehouse, landing, 2024, NOW).outcome == "missing"
    write_landing_file(
        landing,
        "weather/a/hubs_daily_2024.json",
        make_weather_json(("AAA", {"2024-03-05": 7})),
    )
    write_landing_file(landing, "weather/b/hubs_daily_2024.json", "")
    assert reload_weather_year(warehouse, landing, 2024, NOW).outcome == "rejected"

    assert (get_stored_weather_rows(warehouse), get_audit_rows(warehouse)) == (
        EXISTING_ROWS,
        [],
    )
    assert collect_sorted_rows(warehouse.table(REJECTED_FILES).read(), "path") == [
        ("b/hubs_daily_2024.json",)
    ]
    assert collect_sorted_rows(warehouse.table(AIRPORTS).read(), "iata_code") == [
        ("AAA",)
    ]


def test_merge_deletes_no_rows_and_skips_malformed_files(warehouse, landing):
    weather_json = make_weather_json(
        ("AAA", {"2024-03-05": 1}), ("aaa", {"2024-03-05": 2})
    )
    write_landing_file(landing, "weather/x.json", weather_json)
    write_landing_file(landing, "weather/y.json", "[{")
    merged_df = merge_weather(warehouse, landing.weather_files(), NOW)
    assert collect_sorted_rows(
        merged_df, "airport_iata", "weather_date", "loaded_at", "action"
    ) == [
        ("AAA", LAST_YEAR, EARLIER, "kept"),
        ("AAA", DEFAULT_DATE, NOW, "updated"),
        ("BBB", DEFAULT_DATE, EARLIER, "kept"),
        ("aaa", DEFAULT_DATE, NOW, "inserted"),
    ]
    rejected_df = warehouse.table(REJECTED_FILES).read()
    assert collect_sorted_rows(rejected_df, "path", "fault") == [
        ("y.json", "malformed")
    ]


def test_upsert_hubs_marks_listed_airports_as_hubs_and_keeps_last_duplicate(
    spark, warehouse
):
    airports_table = warehouse.table(AIRPORTS)
    existing_rows = [
        make_airport("AAA", is_hub=False, city="Old"),
        make_airport("BBB", is_hub=False),
        make_airport("CCC"),
    ]
    airports_table.append(table(spark, "airports", existing_rows))
    hub_rows = [
        make_airport("AAA", list_pos=9),
        make_airport("AAA", list_pos=2, city="New"),
        make_airport("bbb"),
    ]
    for _ in range(2):
        upsert_hubs(warehouse, table(spark, "hub_list", hub_rows))
        assert collect_sorted_rows(
            airports_table.read(), "iata_code", "city", "is_hub"
        ) == [
            ("AAA", None, True),
            ("BBB", None, False),
            ("CCC", None, True),
            ("bbb", None, True),
        ]
