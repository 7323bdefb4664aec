from datetime import timedelta
from unittest import mock

import pytest

from airledger.errors import ConstraintError, MissingSourceError, StaleSourceError
from airledger.jobs import flights
from airledger.jobs.audit import REJECTED_FILES, REJECTED_RECORDS
from airledger.jobs.refresh import published_marts, refresh_warehouse, with_retries
from airledger.jobs.reset import reset_warehouse
from airledger.warehouse import AIRPORTS, FLIGHTS, INGESTION_RUNS, WEATHER_DAILY
from tests import made_up
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    NOW,
    write_landing_file,
    write_landing_archive,
    write_landing_lookups,
    make_raw_record,
    table,
)

ZERO_INTERVAL = timedelta(0)


def test_refresh_builds_marts_from_landing_files_despite_rejected_month(
    warehouse, landing
):
    write_landing_lookups(landing)
    march_records = [
        make_raw_record(arr_delay="15"),
        make_raw_record(arr_delay="45"),
        make_raw_record(cancelled="1"),
    ]
    write_landing_archive(landing, 3, march_records)
    write_landing_archive(landing, 4, [make_raw_record()])
    write_landing_file(
        landing,
        "weather/hubs_daily_2024.json",
        made_up.make_weather_json(("AAA", {"2024-03-05": 10})),
    )

    result = refresh_warehouse(warehouse, landing, 2024, NOW, retry_delay=ZERO_INTERVAL)

    assert (result.flights.rejected, result.weather.outcome) == ([4], "loaded")
    assert result.build.problems() == []
    assert collect_sorted_rows(published_marts(warehouse).drop("month_start")) == [
        ("mart_airport_ops", "AAA", "", 3, 30.0, 0.5),
        ("mart_carrier_reliability", "C1", "", 3, 30.0, 0.5),
        ("mart_route_performance", "AAA", "BBB", 3, 30.0, 0.5),
        ("mart_weather_impact", "severe", "", 3, 30.0, 0.5),
    ]


def test_refresh_writes_nothing_when_no_month_is_ready(warehouse, landing, tmp_path):
    write_landing_lookups(landing)
    with pytest.raises(MissingSourceError):
        refresh_warehouse(warehouse, landing, 2024, NOW, retry_delay=ZERO_INTERVAL)
    assert not list((tmp_path / "warehouse").rglob("part-*"))


def test_stale_source_aborts_refresh_before_build(spark, warehouse, landing):
    stale_row = made_up.make_weather_day(loaded_at=NOW - timedelta(days=8))
    warehouse.table(WEATHER_DAILY).append(table(spark, "weather_daily", [stale_row]))
    write_landing_lookups(landing)
    write_landing_archive(landing, 3, [make_raw_record()])
    with pytest.raises(StaleSourceError, match="weather_daily"):
        refresh_warehouse(warehouse, landing, 2024, NOW, retry_delay=ZERO_INTERVAL)
    assert warehouse.table(FLIGHTS).read().count() == 1
    assert published_marts(warehouse).isEmpty()


def test_stage_is_retried_twice_except_on_data_errors():
    flaky_stage = mock.Mock(side_effect=[OSError, OSError, "done"])
    assert with_retries(flaky_stage, 2, ZERO_INTERVAL) == "done"
    for error_type, expected_attempts in [(OSError, 3), (ConstraintError, 1)]:
        failing_stage = mock.Mock(side_effect=error_type)
        with pytest.raises(error_type):
            with_retries(failing_stage, 2, ZERO_INTERVAL)
        assert failing_stage.call_count == expected_attempts


def test_retry_skips_loaded_months_and_does_not_duplicate_rejections(
    warehouse, landing, monkeypatch
):
    for month, reported_month in {1: 1, 2: 2, 3: 4}.items():
        write_landing_archive(
            landing, month, [make_raw_record(month=str(reported_month))]
        )
    mock_record_loads = mock.Mock(
        wraps=flights.record_loads, side_effect=[mock.DEFAULT, OSError, mock.DEFAULT]
    )
    monkeypatch.setattr(flights, "record_loads", mock_record_loads)
    monkeypatch.setattr(flights, "ROWS_PER_COMMIT", 1)
    with pytest.raises(MissingSourceError, match="hub_list"):
        refresh_warehouse(warehouse, landing, 2024, NOW, retry_delay=ZERO_INTERVAL)
    assert collect_sorted_rows(warehouse.table(INGESTION_RUNS).read(), "notes") == [
        ("2024-01",),
        ("2024-02",),
    ]
    assert collect_sorted_rows(warehouse.table(REJECTED_FILES).read(), "fault") == [
        ("other_period",)
    ]


def test_reset_truncates_all_tables_except_airports(spark, warehouse):
    existing_rows = {
        FLIGHTS: [
            made_up.make_flight(),
            made_up.make_flight(month=7),
            made_up.make_flight(year=None),
        ],
        WEATHER_DAILY: [
            made_up.make_weather_day("AAA"),
            made_up.make_weather_day("BBB"),
        ],
        AIRPORTS: [made_up.make_airport("BBB")],
        INGESTION_RUNS: [made_up.make_ingestion_run(run_id) for run_id in (5, 6, 7)],
    }
    for spec, rows in existing_rows.items():
        warehouse.table(spec).append(table(spark, spec.name, rows))
    records_df = table(
        spark,
        "flight_records",
        [make_raw_record(), make_raw_record(), make_raw_record(fl_date="never")],
    )
    weather_df = warehouse.table(WEATHER_DAILY).read().filter("airport_iata = 'AAA'")
    hubs_df = table(spark, "hub_list", [made_up.make_airport("AAA")])

    assert collect_sorted_rows(
        reset_warehouse(warehouse, records_df, weather_df, hubs_df, NOW)
    ) == [
        ("airports", 1, 2, None),
        ("flights", 3, 2, 2),
        ("ingestion_runs", 3, 2, None),
        ("weather_daily", 2, 1, 1),
    ]
    assert collect_sorted_rows(warehouse.table(INGESTION_RUNS).read()) == [
        (1, "bts_flights", NOW, NOW, "ok", 2, "ci-fixture"),
        (2, "weather_daily", NOW, NOW, "ok", 1, "ci-fixture"),
    ]
    assert collect_sorted_rows(warehouse.table(WEATHER_DAILY).read(), "loaded_at") == [
        (NOW,)
    ]
    assert collect_sorted_rows(warehouse.table(REJECTED_RECORDS).read(), "fl_date") == [
        ("never",)
    ]
