"""Tests for loading and restating monthly flight data. The corrupt archives are synthetic."""

from datetime import date, timedelta

import pytest

from airledger.jobs.audit import REJECTED_FILES, REJECTED_RECORDS
from airledger.jobs.flights import load_flight_year, restate_month, verify_load
from airledger.schemas import FLIGHT_COLUMNS
from airledger.warehouse import FLIGHTS, INGESTION_RUNS, period
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    NOW,
    archive,
    archive_path,
    make_archive_csv,
    list_data_files,
    make_flight,
    write_landing_file,
    write_landing_archive,
    make_raw_record,
    make_ingestion_run,
    table,
    make_zip_archive,
)


def get_month_start(month: int) -> date:
    return date(2024, month, 1)


@pytest.fixture
def flights(spark, warehouse):
    """Seed one flight per month from January to May, one with a null month, and an audit row."""
    existing_flights = [
        make_flight(get_month_start(month), dest="OLD") for month in range(1, 6)
    ]
    warehouse.table(FLIGHTS).append(
        table(
            spark, "flights", [*existing_flights, make_flight(month=None, dest="OLD")]
        )
    )
    warehouse.table(INGESTION_RUNS).append(
        table(spark, "ingestion_runs", [make_ingestion_run(40)])
    )
    return warehouse.table(FLIGHTS)


def count_by_month_and_dest(flights) -> dict:
    counts = collect_sorted_rows(flights.read().groupBy("month", "dest").count())
    return {(month, dest): count for month, dest, count in counts}


def get_new_audit_rows(warehouse) -> list[tuple]:
    runs_df = warehouse.table(INGESTION_RUNS).read().filter("run_id > 40")
    return collect_sorted_rows(runs_df, "run_id", "notes", "row_count")


def test_year_load_overwrites_only_accepted_months(warehouse, landing, flights):
    write_landing_archive(landing, 1, [make_raw_record(get_month_start(1))] * 2)
    write_landing_archive(
        landing,
        1,
        [make_raw_record(get_month_start(1))],
        "b",
        columns=FLIGHT_COLUMNS[::-1],
        spelling=-1,
    )
    write_landing_file(landing, f"flights/{archive_path(1, 'c')}", b"cut off")
    write_landing_archive(landing, 2, [])
    write_landing_archive(landing, 3, [make_raw_record(get_month_start(3))])
    write_landing_archive(landing, 3, [make_raw_record(get_month_start(4))], "b")

    load_result = load_flight_year(warehouse, landing, 2024, NOW)

    assert (load_result.loaded, load_result.rejected, load_result.missing) == (
        {1: 3, 2: 0},
        [3],
        list(range(4, 13)),
    )
    assert load_result.total_rows == 3
    expected = {
        (1, "BBB"): 3,
        (3, "OLD"): 1,
        (4, "OLD"): 1,
        (5, "OLD"): 1,
        (None, "OLD"): 1,
    }
    assert count_by_month_and_dest(flights) == expected
    lineage_df = (
        flights.read([period(2024, 1)]).select("source_file", "loaded_at").distinct()
    )
    assert collect_sorted_rows(lineage_df) == [("bts_ontime_2024_01.zip", NOW)]
    assert get_new_audit_rows(warehouse) == [(41, "2024-01", 3), (42, "2024-02", 0)]
    assert collect_sorted_rows(
        warehouse.table(REJECTED_FILES).read(), "path", "fault"
    ) == [
        (archive_path(3, "b"), "other_period"),
        (archive_path(1, "c"), "too_small"),
    ]

    load_flight_year(warehouse, landing, 2024, NOW)
    assert count_by_month_and_dest(flights) == expected


def test_interrupted_load_resumes_without_reloading_completed_months(
    warehouse, landing, flights
):
    for month, count in {1: 2, 2: 0, 3: 4, 4: 5}.items():
        write_landing_archive(
            landing, month, [make_raw_record(get_month_start(month))] * count
        )

    def interrupt_on_march(months):
        if 3 in months:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        commit_batches = [[1, 2], [3], [4]]
        load_flight_year(
            warehouse, landing, 2024, NOW, commit_batches, on_written=interrupt_on_march
        )
    assert get_new_audit_rows(warehouse) == [(41, "2024-01", 2), (42, "2024-02", 0)]
    january_files = {
        name for name in list_data_files(flights) if "period=202401" in name
    }

    load_result = load_flight_year(warehouse, landing, 2024, NOW, resume=True)

    assert january_files and january_files < list_data_files(flights)
    assert collect_sorted_rows(
        verify_load(warehouse, load_result, after_run_id=40).filter("month <= 5")
    ) == [
        (1, "loaded", 2, 2, 1),
        (2, "loaded", 0, 0, 1),
        (3, "loaded", 4, 4, 1),
        (4, "loaded", 5, 5, 1),
        (5, "missing", None, 1, 0),
    ]


@pytest.mark.parametrize(
    "content",
    [bytes(2000), archive([make_raw_record(get_month_start(2))] * 2)],
    ids=["damaged", "replaced"],
)
def test_archive_is_not_reread_after_validation(warehouse, landing, flights, content):
    for month in (1, 2):
        write_landing_archive(landing, month, [make_raw_record(get_month_start(month))])

    def overwrite_february_archive(_):
        write_landing_file(landing, f"flights/{archive_path(2)}", content)

    load_flight_year(
        warehouse, landing, 2024, NOW, [[1], [2]], on_written=overwrite_february_archive
    )
    assert get_new_audit_rows(warehouse) == [(41, "2024-01", 1), (42, "2024-02", 1)]
    assert count_by_month_and_dest(flights)[2, "BBB"] == 1


def test_unclosed_quote_leaves_flights_and_ingestion_runs_unchanged(
    warehouse, landing, flights
):
    counts_before = count_by_month_and_dest(flights)
    csv_text = make_archive_csv(
        [make_raw_record()] * 9 + [make_raw_record(distance="X")] * 991
    )
    write_landing_file(
        landing,
        f"flights/{archive_path(3)}",
        make_zip_archive({"a.csv": csv_text.replace("X", '"12', 1)}),
    )
    assert load_flight_year(warehouse, landing, 2024, NOW).rejected == [3]
    assert (count_by_month_and_dest(flights), get_new_audit_rows(warehouse)) == (
        counts_before,
        [],
    )
    assert collect_sorted_rows(warehouse.table(REJECTED_FILES).read(), "fault") == [
        ("unreadable",)
    ]


def test_resume_reloads_months_written_by_another_run(warehouse, landing, flights):
    write_landing_archive(landing, 1, [make_raw_record(get_month_start(1))])
    load_flight_year(warehouse, landing, 2024, NOW)
    write_landing_archive(landing, 1, [make_raw_record(get_month_start(1), dest="NEW")])
    load_flight_year(warehouse, landing, 2024, NOW + timedelta(days=1), resume=True)
    assert collect_sorted_rows(flights.read([period(2024, 1)]), "dest") == [("NEW",)]


def test_restatement_uses_reporting_month_and_quarantines_rejected_records(
    spark, warehouse, flights
):
    late_record = make_raw_record(get_month_start(2), month="3")
    records = [
        make_raw_record(),
        make_raw_record(),
        late_record,
        make_raw_record(get_month_start(4)),
        make_raw_record(origin="\t"),
    ]

    assert restate_month(
        warehouse, table(spark, "flight_records", records), 2024, 3, NOW
    ) == (3, 2)

    assert count_by_month_and_dest(flights) == {(3, "BBB"): 3} | {
        (month, "OLD"): 1 for month in (1, 2, 4, 5, None)
    }
    assert get_new_audit_rows(warehouse) == [(41, "2024-03", 3)]
    rejected_rows = collect_sorted_rows(
        warehouse.table(REJECTED_RECORDS).read(), "fault", "origin"
    )
    assert rejected_rows == [("invalid_origin", "\t"), ("other_period", "AAA")]


def test_restatement_with_no_records_clears_month(spark, warehouse, flights):
    restate_month(warehouse, table(spark, "flight_records", []), 2024, 3, NOW)
    assert count_by_month_and_dest(flights) == {
        (month, "OLD"): 1 for month in (1, 2, 4, 5, None)
    }
    assert get_new_audit_rows(warehouse) == [(41, "2024-03", 0)]
