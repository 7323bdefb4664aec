from collections import defaultdict
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airledger.jobs.compaction import COMPACTION_BACKUP, compact_periods
from airledger.jobs.flights import restate_month
from airledger.warehouse import FLIGHTS, Table, period
from tests.comparing import collect_sorted_rows
from tests.made_up import NOW, list_data_files, make_flight, table


@pytest.fixture
def flights(spark, warehouse):
    """Load March as small files skewed to one date, April as one file, and two null-key periods."""
    flights_table = warehouse.table(FLIGHTS)
    march_flights = [make_flight(date(2024, 3, 1 + n * 7 % 31)) for n in range(45)] + [
        make_flight()
    ] * 50
    flights_table.append(table(spark, "flights", march_flights).repartition(6))
    other_flights = [
        make_flight(date(2024, 4, 1)),
        make_flight(month=None),
        make_flight(year=None),
    ]
    flights_table.append(table(spark, "flights", other_flights).coalesce(1))
    return flights_table


def test_compaction_writes_fewer_sorted_files_and_is_idempotent(warehouse, flights):
    expected_rows = collect_sorted_rows(flights.read())
    april_files = {f for f in list_data_files(flights) if "202404" in f}

    report_df = compact_periods(warehouse, rows_per_file=20)

    assert collect_sorted_rows(
        report_df, "period", "row_count", "files_before", "files_after"
    ) == [
        ("2024/3", 95, 6, 5),
        ("2024/4", 1, 1, 1),
        ("2024/null", 1, 1, 1),
        ("null/3", 1, 1, 1),
    ]
    assert collect_sorted_rows(flights.read()) == expected_rows and april_files < (
        files := list_data_files(flights)
    )
    date_ranges = defaultdict(list)
    for name in files:
        columns = (
            pq.ParquetFile(Path(flights.location.removeprefix("file:"), name))
            .read()
            .to_pydict()
        )
        [file_period] = set(zip(columns["year"], columns["month"]))
        assert len(columns["fl_date"]) <= 20 and columns["fl_date"] == sorted(
            columns["fl_date"]
        )
        date_ranges[file_period].append((columns["fl_date"][0], columns["fl_date"][-1]))
    assert all(
        previous[1] <= current[0]
        for previous, current in pairwise(sorted(date_ranges[2024, 3]))
    )

    compact_periods(warehouse, rows_per_file=20)
    assert list_data_files(flights) == files and not list_data_files(
        warehouse.table(COMPACTION_BACKUP)
    )


def test_recovery_from_interrupted_swap_preserves_rows_and_later_loads(
    spark, warehouse, flights, monkeypatch
):
    expected_rows = collect_sorted_rows(flights.read([0, period(2024, 4)]))
    original_replace_partitions = Table.replace_partitions

    def drop_partitions_and_fail(target_table, df):
        if target_table.spec is FLIGHTS:
            target_table.drop_partitions([0, period(2024, 3)])
            raise InterruptedError
        original_replace_partitions(target_table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", drop_partitions_and_fail)
        compact_periods(warehouse)
    restate_month(warehouse, table(spark, "flight_records", []), 2024, 3, NOW)
    compact_periods(warehouse)
    assert collect_sorted_rows(flights.read()) == expected_rows
