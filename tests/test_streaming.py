"""Test streaming queries with out-of-order input, restarts and micro-batch replay."""

import uuid
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airledger.plans.marts import carrier_reliability
from airledger.sources.landing import Landing, watch_folder
from airledger.sources.snapshot import TABLE_SCHEMAS
from airledger.streaming import (
    archives,
    episodes,
    latest_flights,
    marts,
    sinks,
    weather,
)
from airledger.warehouse import Table
from tests import made_up
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import (
    DEFAULT_DATE,
    EARLIER,
    NOW,
    archive_path,
    make_flight,
    write_landing_file,
    write_landing_archive,
    make_raw_record,
)


class ParquetStreamSource:
    """A streaming source that reads one table's Parquet files from a directory."""

    def __init__(self, spark, root: Path, name: str) -> None:
        self.folder, self.name = root / name, name
        self.stream = watch_folder(spark, str(self.folder), TABLE_SCHEMAS[name])

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            made_up.make_arrow_table(self.name, rows), self.folder / uuid.uuid4().hex
        )


@pytest.fixture
def flights(spark, tmp_path) -> ParquetStreamSource:
    return ParquetStreamSource(spark, tmp_path, "flights")


@pytest.fixture
def run_with_crash(monkeypatch):
    """Return a helper that crashes a query just after it writes to `spec`'s table, then restarts it."""
    original_write = Table.replace_partitions

    def crash_and_restart(start_query, spec, table_suffix="changes"):
        def write_then_fail(table, *args, **kwargs):
            original_write(table, *args, **kwargs)
            if table.spec.name in (spec.name, f"{spec.name}_{table_suffix}"):
                raise InterruptedError("written but not committed")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "replace_partitions", write_then_fail)
            with pytest.raises(
                StreamingQueryException, match="written but not committed"
            ):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return crash_and_restart


def test_each_archive_is_loaded_and_recorded_exactly_once(
    warehouse, landing, run_with_crash
):
    def start_query():
        return archives.start_archive_ingest(warehouse, landing)

    write_landing_archive(landing, 3, [make_raw_record(), make_raw_record()], "first")
    write_landing_file(landing, f"flights/{archive_path(3, 'empty')}", b"")
    run_with_crash(start_query, archives.ARCHIVE_OUTCOMES)
    old_archive = made_up.archive([make_raw_record()])
    write_landing_file(
        landing,
        f"flights/{archive_path(3, 'old')}",
        old_archive,
        at=NOW.replace(year=2020),
    )
    write_landing_archive(landing, 4, [make_raw_record()], "stray")
    run_with_crash(start_query, archives.LIVE_FLIGHTS)

    assert collect_sorted_rows(archives.ingested_files(warehouse)) == [
        (archive_path(3, "empty"), "not_ready", 0),
        (archive_path(3, "first"), "loaded", 2),
        (archive_path(3, "old"), "loaded", 1),
        (archive_path(4, "stray"), "rejected", 0),
    ]


def test_older_weather_file_does_not_overwrite_newer(
    spark, warehouse, landing, run_with_crash
):
    weather_days = [
        made_up.make_weather_day(code, precip_mm=1.0) for code in ("AAA", "BBB", "CCC")
    ]
    initial_df = made_up.table(spark, "weather_daily", weather_days)

    def start_query():
        return weather.start_weather_upsert(warehouse, landing, initial_df)

    write_landing_file(
        landing,
        "weather/newer.json",
        made_up.make_weather_json(("AAA", {str(DEFAULT_DATE): None})),
        at=NOW,
    )
    start_query().awaitTermination()
    older_json = made_up.make_weather_json(
        ("AAA", {str(DEFAULT_DATE): 5}), ("BBB", {str(DEFAULT_DATE): 6})
    )
    write_landing_file(landing, "weather/older.json", older_json, at=EARLIER)
    write_landing_file(landing, "weather/cut.json", older_json[:-3])
    run_with_crash(start_query, weather.LIVE_WEATHER)

    current_df = weather.current_weather(warehouse)
    assert collect_sorted_rows(
        current_df, "airport_iata", "precip_mm", "source_path"
    ) == [
        ("AAA", None, "newer.json"),
        ("BBB", 6.0, "older.json"),
        ("CCC", 1.0, None),
    ]
    assert collect_sorted_rows(
        warehouse.table(weather.UNREADABLE_FILES).read(), "path"
    ) == [("cut.json",)]


def test_streaming_carrier_mart_matches_batch_mart(
    spark, warehouse, flights, run_with_crash
):
    def start_query():
        return marts.start_carrier_reliability(warehouse, flights.stream)

    first_batch = [
        make_flight(arr_delay=30.0),
        make_flight(date(2024, 12, 1)),
        make_flight(op_unique_carrier="C2"),
    ]
    late_batch = [
        make_flight(op_unique_carrier=" c1"),
        make_flight(cancelled=1.0),
        make_flight(date(2019, 1, 1)),
    ]
    ingested_rows = []
    for batch in (first_batch, late_batch):
        flights.deliver(*batch)
        run_with_crash(start_query, marts.CARRIER_RELIABILITY)
        ingested_rows += batch
        expected = collect_sorted_rows(
            carrier_reliability(made_up.make_legs_df(spark, ingested_rows))
        )
        assert_rows_equal(warehouse.table(marts.CARRIER_RELIABILITY).read(), expected)


def test_small_batch_writes_one_file_regardless_of_state_partitioning(
    warehouse, flights
):
    flights.deliver(*(make_flight(op_unique_carrier=f"C{i}") for i in range(40)))
    marts.start_carrier_reliability(warehouse, flights.stream).awaitTermination()
    assert len(made_up.list_data_files(warehouse.table(marts.CARRIER_RELIABILITY))) == 1


def test_weather_can_arrive_before_or_after_flights(
    spark, tmp_path, warehouse, flights, run_with_crash
):
    weather_source = ParquetStreamSource(spark, tmp_path, "weather_daily")

    def start_query():
        return marts.start_weather_impact(
            warehouse, flights.stream, weather_source.stream
        )

    flights.deliver(make_flight(arr_delay=20.0))
    weather_source.deliver(
        made_up.make_weather_day("BBB", precip_mm=1.0), made_up.make_weather_day("CCC")
    )
    start_query().awaitTermination()
    airport_days_table = warehouse.table(marts.AIRPORT_DAYS)
    assert collect_sorted_rows(airport_days_table.read()) == [
        ("AAA", DEFAULT_DATE, "unknown", 1, 0, 20.0)
    ]

    flights.deliver(make_flight(origin="BBB", cancelled=1.0))
    weather_source.deliver(
        made_up.make_weather_day("aaa", wind_max_kmh=40.0),
        made_up.make_weather_day("AAA"),
    )
    run_with_crash(start_query, marts.AIRPORT_DAYS)
    assert collect_sorted_rows(airport_days_table.read()) == [
        ("AAA", DEFAULT_DATE, "severe", 1, 0, 20.0),
        ("BBB", DEFAULT_DATE, "adverse", 1, 1, None),
    ]


def test_keeps_latest_flight_version_regardless_of_arrival_order(
    warehouse, flights, run_with_crash
):
    def start_query():
        return latest_flights.start_latest_flights(warehouse, flights.stream)

    corrected_flight = make_flight(
        loaded_at=NOW, arr_delay=5.0, dep_delay=None, cancelled=None
    )
    flights.deliver(corrected_flight, make_flight(op_carrier_fl_num=None))
    start_query().awaitTermination()
    flights.deliver(
        corrected_flight,
        make_flight(arr_delay=90.0),
        make_flight(loaded_at=NOW, arr_delay=None),
    )
    run_with_crash(start_query, latest_flights.LATEST_FLIGHTS)

    assert collect_sorted_rows(latest_flights.latest_flights(warehouse)) == [
        (DEFAULT_DATE, "C1", "", "AAA", "BBB", 0.0, 0.0, 0.0, EARLIER, 1),
        (DEFAULT_DATE, "C1", "10", "AAA", "BBB", None, 5.0, None, NOW, 4),
    ]


def test_late_event_merges_two_delay_episodes(warehouse, flights, run_with_crash):
    def start_query():
        return episodes.start_delay_episodes(warehouse, flights.stream)

    def make_delayed_flight(day: int, dep_time: int) -> dict:
        return make_flight(date(2024, 3, day), crs_dep_time=dep_time, dep_delay=20.0)

    flights.deliver(
        make_delayed_flight(9, 2300),
        make_delayed_flight(10, 100),
        make_delayed_flight(10, 201),
        make_flight(dep_delay=15.0),
    )
    start_query().awaitTermination()
    assert episodes.delay_episodes(warehouse).count() == 3
    flights.deliver(
        make_delayed_flight(9, 2400),
        make_delayed_flight(10, 0),
        make_delayed_flight(10, 302),
        make_delayed_flight(10, 175),
    )
    run_with_crash(start_query, episodes.DELAY_EPISODES)

    assert collect_sorted_rows(episodes.delay_episodes(warehouse)) == [
        ("AAA", datetime(2024, 3, 9, 23), datetime(2024, 3, 10, 1), 4, 80.0),
        ("AAA", datetime(2024, 3, 10, 2, 1), datetime(2024, 3, 10, 2, 1), 1, 20.0),
        ("AAA", datetime(2024, 3, 10, 3, 2), datetime(2024, 3, 10, 3, 2), 1, 20.0),
    ]


def test_batch_does_not_rewrite_files_and_compaction_does_not_double_count(
    warehouse, flights, run_with_crash, monkeypatch, tmp_path
):
    def start_query():
        return episodes.start_delay_episodes(warehouse, flights.stream)

    def make_delayed_flight(month: int, day: int, dep_time: int) -> dict:
        return make_flight(
            date(2024, month, day), crs_dep_time=dep_time, dep_delay=20.0
        )

    def list_files(table_suffix: str) -> set[Path]:
        return set(tmp_path.glob(f"warehouse/live/*_{table_suffix}.parquet/*/part-*"))

    monkeypatch.setattr(sinks, "BATCHES_PER_SETTLEMENT", 2)
    flights.deliver(make_delayed_flight(3, 31, 2320), make_delayed_flight(6, 1, 1200))
    start_query().awaitTermination()
    flights.deliver(make_delayed_flight(4, 1, 100), make_delayed_flight(6, 1, 1200))
    run_with_crash(start_query, episodes.DELAY_EPISODES, "settled")
    compacted_files = list_files("settled")
    assert len(compacted_files) == 3 and not list_files("changes")

    flights.deliver(make_delayed_flight(3, 31, 2359), make_delayed_flight(3, 31, 2400))
    start_query().awaitTermination()
    assert list_files("settled") == compacted_files and len(list_files("changes")) == 1
    assert collect_sorted_rows(episodes.delay_episodes(warehouse)) == [
        ("AAA", datetime(2024, 3, 31, 23, 20), datetime(2024, 4, 1, 1), 4, 80.0),
        ("AAA", datetime(2024, 6, 1, 12), datetime(2024, 6, 1, 12), 2, 40.0),
    ]


def test_stream_does_not_list_empty_files_after_every_batch(warehouse, landing):
    for name, body in {"a": "[]", "b": "[]", "empty": ""}.items():
        write_landing_file(landing, f"weather/{name}.json", body)
    with mock.patch.object(
        Landing, "empty_files", wraps=landing.empty_files
    ) as empty_files_spy:
        weather.start_weather_upsert(
            warehouse, landing, files_per_batch=1
        ).awaitTermination()
    assert empty_files_spy.call_count == 1
    assert collect_sorted_rows(
        warehouse.table(weather.UNREADABLE_FILES).read(), "path"
    ) == [("empty.json",)]
