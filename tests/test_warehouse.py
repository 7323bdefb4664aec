from datetime import date
from unittest import mock

import pytest
from pyspark import TaskContext

from airledger.jobs.inserts import insert_extracts, insert_hubs
from airledger.sources.snapshot import read_table
from airledger.storage import SHARED_FOLDER_SETTING, shared_folder
from airledger.warehouse import AIRPORTS, FLIGHTS, WEATHER_DAILY, Warehouse
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    NOW,
    make_airport,
    list_data_files,
    make_flight,
    make_raw_record,
    table,
    make_weather_day,
)

APRIL = date(2024, 4, 1)


@pytest.fixture
def flights(spark, warehouse):
    flights_table = warehouse.table(FLIGHTS)
    flights_table.append(
        table(
            spark,
            "flights",
            [make_flight(), make_flight(APRIL), make_flight(month=None)],
        )
    )
    return flights_table


def test_partition_overwrite_preserves_files_in_other_partitions(spark, flights):
    other_partition_files = {
        name for name in list_data_files(flights) if "period=202403" not in name
    }
    assert (
        flights.replace_partitions(
            table(spark, "flights", [make_flight(dest="NEW")] * 2)
        )
        == 2
    )
    assert other_partition_files < list_data_files(flights)
    expected = [(None, "BBB"), (3, "NEW"), (3, "NEW"), (4, "BBB")]
    assert collect_sorted_rows(flights.read(), "month", "dest") == expected


def test_failed_write_leaves_table_unchanged(spark, flights):
    before = collect_sorted_rows(flights.read())
    rows = [make_flight(dest="NEW"), make_flight(APRIL, origin=None)]
    invalid_df = table(spark, "flights", rows).repartition(2)
    for write in (flights.append, flights.replace_partitions, flights.replace):
        with pytest.raises(Exception, match="flights.origin is null"):
            write(invalid_df)
        assert collect_sorted_rows(flights.read()) == before


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is lost")

    weather_days = [
        make_weather_day(f"A{i}", date(2023 + i % 2, 1, 1)) for i in range(40)
    ]
    weather_df = table(spark, "weather_daily", weather_days)
    weather_table = warehouse.table(WEATHER_DAILY)
    flaky_df = weather_df.mapInArrow(fail_on_first_attempt, weather_df.schema)
    for write in (weather_table.append, weather_table.replace_partitions):
        assert write(flaky_df) == len(weather_days)
        assert collect_sorted_rows(weather_table.read()) == collect_sorted_rows(
            weather_df
        )


def test_table_overwrite_also_removes_flights_with_missing_period(spark, flights):
    flights.replace(table(spark, "flights", [make_flight(APRIL, dest="NEW")]))
    flights.replace_partitions(table(spark, "flights", [make_flight()]))
    assert collect_sorted_rows(flights.read(), "month", "dest") == [
        (3, "BBB"),
        (4, "NEW"),
    ]


def test_new_catalog_discovers_existing_data(spark, warehouse, flights):
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.prefix}again_")
    assert collect_sorted_rows(reopened.table(FLIGHTS).read()) == collect_sorted_rows(
        flights.read()
    )


def test_raw_directory_is_readable_as_snapshot(spark, warehouse, flights):
    assert collect_sorted_rows(
        read_table(spark, f"{warehouse.root}/raw", "flights")
    ) == collect_sorted_rows(flights.read())


def test_root_path_supports_special_characters(spark, warehouse, tmp_path):
    warehouse_args = str(tmp_path / "it's 100% ready"), f"{warehouse.prefix}odd_"
    Warehouse(spark, *warehouse_args).table(FLIGHTS).append(
        table(spark, "flights", [make_flight()])
    )
    assert Warehouse(spark, *warehouse_args).table(FLIGHTS).read().count() == 1
    assert list(tmp_path.glob("it's 100% ready/raw/flights.parquet/period=202403"))


def test_two_warehouses_cannot_share_namespaces(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix)


def test_publish_drops_stale_months_and_applies_schema_changes(spark, warehouse):
    flights_df = table(spark, "flights", [make_flight(), make_flight(APRIL)])
    warehouse.publish_table("model", flights_df.select("fl_date", "origin"))
    april_df = flights_df.filter("month = 4").select("fl_date", "distance")
    republished_df = warehouse.publish_table("model", april_df)
    assert collect_sorted_rows(republished_df) == [(APRIL, 500.0)]


def test_each_extract_is_inserted_atomically(spark, warehouse):
    valid_extract = [make_raw_record(source_file="good.csv", dest=None)] * 2
    invalid_extract = [
        make_raw_record(source_file="bad.csv"),
        make_raw_record(source_file="bad.csv", fl_date="never"),
    ]
    results_df = insert_extracts(
        warehouse, table(spark, "flight_records", valid_extract + invalid_extract), NOW
    )
    assert collect_sorted_rows(results_df) == [
        ("flights", "bad.csv", 2, 1, 0, False, 0),
        ("flights", "good.csv", 2, 0, 0, True, 2),
    ]
    assert (
        collect_sorted_rows(warehouse.table(FLIGHTS).read(), "dest", "loaded_at")
        == [("NAN", NOW)] * 2
    )


def test_insert_applies_defaults_and_rejects_existing_keys(spark, warehouse):
    first_result_df = insert_hubs(
        warehouse, table(spark, "hub_list", [make_airport("AAA"), make_airport("aaa")])
    )
    assert collect_sorted_rows(first_result_df) == [
        ("airports", "hub_list", 2, 0, 0, True, 2)
    ]
    second_result_df = insert_hubs(
        warehouse, table(spark, "hub_list", [make_airport("AAA"), make_airport("BBB")])
    )
    assert collect_sorted_rows(second_result_df) == [
        ("airports", "hub_list", 2, 0, 1, False, 0)
    ]
    airports_df = warehouse.table(AIRPORTS).read()
    assert collect_sorted_rows(airports_df, "iata_code", "is_hub") == [
        ("AAA", True),
        ("aaa", True),
    ]


def test_cluster_requires_shared_folder_setting():
    mock_spark = mock.Mock(conf={})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_spark)
    mock_spark.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared"
    assert shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
