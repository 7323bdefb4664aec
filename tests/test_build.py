from datetime import date
from unittest import mock

import pytest

from airledger.errors import FailedChecksError
from airledger.jobs import incremental
from airledger.jobs.build import build_models
from airledger.jobs.incremental import (
    refresh_models,
    restate_and_refresh,
    restate_route_mart,
)
from airledger.jobs.reset import restore_snapshot
from airledger.plans.marts import route_performance
from airledger.plans.models import MODELS, define_models
from airledger.plans.staging import Thresholds
from airledger.plans.star import fct_flights
from airledger.portable_sql import portable_sql
from airledger.warehouse import AIRPORTS, ANALYTICS, FLIGHTS, RAW_TABLES, Warehouse
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.made_up import (
    NOW,
    make_airport,
    list_data_files,
    make_flight,
    make_legs_df,
    make_raw_record,
    table,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


def test_published_models_match_their_definitions(warehouse, typical_snapshot):
    restore_snapshot(warehouse, typical_snapshot)
    build = build_models(warehouse)
    assert [result.model for result in build.results] == list(MODELS)
    row_counts = dict(
        collect_sorted_rows(build.summary(warehouse.spark), "model", "row_count")
    )
    for result in build.results:
        model = result.model
        assert_matches_sql(result.rows, portable_sql(model.name), typical_snapshot)
        table_name = warehouse.full_name(model.layer, model.name)
        assert row_counts[model.name] == warehouse.spark.table(table_name).count()
        is_view = warehouse.spark.catalog.getTable(table_name).tableType == "VIEW"
        assert is_view == (model.kind == "view")


def test_failed_check_skips_downstream_models(spark, warehouse):
    warehouse.table(FLIGHTS).append(
        table(spark, "flights", [make_flight(arr_delay=10.0)])
    )
    warehouse.table(AIRPORTS).append(
        table(spark, "airports", [make_airport("AAA"), make_airport(" aaa")])
    )
    carrier_names_df = table(spark, "carrier_names", [{"carrier_code": "C1"}] * 2)

    build = build_models(warehouse, carrier_names_df, Thresholds(on_time_minutes=5))

    failed_or_skipped_df = build.summary(spark).filter(
        "failed_checks IS DISTINCT FROM 0"
    )
    assert collect_sorted_rows(
        failed_or_skipped_df, "model", "status", "row_count", "failed_checks"
    ) == [
        ("dim_airport", "skipped", None, None),
        ("dim_carrier", "built", 2, 1),
        ("stg_airports", "built", 2, 1),
    ]
    assert not spark.catalog.tableExists(warehouse.full_name(ANALYTICS, "dim_airport"))
    assert collect_sorted_rows(
        warehouse.published("mart_airport_ops"), "on_time_rate"
    ) == [(0.0,)]
    with pytest.raises(FailedChecksError, match="stg_airports: iata_code fails unique"):
        build.require_sound()

    assert refresh_models(warehouse, [MARCH]).problems() == [
        "stg_airports: iata_code fails unique (1)",
        "dim_carrier: carrier_code fails unique (1)",
        "dim_airport: skipped",
    ]
    assert warehouse.published("dim_airport") is None


def test_fact_table_overwrites_previous_version(
    spark, warehouse, awkward_snapshot, empty_snapshot
):
    assert not fct_flights(spark, awkward_snapshot, warehouse).isEmpty()
    fct_flights(spark, empty_snapshot, warehouse)
    assert warehouse.published("fct_flights").isEmpty()


def test_interrupted_incremental_refresh_matches_full_rebuild_after_retry(
    spark, warehouse
):
    late_reported_flight = make_flight(JANUARY, month=3, dest="OLD")
    existing_flights = [
        late_reported_flight,
        make_flight(FEBRUARY),
        make_flight(MARCH),
        make_flight(APRIL),
    ]
    warehouse.table(FLIGHTS).append(table(spark, "flights", existing_flights))
    build_models(warehouse)
    restated_records = [
        make_raw_record(FEBRUARY, month="3", arr_delay="40"),
        make_raw_record(MARCH, dest="NEW"),
    ]
    records_df = table(spark, "flight_records", restated_records)

    fact_table = warehouse.model_table(
        "fct_flights", warehouse.published("fct_flights").schema
    )
    april_files = {name for name in list_data_files(fact_table) if str(APRIL) in name}

    interrupt_patch = mock.patch.object(
        incremental, "refresh_models", side_effect=InterruptedError
    )
    with interrupt_patch, pytest.raises(InterruptedError):
        restate_and_refresh(warehouse, records_df, 2024, 3, NOW)
    warehouse = Warehouse(spark, warehouse.root, f"{warehouse.prefix}again_")
    result = restate_and_refresh(warehouse, records_df, 2024, 3, NOW)

    assert (result.months, result.build.problems()) == ([JANUARY, FEBRUARY, MARCH], [])
    assert april_files and april_files < list_data_files(fact_table)
    summary_df = result.summary(spark).filter(
        "model IN ('fct_flights', 'stg_airports')"
    )
    assert collect_sorted_rows(summary_df) == [
        ("fct_flights", "2024-02", 2, 40.0, True, None),
        ("fct_flights", "2024-03", 1, 0.0, True, None),
        ("fct_flights", "2024-04", 1, 0.0, False, None),
        ("fct_flights", "ALL", 4, 40.0, None, 0),
        ("stg_airports", "ALL", 0, None, None, 0),
    ]
    rebuilt_models = define_models(
        {spec.name: warehouse.table(spec).read() for spec in RAW_TABLES}
    )
    for model in MODELS:
        if model.layer == ANALYTICS:
            expected_df = rebuilt_models[model.name]
            assert_rows_equal(
                warehouse.published(model.name).select(expected_df.columns),
                collect_sorted_rows(expected_df),
            )


def test_route_mart_does_not_rewrite_unaffected_partitions(spark, warehouse):
    existing_flights = [make_flight(MARCH), make_flight(APRIL)]
    warehouse.table(FLIGHTS).append(table(spark, "flights", existing_flights))
    routes_df = route_performance(make_legs_df(spark, existing_flights))
    warehouse.publish_table("mart_route_performance", routes_df)
    mart_table = warehouse.model_table("mart_route_performance", routes_df.schema)
    april_files = {name for name in list_data_files(mart_table) if str(APRIL) in name}

    records_df = table(
        spark, "flight_records", [make_raw_record(MARCH, dest="NEW")] * 2
    )
    refreshed_df = restate_route_mart(warehouse, records_df, 2024, 3, NOW)

    assert april_files and april_files < list_data_files(mart_table)
    assert collect_sorted_rows(
        refreshed_df, "month_start", "dest_airport", "flight_count", "refreshed"
    ) == [
        (MARCH, "NEW", 2, True),
        (APRIL, "BBB", 1, False),
    ]
