"""Physical plan tests for performance at scale: scan pruning, shuffle counts and partition balance."""

import io
import re
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.jobs.build import attach_models
from airledger.operators import joins
from airledger.plans.staging import stg_flights, stg_weather_daily
from airledger.plans.star import flight_fact
from airledger.portable_sql import portable_sql
from airledger.reports import REPORTS
from airledger.session import overridden
from airledger.sources import archives
from airledger.warehouse import FLIGHTS, STAGING, WEATHER_DAILY, period
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    NOW,
    make_flight,
    write_landing_archive,
    make_raw_record,
    table,
    make_weather_day,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def count_flight_scans(df: DataFrame) -> int:
    return get_query_plan(df).count("/flights.parquet")


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, report in REPORTS.items()
        if re.search("analytics|quality", report.__module__)
    ],
)
def test_analyses_avoid_python_udfs_and_cross_joins(spark, awkward_snapshot, name):
    operators = " ".join(get_plan_operators(REPORTS[name](spark, awkward_snapshot)))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", operators)


def test_mart_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, typical_snapshot
):
    mart_df = REPORTS["mart_carrier_reliability"](spark, typical_snapshot)
    read_schema = (
        "fl_date:date,op_unique_carrier:string,arr_delay:double,cancelled:double"
    )
    assert f"ReadSchema: struct<{read_schema}>" in get_query_plan(mart_df)
    operators = get_plan_operators(mart_df)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.parametrize(
    "name",
    [
        "mart_weather_impact",
        "panel_weather_impact",
        "dim_airport",
        "check_relationships",
        "reliability_cube",
        "weather_delay_regression",
        "departure_congestion",
        "missed_connections",
        "route_delay_percentiles",
    ],
)
def test_flights_are_aggregated_before_first_shuffle(spark, typical_snapshot, name):
    with overridden(spark, NO_BROADCAST_CONF):
        operators = get_plan_operators(REPORTS[name](spark, typical_snapshot))
    assert "BroadcastExchange" not in operators
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_panel_date_filter_is_pushed_down_to_flight_and_weather_scans(
    spark, typical_snapshot
):
    plan = get_query_plan(REPORTS["panel_weather_impact"](spark, typical_snapshot))
    for column in ("fl_date", "weather_date"):
        assert f"GreaterThanOrEqual({column},2024-01-01)" in plan


def test_reading_one_month_of_raw_flights_prunes_partitions(spark, warehouse):
    flights_table = warehouse.table(FLIGHTS)
    flights_table.append(
        table(spark, "flights", [make_flight(), make_flight(date(2024, 4, 1))])
    )
    (input_file,) = flights_table.read([period(2024, 4)]).inputFiles()
    assert "period=202404" in input_file


def test_enriched_view_broadcasts_weather_only_below_threshold(spark, warehouse):
    warehouse.table(FLIGHTS).append(table(spark, "flights", [make_flight()]))
    warehouse.table(WEATHER_DAILY).append(
        table(spark, "weather_daily", [make_weather_day()])
    )
    attach_models(warehouse)
    for threshold, is_broadcast in {"1m": True, "100": False}.items():
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            enriched_df = spark.table(
                warehouse.full_name(STAGING, "int_flights_enriched")
            )
            assert (
                "BroadcastExchange" in get_plan_operators(enriched_df)
            ) == is_broadcast


@pytest.mark.parametrize("name", ["fct_flights", "both_ends_weather_impact"])
def test_results_match_sql_when_weather_exceeds_broadcast_limit(
    spark, awkward_snapshot, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 70)
    monkeypatch.setattr(joins, "HOT_SHARE", 0.25)
    assert_matches_sql(
        REPORTS[name](spark, awkward_snapshot), portable_sql(name), awkward_snapshot
    )


@pytest.mark.parametrize(
    "name", ["type_flight_records", "coercion_loss_report", "nearest_hub_weather"]
)
def test_codegen_for_wide_expressions_stays_below_jit_limit(
    spark, awkward_snapshot, name
):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        codegen_output = get_query_plan(
            REPORTS[name](spark, awkward_snapshot), "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < MAX_JIT_METHOD_BYTES
    )


def test_large_archive_is_distributed_across_write_tasks(spark, landing, monkeypatch):
    monkeypatch.setattr(archives, "_RECORDS_PER_WRITER", 10)
    write_landing_archive(landing, 3, [make_raw_record()] * 1000)
    with overridden(spark, NO_COALESCE_CONF), archives.unpacked(
        landing.archives(), NOW
    ) as batch:
        rows_per_file = dict(
            collect_sorted_rows(batch.flights.groupBy(F.input_file_name()).count())
        ).values()
    assert sum(rows_per_file) == 1000 and max(rows_per_file) < 300


def test_unpacked_records_are_clustered_by_month_and_sorted_by_day(spark, landing):
    for month in (3, 4):
        days = [f"2024-0{month}-{day}" for day in (28, 11, 20, 10)]
        write_landing_archive(
            landing,
            month,
            [make_raw_record(fl_date=day, month=str(month)) for day in days],
        )
    single_partition_override = overridden(spark, {"spark.sql.shuffle.partitions": "1"})
    with single_partition_override, archives.unpacked(landing.archives(), NOW) as batch:
        stored_dates = [row.fl_date for row in batch.flights.collect()]
    assert [day.day for day in stored_dates] == [10, 11, 20, 28] * 2
    assert len({day.month for day in stored_dates[:4]}) == 1


def test_fact_with_large_weather_table_is_partitioned_by_month_and_sorted_by_day(
    spark, typical_snapshot, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    flights_df = stg_flights(spark, typical_snapshot).where("year(fl_date) = 2024")
    fact_df = flight_fact(flights_df, stg_weather_daily(spark, typical_snapshot))
    dates_by_partition = defaultdict(list)
    for partition_id, day in fact_df.select(
        F.spark_partition_id(), "fl_date"
    ).collect():
        dates_by_partition[partition_id].append(day)
    assert len(dates_by_partition) >= 12
    assert all(
        days == sorted(days) and days[0].month == days[-1].month
        for days in dates_by_partition.values()
    )


def test_fact_with_large_weather_table_scans_flights_once_and_writes_few_files(
    spark, warehouse, typical_snapshot, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    staged_dfs = (
        model(spark, typical_snapshot) for model in (stg_flights, stg_weather_daily)
    )
    with overridden(
        spark,
        NO_COALESCE_CONF | NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "32"},
    ):
        fact_df = flight_fact(*staged_dfs)
        assert (
            count_flight_scans(fact_df)
            == get_plan_operators(fact_df).count("Exchange")
            == 1
        )
        published_df = warehouse.publish_table("fct_flights", fact_df)
    assert len(published_df.inputFiles()) < 32 * 15 / 4
    assert_matches_sql(published_df, portable_sql("fct_flights"), typical_snapshot)


@pytest.mark.parametrize(
    ("name", "scans"), [("quality_report", 0), ("late_arrival_classifier", 1)]
)
def test_large_weather_table_adds_no_extra_flight_scans(
    spark, awkward_snapshot, monkeypatch, name, scans
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 30)
    assert count_flight_scans(REPORTS[name](spark, awkward_snapshot)) == scans
