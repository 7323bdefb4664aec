"""Dry runs that preview a job's result on a scratch copy of a snapshot.

The snapshot provides both the existing tables and the incoming data, and is never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs.audit import record_loads, weather_load
from airledger.jobs.build import build_models
from airledger.jobs.flights import resolve_month_outcomes, restate_month
from airledger.jobs.incremental import (
    ROUTE_MART,
    restate_and_refresh,
    restate_route_mart,
)
from airledger.jobs.inserts import insert_extracts, insert_hubs
from airledger.jobs.reset import restore_snapshot
from airledger.jobs.weather import merge_weather, upsert_hubs
from airledger.plans.marts import mart_route_performance
from airledger.session import run_concurrently
from airledger.sources import archives, weather
from airledger.sources.snapshot import (
    REPORT_TIME,
    REPORT_YEAR,
    RESTATED_MONTH,
    read_table,
)
from airledger.warehouse import (
    AIRPORTS,
    FLIGHTS,
    INGESTION_RUNS,
    RAW_TABLES,
    WEATHER_DAILY,
    TableSpec,
    Warehouse,
)


def create_scratch_warehouse(
    spark: SparkSession, snapshot: str, *tables: TableSpec
) -> Warehouse:
    """Create a warehouse in the shared directory, seeded with raw `tables` from a snapshot."""
    warehouse = Warehouse.scratch(spark)
    restore_snapshot(warehouse, snapshot, tables)
    return warehouse


def replace_month(
    spark: SparkSession,
    snapshot: str,
    year: int = REPORT_YEAR,
    month: int = RESTATED_MONTH,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Restate one month from the incoming records, and return the raw flights table."""
    warehouse = create_scratch_warehouse(spark, snapshot, FLIGHTS, INGESTION_RUNS)
    restate_month(
        warehouse, read_table(spark, snapshot, "flight_records"), year, month, now
    )
    return warehouse.table(FLIGHTS).read()


def incremental_mart_refresh(
    spark: SparkSession,
    snapshot: str,
    year: int = REPORT_YEAR,
    month: int = RESTATED_MONTH,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Restate one month, and return the route mart with only the affected months rebuilt."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        [
            lambda: restore_snapshot(warehouse, snapshot, [FLIGHTS]),
            lambda: warehouse.publish_table(
                ROUTE_MART, mart_route_performance(spark, snapshot)
            ),
        ],
    )
    records = read_table(spark, snapshot, "flight_records")
    return restate_route_mart(warehouse, records, year, month, now)


def restate_and_republish(
    spark: SparkSession,
    snapshot: str,
    year: int = REPORT_YEAR,
    month: int = RESTATED_MONTH,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Build all models, restate one month, and summarize the refreshed and tested models."""
    warehouse = create_scratch_warehouse(spark, snapshot, *RAW_TABLES)
    build_models(warehouse)
    records = read_table(spark, snapshot, "flight_records")
    return restate_and_refresh(warehouse, records, year, month, now).summary(spark)


def upsert_weather(
    spark: SparkSession, snapshot: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Upsert all readable weather files, and return the table with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, snapshot, WEATHER_DAILY)
    return merge_weather(warehouse, read_table(spark, snapshot, "weather_files"), now)


def upsert_airports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the hub list, and return the airports table."""
    warehouse = create_scratch_warehouse(spark, snapshot, AIRPORTS)
    upsert_hubs(warehouse, read_table(spark, snapshot, "hub_list"))
    return warehouse.table(AIRPORTS).read()


def enforce_constraints(
    spark: SparkSession, snapshot: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Insert the extracts and hub list into empty tables, and return the validation results."""
    warehouse = Warehouse.scratch(spark)
    records, hubs = (
        read_table(spark, snapshot, name) for name in ("flight_records", "hub_list")
    )
    flight_results, airport_results = run_concurrently(
        spark,
        [
            lambda: insert_extracts(warehouse, records, now),
            lambda: insert_hubs(warehouse, hubs),
        ],
    )
    return flight_results.unionByName(airport_results)


def append_audit(
    spark: SparkSession,
    snapshot: str,
    year: int = REPORT_YEAR,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the audit table with the rows that a year's flight and weather loads would append."""
    file_year, _ = archives.parse_period_from_path()
    flight_files = read_table(spark, snapshot, "flight_archives").filter(
        file_year == year
    )
    weather_files = weather.filter_by_year(
        read_table(spark, snapshot, "weather_files"), year
    )
    warehouse, flight_load, weather_result = run_concurrently(
        spark,
        [
            lambda: create_scratch_warehouse(spark, snapshot, INGESTION_RUNS),
            lambda: resolve_month_outcomes(archives.validate_files(flight_files), year),
            lambda: weather.validate_year(weather_files),
        ],
    )
    loads = flight_load.audit_entries(flight_load.loaded)
    if weather_result.is_accepted:
        loads.append(weather_load(year, weather_result.row_count))
    record_loads(warehouse, loads, now)
    return warehouse.table(INGESTION_RUNS).read()
