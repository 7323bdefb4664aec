"""Jobs that reseed a development or test warehouse. Both overwrite existing table data."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.jobs.audit import Load, build_audit_rows, reject_records
from airledger.jobs.weather import upsert_hubs
from airledger.quality.checks import row_counts
from airledger.schemas import FLIGHT_SOURCE, WEATHER_SOURCE
from airledger.session import create_literal_df, run_concurrently
from airledger.sources.records import record_fault, cast_records
from airledger.sources.snapshot import read_table
from airledger.warehouse import (
    AIRPORTS,
    FLIGHTS,
    INGESTION_RUNS,
    RAW_TABLES,
    WEATHER_DAILY,
    TableSpec,
    Warehouse,
)

# The note attached to audit rows written by a reset.
RESET_NOTE = "ci-fixture"

_RESET_TABLES = (FLIGHTS, WEATHER_DAILY, AIRPORTS, INGESTION_RUNS)
_SUMMARY_SCHEMA = (
    "table_name string, rows_before long, rows_after long, audited_rows long"
)


def restore_snapshot(
    warehouse: Warehouse, snapshot: str, tables: Sequence[TableSpec] = RAW_TABLES
) -> None:
    """Overwrite the raw `tables` with their unmodified exports from a snapshot."""

    def restore_table(spec: TableSpec) -> None:
        warehouse.table(spec).replace(read_table(warehouse.spark, snapshot, spec.name))

    run_concurrently(warehouse.spark, [partial(restore_table, spec) for spec in tables])


def reset_warehouse(
    warehouse: Warehouse,
    records: DataFrame,
    weather: DataFrame,
    hub_list: DataFrame,
    now: datetime,
) -> DataFrame:
    """Overwrite flights with raw `records` and weather with `weather`, and reset the audit log.

    Hubs are upserted, so other airports are preserved. Records without a valid date or code go to
    `rejected_records`. Returns each table's row count before and after, and its audited row count.
    """
    counts_before = _row_counts(warehouse)
    flights = cast_records(records.filter(record_fault().isNull()), now)
    daily_weather = weather.withColumn("loaded_at", F.lit(now))
    flight_count, weather_count, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(FLIGHTS).replace(flights),
            lambda: warehouse.table(WEATHER_DAILY).replace(daily_weather),
            lambda: reject_records(warehouse, records, record_fault(), now),
            lambda: upsert_hubs(warehouse, hub_list),
        ],
    )
    loads = [
        Load(FLIGHT_SOURCE, flight_count, RESET_NOTE),
        Load(WEATHER_SOURCE, weather_count, RESET_NOTE),
    ]
    warehouse.table(INGESTION_RUNS).replace(
        build_audit_rows(warehouse, loads, now, first_id=1)
    )

    audit_counts = {FLIGHTS.name: flight_count, WEATHER_DAILY.name: weather_count}
    counts_after = _row_counts(warehouse)
    summary = [
        (name, counts_before[name], counts_after[name], audit_counts.get(name))
        for name in counts_before
    ]
    return create_literal_df(warehouse.spark, summary, _SUMMARY_SCHEMA)


def _row_counts(warehouse: Warehouse) -> dict[str, int]:
    tables = {spec.name: warehouse.table(spec).read() for spec in _RESET_TABLES}
    return dict(row_counts(tables).collect())
