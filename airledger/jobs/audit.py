"""Ingestion audit trail: completed loads, plus rejected files and records with their reasons."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from airledger.schemas import FLIGHT_COLUMNS, FLIGHT_SOURCE, WEATHER_SOURCE, text_fields
from airledger.session import create_literal_df
from airledger.warehouse import INGESTION_RUNS, RAW, TableSpec, Warehouse

log = logging.getLogger(__name__)

_REJECTED_AT = StructField("rejected_at", TimestampType())

REJECTED_FILES = TableSpec(
    RAW,
    "rejected_files",
    StructType([_REJECTED_AT, *text_fields("source_name", "path", "fault", "detail")]),
    defaults={"detail": "NULL"},
)
REJECTED_RECORDS = TableSpec(
    RAW,
    "rejected_records",
    StructType([_REJECTED_AT, *text_fields("source_file", "fault", *FLIGHT_COLUMNS)]),
)


class Load(NamedTuple):
    """A completed load. `notes` holds its period, such as 2024-03 or 2024."""

    source_name: str
    row_count: int
    notes: str


def month_load(year: int, month: int, row_count: int) -> Load:
    return Load(FLIGHT_SOURCE, row_count, f"{year}-{month:02d}")


def weather_load(year: int, row_count: int) -> Load:
    return Load(WEATHER_SOURCE, row_count, str(year))


def last_run_id(warehouse: Warehouse) -> int:
    """Return the highest run ID in the audit table, or 0 if it is empty."""
    max_run_id = warehouse.table(INGESTION_RUNS).read().agg(F.max("run_id")).first()[0]
    return 0 if max_run_id is None else max_run_id


def build_audit_rows(
    warehouse: Warehouse, loads: Sequence[Load], now: datetime, first_id: int
) -> DataFrame:
    """Build audit rows for `loads`, assigning sequential run IDs from `first_id`."""
    rows = [
        (run_id, load.source_name, now, now, "ok", load.row_count, load.notes)
        for run_id, load in enumerate(loads, first_id)
    ]
    return create_literal_df(warehouse.spark, rows, INGESTION_RUNS.schema)


def record_loads(warehouse: Warehouse, loads: Sequence[Load], now: datetime) -> None:
    """Append `loads` to the audit table, leaving existing rows unchanged.

    Call this only after the data is written, since an audit row marks a load as complete.
    """
    if loads:
        audit_df = build_audit_rows(warehouse, loads, now, last_run_id(warehouse) + 1)
        warehouse.table(INGESTION_RUNS).append(audit_df)
    for load in loads:
        log.info(
            "loaded %d rows of %s for %s", load.row_count, load.source_name, load.notes
        )


def reject_files(
    warehouse: Warehouse, source_name: str, validation_df: DataFrame, now: datetime
) -> int:
    """Record files with a non-null `fault` in `rejected_files` and return the number added.

    Retries are idempotent: each file is recorded once per run, as identified by `now`.
    """
    audit_cols = {"rejected_at": F.lit(now), "source_name": F.lit(source_name)}
    entries_df = validation_df.withColumns(audit_cols)
    if warehouse.holds(REJECTED_FILES.layer, REJECTED_FILES.name):
        existing_df = (
            warehouse.table(REJECTED_FILES).read().filter(F.col("rejected_at") == now)
        )
        entries_df = entries_df.join(
            existing_df, ["source_name", "path", "fault"], "left_anti"
        )
    return _quarantine_rows(warehouse, REJECTED_FILES, entries_df)


def reject_records(
    warehouse: Warehouse, records: DataFrame, reason: Column, now: datetime
) -> int:
    """Append raw records with a non-null `reason` to `rejected_records` and return their count."""
    entries_df = records.withColumns({"fault": reason, "rejected_at": F.lit(now)})
    return _quarantine_rows(warehouse, REJECTED_RECORDS, entries_df)


def _quarantine_rows(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> int:
    table = warehouse.table(spec)
    count = table.append(df.filter(F.isnotnull("fault")))
    if count:
        log.warning("%d entries were added to %s", count, table.name)
    return count
