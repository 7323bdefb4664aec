"""Flight ingestion. Each reporting month is overwritten in full, so reruns add no duplicates."""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.jobs.audit import (
    Load,
    month_load,
    record_loads,
    reject_files,
    reject_records,
)
from airledger.jobs.validation import MONTHS
from airledger.plans.staging import stage_runs
from airledger.quality.reconciliation import audited_months
from airledger.schemas import FLIGHT_SOURCE
from airledger.session import create_literal_df, run_concurrently
from airledger.sources import archives
from airledger.sources.landing import Landing
from airledger.sources.records import build_month_batch, record_fault
from airledger.warehouse import FLIGHTS, INGESTION_RUNS, Warehouse, period

log = logging.getLogger(__name__)

# Months are batched until they reach this row count, which limits the work lost on failure.
ROWS_PER_COMMIT = 5_000_000


@dataclass(frozen=True)
class YearLoad:
    """The load outcome of each month: `loaded` with its row count, `rejected`, or `missing`."""

    year: int
    loaded: Mapping[int, int]
    rejected: Sequence[int]
    missing: Sequence[int]

    @property
    def total_rows(self) -> int:
        return sum(self.loaded.values())

    def audit_entries(self, months: Iterable[int]) -> list[Load]:
        return [month_load(self.year, month, self.loaded[month]) for month in months]


class RecordLoad(NamedTuple):
    """Counts of the records written to the flights table and to `rejected_records`."""

    loaded: int
    set_aside: int


def load_flight_year(
    warehouse: Warehouse,
    landing: Landing,
    year: int,
    now: datetime,
    month_groups: Sequence[Collection[int]] = (MONTHS,),
    resume: bool = False,
    on_written: Callable[[Sequence[int]], None] | None = None,
) -> YearLoad:
    """Overwrite each month of `year` that has ready archives, and record it in the audit log.

    If any of a month's ready archives is rejected, the month is rejected and left unchanged, and
    the archive is logged in `rejected_files`. All months are validated before the first write.

    `month_groups` lists the months to load. Each group is written by one job and then audited;
    large groups are split further. `on_written` is called with each group before it is audited.
    `now` identifies the run: with `resume`, months that run already completed are skipped.
    """
    log.info("%d: loading flights under the clock %s", year, now.isoformat())
    requested = {month for month_group in month_groups for month in month_group}
    completed = _finished_months(warehouse, year, now) if resume else {}
    pending = requested - completed.keys()

    def file_filter(months: Iterable[int], column: str) -> Column:
        return F.col(column).isin([archives.file_name(year, month) for month in months])

    with archives.unpacked(
        landing.archives(year).filter(file_filter(pending, "name")), now
    ) as batch:
        load = resolve_month_outcomes(batch.verdicts, year, pending)
        if batch.faulty:
            reject_files(warehouse, FLIGHT_SOURCE, batch.verdicts, now)
        if load.rejected or load.missing:
            log.warning(
                "%d: months %s are rejected, %s missing",
                year,
                load.rejected,
                load.missing,
            )

        for group in _commit_groups(load, month_groups):
            flights = batch.flights.filter(file_filter(group, "source_file"))
            warehouse.table(FLIGHTS).replace_partitions(
                flights, [period(year, m) for m in group]
            )
            if on_written:
                on_written(group)
            record_loads(warehouse, load.audit_entries(group), now)

    already_loaded = {
        month: count for month, count in completed.items() if month in requested
    }
    load = replace(load, loaded=dict(sorted((already_loaded | load.loaded).items())))
    log.info("%d: %d flights loaded in all", year, load.total_rows)
    return load


def resolve_month_outcomes(
    validation_df: DataFrame, year: int, months: Collection[int] = MONTHS
) -> YearLoad:
    """Aggregate a year's archive validation results into an outcome for each of `months`."""
    all_accepted = F.every(F.col("verdict") == "accepted")
    month_results = sorted(
        validation_df.filter("verdict != 'not_ready'")
        .groupBy("month")
        .agg(all_accepted.alias("sound"), F.sum("records").alias("records"))
        .collect()
    )
    return YearLoad(
        year,
        loaded={row.month: row.records for row in month_results if row.sound},
        rejected=[row.month for row in month_results if not row.sound],
        missing=sorted(set(months) - {row.month for row in month_results}),
    )


def verify_load(
    warehouse: Warehouse, load: YearLoad, after_run_id: int = 0
) -> DataFrame:
    """Return each month's outcome, table row count and audit counts after `after_run_id`."""
    months_by_outcome = {
        "loaded": load.loaded,
        "rejected": load.rejected,
        "missing": load.missing,
    }
    outcomes = [
        (month, name) for name, months in months_by_outcome.items() for month in months
    ]
    latest_row_count = F.max_by("row_count", "run_id")
    audit_counts = (
        _read_audited_months(warehouse, load.year)
        .filter(F.col("run_id") > after_run_id)
        .groupBy("month")
        .agg(
            latest_row_count.alias("audited_rows"), F.count("*").alias("audit_entries")
        )
    )
    table_counts = (
        _read_stored_flights(warehouse, load.year)
        .groupBy("month")
        .agg(F.count("*").alias("table_rows"))
    )
    return (
        create_literal_df(warehouse.spark, outcomes, "month int, outcome string")
        .join(audit_counts, "month", "left")
        .join(table_counts, "month", "left")
        .fillna(0, ["table_rows", "audit_entries"])
        .select("month", "outcome", "audited_rows", "table_rows", "audit_entries")
    )


def restate_month(
    warehouse: Warehouse, records: DataFrame, year: int, month: int, now: datetime
) -> RecordLoad:
    """Overwrite one month with its valid raw `records`, and record it in the audit log.

    If there are no valid records for the month, it is cleared. All other records are written to
    `rejected_records`. The data files of other months are not touched.
    """
    table = warehouse.table(FLIGHTS)
    valid_df = build_month_batch(records, year, month, now)
    loaded_count, rejected_count = run_concurrently(
        warehouse.spark,
        [
            lambda: table.replace_partitions(valid_df, [period(year, month)]),
            lambda: reject_records(
                warehouse, records, record_fault((year, month)), now
            ),
        ],
    )
    record_loads(warehouse, [month_load(year, month, loaded_count)], now)
    return RecordLoad(loaded_count, rejected_count)


def _commit_groups(
    load: YearLoad, month_groups: Sequence[Collection[int]]
) -> Iterator[list[int]]:
    for month_group in month_groups:
        batch = []
        for month in (month for month in load.loaded if month in month_group):
            batch.append(month)
            if sum(map(load.loaded.get, batch)) >= ROWS_PER_COMMIT:
                yield batch
                batch = []
        if batch:
            yield batch


def _finished_months(warehouse: Warehouse, year: int, now: datetime) -> dict[int, int]:
    """Return row counts for the months audited by run `now` that still contain exactly its rows."""
    audited = _read_audited_months(warehouse, year).filter(F.col("started_at") == now)
    table_counts = (
        _read_stored_flights(warehouse, year)
        .groupBy("month")
        .agg(
            F.count("*").alias("held"),
            F.count_if(F.col("loaded_at") != now).alias("strangers"),
        )
    )
    completed = audited.join(table_counts, "month", "left").filter(
        "row_count = coalesce(held, 0) AND coalesce(strangers, 0) = 0"
    )
    return dict(completed.select("month", "row_count").distinct().collect())


def _read_audited_months(warehouse: Warehouse, year: int) -> DataFrame:
    runs = stage_runs(warehouse.table(INGESTION_RUNS).read())
    return audited_months(runs).filter(F.col("year") == year)


def _read_stored_flights(warehouse: Warehouse, year: int) -> DataFrame:
    return warehouse.table(FLIGHTS).read([period(year, month) for month in MONTHS])
