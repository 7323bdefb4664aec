"""Idempotent streaming sinks for warehouse tables.

On restart, Spark replays the uncommitted micro-batch with the same id and rows. No job here uses a
watermark, since a month may be reported at any time and late data must not be dropped.
"""

import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField

from airledger.operators.joins import broadcast_if_small
from airledger.sources.landing import Landing
from airledger.storage import checkpoint_counting
from airledger.warehouse import Partition, Partitioning, Table, TableSpec, Warehouse

BATCH_ID = StructField("batch_id", LongType())
BY_BATCH = Partitioning("batch_id", "bigint", "batch_id")
NO_BATCH = -1

BATCHES_PER_SETTLEMENT = 50
SECONDS_BETWEEN_SWEEPS = 3600


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` for each micro-batch.

    `every` is a trigger interval such as "1 minute", or None to process available data and stop.
    The checkpoint is stored in the warehouse, alongside the tables that reference its batch ids.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(warehouse.prefix + name)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block to avoid recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def upsert_totals(table: Table, totals_df: DataFrame) -> None:
    """Upsert updated streaming aggregates. They are totals, not deltas, so replay is idempotent."""
    with cached(totals_df):
        table.upsert(totals_df)


class FoldedTable:
    """A merge-on-read table where the cost of adding a batch depends only on the batch size.

    Intended for results too large to also keep in the state store. Each batch is appended to
    `<name>_changes`, and reads merge those changes with the base (`settled`) rows of the affected
    partitions. The changes are periodically compacted into the base table. Base rows record the
    last batch id applied to their partition, so no change is applied twice after an interruption.

    `combine` must give the same result regardless of how the rows are split into batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._combine = combine
        self.settled = warehouse.table(replace(spec, name=f"{spec.name}_settled"))
        self.changes = warehouse.table(
            replace(
                spec,
                name=f"{spec.name}_changes",
                partitioning=BY_BATCH,
                rebalance=False,
            )
        )

    @staticmethod
    def exists(warehouse: Warehouse, spec: TableSpec) -> bool:
        return warehouse.holds(spec.layer, f"{spec.name}_settled")

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rebind to the table's session: the micro-batch session has adaptive query execution
        # disabled and would write one file per partition.
        rebound_df = self.changes.read([]).drop("batch_id").unionByName(batch_df)
        append_batch(self.changes, self._combine(rebound_df), batch_id)
        if (batch_id + 1) % BATCHES_PER_SETTLEMENT == 0:
            self.settle()

    def read(self) -> DataFrame:
        changed_partitions, merged_df = self._merged()
        unchanged_df = self.settled.read(self.settled.partitions() - changed_partitions)
        return unchanged_df.drop("batch_id").unionByName(merged_df)

    def settle(self) -> None:
        """Compact changes into the base table. Only the stream's single writer may call this."""
        if batch_ids := self.changes.partitions():
            _, merged_df = self._merged()
            self.settled.replace_partitions(
                merged_df.withColumn("batch_id", F.lit(max(batch_ids)))
            )
            self.changes.drop_partitions(sorted(batch_ids))

    def _merged(self) -> tuple[set[Partition], DataFrame]:
        """Return the changed partitions and their rows with pending changes applied."""
        part_col = self.settled.partition_value().alias("_part")
        changes_df = self.changes.read()
        partitions = self.settled.partitions_of(changes_df)
        base_df = self.settled.read(partitions)
        last_applied_df = base_df.groupBy(part_col).agg(
            F.max("batch_id").alias("_reached")
        )
        pending_df = (
            changes_df.select("*", part_col)
            .join(broadcast_if_small(last_applied_df, len(partitions)), "_part", "left")
            .filter(F.col("batch_id") > F.coalesce("_reached", F.lit(NO_BATCH)))
        )
        return partitions, self._combine(
            base_df.union(pending_df.select(base_df.columns)).drop("batch_id")
        )


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append `rows` to a table partitioned `BY_BATCH`. A replay overwrites the same partition."""
    table.replace_partitions(rows.withColumn("batch_id", F.lit(batch_id)))


def watch_for_empty_files(
    audit_table: Table,
    landing: Landing,
    subdir: str,
    build_entries: Callable[[DataFrame], DataFrame],
) -> Callable[[], None]:
    """Append entries for zero-byte files whose `path` is not yet in `audit_table`.

    Empty files are failed deliveries that must be reported, but Spark omits them from every batch.
    Finding them requires a full directory listing, so the scan runs once immediately and the
    returned function rescans only after `SECONDS_BETWEEN_SWEEPS` have elapsed.
    """
    next_scan_at = -math.inf

    def scan_if_due() -> None:
        nonlocal next_scan_at
        if time.monotonic() < next_scan_at:
            return
        unrecorded_df = landing.empty_files(subdir).join(
            audit_table.read(), "path", "left_anti"
        )
        files_df, file_count = checkpoint_counting(unrecorded_df)
        if file_count:
            audit_table.append(
                build_entries(files_df).withColumn("batch_id", F.lit(NO_BATCH))
            )
        next_scan_at = time.monotonic() + SECONDS_BETWEEN_SWEEPS

    scan_if_due()
    return scan_if_due
