"""Compact small files in the raw flights table into fewer, date-sorted files.

A period is a (`year`, `month`) pair, including nulls. It is compact if its files contain no other
period, stay within the row limit, are over half full on average, are each sorted by date, and
overlap by at most one day. A scan filtered by date can then skip most files.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airledger.jobs.audit import last_run_id
from airledger.operators.joins import broadcast_or_salted_join
from airledger.plans.staging import stage_runs
from airledger.quality.reconciliation import audited_months
from airledger.storage import checkpoint, checkpoint_counting
from airledger.warehouse import (
    FLIGHTS,
    INGESTION_RUNS,
    RAW,
    Table,
    TableSpec,
    Warehouse,
)

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

# Backup of the partitions being rewritten. It is empty unless a run is in progress or was
# interrupted. Unlike a load, compaction has no landed source files to recover from.
COMPACTION_BACKUP = TableSpec(
    RAW,
    "flights_in_compaction",
    StructType([*FLIGHTS.schema, StructField("last_run_id", LongType())]),
    partitioning=FLIGHTS.partitioning,
    sort_by=("year", "month", "fl_date"),
    rebalance=False,
)

_PERIOD_EXPR = (
    "concat(nvl(string(year), 'null'), '/', nvl(string(month), 'null')) AS period"
)


def compact_periods(
    warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the raw flights and return per-period statistics with file counts before and after.

    Row data is unchanged. Periods that are already compact keep their files, except that invalid
    months share one partition and are rewritten together. The next run finishes an interrupted one.
    """
    flights = warehouse.table(FLIGHTS)
    backup = warehouse.table(COMPACTION_BACKUP)
    _recover_partitions(warehouse, flights, backup)
    layout_before = layout_after = checkpoint(
        _summarize_file_layout(flights, rows_per_file)
    )
    if partitions := flights.partitions_of(layout_before.filter("NOT is_compact")):
        run_id_col = F.lit(last_run_id(warehouse))
        backup.replace_partitions(
            flights.read(partitions).withColumn("last_run_id", run_id_col)
        )
        flights.replace_partitions(_repartition_into_files(backup, rows_per_file))
        backup.drop_partitions(partitions)
        layout_after = checkpoint(_summarize_file_layout(flights, rows_per_file))

    period_stats = (
        flights.read()
        .groupBy(F.expr(_PERIOD_EXPR))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loaded_at").alias("load_count"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
    )
    files_before = layout_before.selectExpr("period", "files AS files_before")
    files_after = layout_after.selectExpr("period", "files AS files_after")
    return period_stats.join(files_before, "period").join(files_after, "period")


def _recover_partitions(warehouse: Warehouse, flights: Table, backup: Table) -> None:
    """Restore partitions that lost rows in an interrupted overwrite, unless reloaded since."""
    if not (partitions := backup.partitions()):
        return
    partition_col = flights.partition_value().alias("partition")
    loads_df = audited_months(stage_runs(warehouse.table(INGESTION_RUNS).read()))
    incomplete_df = (
        backup.read()
        .groupBy(partition_col, "last_run_id")
        .agg(F.count("*").alias("copied"))
        .join(
            flights.read(partitions).groupBy(partition_col).count(), "partition", "left"
        )
        .join(
            loads_df.groupBy(partition_col).agg(F.max("run_id").alias("run_id")),
            "partition",
            "left",
        )
        .filter("nvl(count, 0) < copied AND (run_id > last_run_id) IS NOT TRUE")
    )
    if to_restore := [row.partition for row in incomplete_df.collect()]:
        log.warning(
            "an earlier compaction stopped; the partitions %s are restored", to_restore
        )
        flights.replace_partitions(backup.read(to_restore))
    backup.drop_partitions(partitions)


def _with_file_positions(table: Table) -> DataFrame:
    """Read the table, adding `period`, the `file` path and the in-file row index (`place`)."""
    return table.read().selectExpr(
        "*", _PERIOD_EXPR, "_metadata.file_path AS file", "_metadata.row_index AS place"
    )


def _day_ranges_by_file(table: Table) -> DataFrame:
    """Return the row count (`size`) and row index range for each file, period and date."""
    return (
        _with_file_positions(table)
        .groupBy("file", "period", "year", "month", "fl_date")
        .agg(
            F.expr("count(*) size"),
            F.expr("min(place) start"),
            F.expr("max(place) end"),
        )
    )


def _summarize_file_layout(flights: Table, rows_per_file: int) -> DataFrame:
    """Return the file count (`files`) and `is_compact` flag for each `period`."""
    file_window = Window.partitionBy("file")
    has_mixed_periods = F.min("period").over(file_window) != F.max("period").over(
        file_window
    )
    is_out_of_order = F.lag("end", 1, -1).over(file_window.orderBy("fl_date")) > F.col(
        "start"
    )
    period_window = Window.partitionBy("period").orderBy("first_date", "last_date")
    prev_max_date = F.max("last_date").over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_date_overlap = (prev_max_date > F.col("first_date")) & F.expr(
        "last_date > first_date"
    )
    is_valid_file = (
        f"NOT is_untidy AND size <= {rows_per_file} AND shares_days IS NOT TRUE"
    )
    within_file_limit = f"count(*) <= ceil(2 * sum(size) / {rows_per_file})"
    return (
        _day_ranges_by_file(flights)
        .withColumn("is_untidy", has_mixed_periods | is_out_of_order)
        .groupBy("file", "period", "year", "month")
        .agg(
            F.sum("size").alias("size"),
            F.bool_or("is_untidy").alias("is_untidy"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
        .withColumn("shares_days", has_date_overlap)
        .groupBy("period", "year", "month")
        .agg(
            F.count("*").alias("files"),
            F.expr(f"every({is_valid_file}) AND {within_file_limit} AS is_compact"),
        )
    )


def _repartition_into_files(backup: Table, rows_per_file: int) -> DataFrame:
    """Repartition to one task per output file, splitting each period evenly in date order.

    Each day's rows are contiguous within a backup file. A row's rank in its period can therefore be
    derived from its row index and the sizes of the preceding ranges, without sorting the period.
    """
    period_window = Window.partitionBy("period")
    row_offset = F.sum("size").over(period_window.orderBy("fl_date", "file")) - F.col(
        "size"
    )
    ranges_df = checkpoint(
        _day_ranges_by_file(backup)
        .withColumn("shift", row_offset - F.col("start"))
        .withColumn("period_rows", F.sum("size").over(period_window))
        .withColumn("parts", F.ceil(F.col("period_rows") / rows_per_file))
        .select("file", "period", "fl_date", "shift", "period_rows", "parts")
    )
    partition_offset = F.sum("parts").over(Window.orderBy("period")) - F.col("parts")
    periods_df = (
        ranges_df.select("period", "parts")
        .distinct()
        .withColumn("first_part", partition_offset)
    )
    plan_df, plan_count = checkpoint_counting(
        ranges_df.join(periods_df, ["period", "parts"])
    )
    df = broadcast_or_salted_join(
        _with_file_positions(backup),
        plan_df,
        plan_count,
        ["file", "period", "fl_date"],
        "place",
    )
    partition_id = F.expr("int(first_part + (place + shift) * parts div period_rows)")
    return df.repartitionById(
        periods_df.select(F.sum("parts")).first()[0], partition_id
    )
