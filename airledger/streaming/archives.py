"""Loading flight archives as they land, each exactly once.

Unlike in the yearly load, every file stands alone: it is appended or rejected by itself.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airledger import schemas
from airledger.sources import archives
from airledger.sources.landing import ARCHIVES, FILES_PER_BATCH, Landing
from airledger.streaming import sinks
from airledger.streaming.sinks import BATCH_ID, BY_BATCH
from airledger.warehouse import LIVE, TableSpec, Warehouse

LIVE_FLIGHTS = TableSpec(
    LIVE,
    "flights",
    StructType([*schemas.FLIGHTS, *schemas.text_fields("path"), BATCH_ID]),
    partitioning=BY_BATCH,
    sort_by=("fl_date",),
    rebalance=False,
)
ARCHIVE_OUTCOMES = TableSpec(
    LIVE,
    "archive_outcomes",
    StructType([*schemas.text_fields("path", "outcome", "fault", "detail"), BATCH_ID]),
    partitioning=BY_BATCH,
    rebalance=False,
)


def start_archive_ingest(
    warehouse: Warehouse,
    landing: Landing,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stream valid archives into `live.flights`, and log every file in `live.archive_outcomes`."""
    flights_table = warehouse.table(LIVE_FLIGHTS)
    outcomes_table = warehouse.table(ARCHIVE_OUTCOMES)
    stream_df = landing.as_archives(landing.stream_files(ARCHIVES, files_per_batch))
    record_empty_files = sinks.watch_for_empty_files(
        outcomes_table, landing, ARCHIVES, _empty_file_outcomes
    )

    def write_batch(files: DataFrame, batch_id: int) -> None:
        with archives.unpacked(files, datetime.now(UTC)) as batch:
            sinks.append_batch(flights_table, batch.flights, batch_id)
            sinks.append_batch(outcomes_table, _with_outcome(batch.verdicts), batch_id)
        record_empty_files()

    return sinks.start_stream(
        stream_df, warehouse, LIVE_FLIGHTS.name, write_batch, trigger_interval
    )


def ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return each file's `outcome` and its row count in `live.flights`."""
    row_counts_df = warehouse.table(LIVE_FLIGHTS).read().groupBy("path").count()
    outcomes_df = (
        warehouse.table(ARCHIVE_OUTCOMES).read().join(row_counts_df, "path", "left")
    )
    return outcomes_df.selectExpr("path", "outcome", "coalesce(count, 0) AS table_rows")


def _with_outcome(validation_df: DataFrame) -> DataFrame:
    return validation_df.withColumn(
        "outcome", F.expr("if(fault IS NULL, 'loaded', verdict)")
    )


def _empty_file_outcomes(files: DataFrame) -> DataFrame:
    return _with_outcome(archives.validate_files(files))
