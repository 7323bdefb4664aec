"""Inserts that enforce a table's not-null and unique key constraints, since Parquet does not.

Each batch is accepted or rejected in full, independently of the other batches.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import broadcast_if_small
from airledger.quality.checks import any_null
from airledger.schemas import required_columns
from airledger.sources.records import cast_records
from airledger.storage import checkpoint_counting
from airledger.warehouse import AIRPORTS, FLIGHTS, Table, Warehouse


def validate_batches(table: Table, df: DataFrame) -> DataFrame:
    """Return the record count, constraint violation counts and `accepted` flag for each `batch`.

    `null_records` counts rows with a null in a required column. `repeated_keys` counts keys that
    are duplicated within the batch or already exist in the table.
    """
    required_cols = [
        name for name in required_columns(table.spec.schema) if name in df.columns
    ]
    validation_df = df.groupBy("batch").agg(
        F.count("*").alias("records"),
        F.count_if(any_null(required_cols)).alias("null_records"),
    )
    if key_cols := list(table.spec.key):
        existing_keys = table.read().select(*key_cols, F.lit(True).alias("is_stored"))
        duplicate_counts = (
            df.filter(~any_null(key_cols))
            .groupBy("batch", *key_cols)
            .count()
            .join(existing_keys, key_cols, "left")
            .filter("count > 1 OR is_stored")
            .groupBy("batch")
            .agg(F.count("*").alias("repeated_keys"))
        )
        validation_df = validation_df.join(duplicate_counts, "batch", "left").fillna(
            0, ["repeated_keys"]
        )
    else:
        validation_df = validation_df.withColumn("repeated_keys", F.lit(0).cast("long"))
    return validation_df.withColumn(
        "accepted", F.expr("null_records = 0 AND repeated_keys = 0")
    )


def insert_extracts(
    warehouse: Warehouse, records: DataFrame, now: datetime
) -> DataFrame:
    """Insert raw `records` into the flights table, with one batch per `source_file`.

    Returns the validation results, with `written_rows` counting this run's rows in the table.
    """
    table = warehouse.table(FLIGHTS)
    validation_df = _insert(
        table, cast_records(records, now).withColumn("batch", F.col("source_file"))
    )
    written_df = (
        table.read()
        .filter(F.col("loaded_at") == now)
        .selectExpr("source_file AS batch")
    )
    return _with_written_rows(table, validation_df, written_df)


def insert_hubs(
    warehouse: Warehouse, hub_list: DataFrame, batch: str = "hub_list"
) -> DataFrame:
    """Insert `hub_list` into the airports table as one batch.

    Unlike an upsert, this rejects duplicate keys. Returns the validation result in the same format
    as `insert_extracts`, or no rows if the list is empty.
    """
    table = warehouse.table(AIRPORTS)
    hubs = hub_list.withColumn("batch", F.lit(batch))
    validation_df = _insert(table, hubs)
    accepted_df = hubs.join(validation_df.filter("accepted"), "batch", "left_semi")
    written_df = accepted_df.join(table.read(), "iata_code", "left_semi")
    return _with_written_rows(table, validation_df, written_df)


def _insert(table: Table, df: DataFrame) -> DataFrame:
    validation_df, accepted_count = checkpoint_counting(
        validate_batches(table, df), "accepted"
    )
    if accepted_count:
        accepted_batches = broadcast_if_small(
            validation_df.filter("accepted").select("batch"), accepted_count
        )
        table.append(df.join(accepted_batches, "batch", "left_semi"))
    return validation_df


def _with_written_rows(
    table: Table, validation_df: DataFrame, written_df: DataFrame
) -> DataFrame:
    written_counts = written_df.groupBy("batch").agg(F.count("*").alias("written_rows"))
    return (
        validation_df.join(written_counts, "batch", "left")
        .fillna(0, ["written_rows"])
        .select(F.lit(table.spec.name).alias("target"), "*")
    )
