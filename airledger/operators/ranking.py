"""Ranking and window operations that avoid shuffling the whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.storage import checkpoint


def top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `position`. Each task keeps only `limit` rows."""
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return df.orderBy(*order).limit(limit).select(position, "*")


def add_row_numbers(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Prepend a consecutive, 1-based row number as `position`.

    Rows are range-partitioned, numbered within each partition and offset by the row count of the
    preceding partitions. End `order` with a unique column so ties can be split across partitions.
    """
    # Range boundaries are sampled, so checkpoint the sort to give both uses the same partitioning.
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("_serial").alias("end")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", (cumulative_count - F.col("end")).alias("_shift")
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    # Safe to broadcast: `offsets` has one row per shuffle partition, regardless of table size.
    return sorted_df.join(F.broadcast(offsets), "_slice").select(position, *df.columns)


def consecutive_group_id(keys: Sequence[str], sequence_number: Column) -> Column:
    """Return an ID for each run of consecutive sequence numbers within a key (gaps and islands).

    Sequence numbers must be unique per key. If they are days or months, the date range bounds the
    size of each window partition.
    """
    return sequence_number - F.row_number().over(
        Window.partitionBy(*keys).orderBy(sequence_number)
    )


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous`, the lag of `value_cols` within `keys`, sorted by `bucket_col` then `order`.

    To handle skewed keys, each bucket is sorted separately, and only the first and last rows of a
    key's buckets are shuffled to a single task. `bucket_col` must not contain nulls.
    """
    current = F.struct(*value_cols)
    bucket_window = Window.partitionBy(*keys, bucket_col).orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy(bucket_col, *order)
    previous = F.lag(current).over(bucket_window)
    next_row_bucket = F.lead(bucket_col).over(bucket_window)
    return (
        df.withColumns(
            {
                "previous": previous,
                "_inside": F.when(previous.isNotNull(), next_row_bucket),
            }
        )
        .withColumn(
            "previous", F.coalesce("previous", F.lag(current).over(boundary_window))
        )
        .drop("_inside")
    )
