"""Sessionize each airport's delayed departures into delay episodes.

Spark's session windows require a watermark to emit incremental results, which would drop
late-arriving flights. Here, late data can extend an episode or merge two, regardless of their age.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from airledger.functions import measures
from airledger.functions.calendar import (
    MINUTES_PER_DAY,
    minute_to_day,
    departure_minute,
    to_local_timestamp,
)
from airledger.plans.staging import stage_flights
from airledger.streaming.sinks import BATCH_ID, FoldedTable, start_stream
from airledger.warehouse import LIVE, Partitioning, TableSpec, Warehouse

GAP_MINUTES = 60

# Episodes are stored as segments split at month boundaries, and merged across months on read.
DELAY_EPISODES = TableSpec(
    LIVE,
    "delay_episodes",
    StructType(
        [
            StructField("airport_iata", StringType()),
            StructField("episode_start", TimestampNTZType()),
            StructField("episode_end", TimestampNTZType()),
            StructField("delayed_flights", LongType()),
            StructField("total_delay_min", DoubleType()),
            BATCH_ID,
        ]
    ),
    key=("airport_iata", "episode_start"),
    partitioning=Partitioning(
        "month_start", "date", "trunc(date(episode_start), 'month')"
    ),
)


def start_delay_episodes(
    warehouse: Warehouse,
    flights_df: DataFrame,
    trigger_interval: str | None = None,
    min_delay_minutes: float = 15,
    gap_minutes: int = GAP_MINUTES,
) -> StreamingQuery:
    """Start a stream that incrementally updates `delay_episodes`.

    An event is a flown departure delayed by more than `min_delay_minutes`, with its scheduled local
    time as the event time. Consecutive events at most `gap_minutes` apart form one episode.
    """
    table = _episodes_table(warehouse, gap_minutes)
    events_df = (
        stage_flights(flights_df)
        .filter(measures.is_flown() & (F.col("dep_delay") > min_delay_minutes))
        .select("origin", departure_minute().alias("minute"), "dep_delay")
        .filter(F.isnotnull("minute"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(_preaggregate_episodes(batch_df, gap_minutes), batch_id)

    return start_stream(
        events_df, warehouse, DELAY_EPISODES.name, write_batch, trigger_interval
    )


def delay_episodes(warehouse: Warehouse, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Read all delay episodes. `gap_minutes` must match the value used by the stream.

    Only segments near a month boundary (at most two per airport and month) need to be sorted.
    """
    segments_df = _episodes_table(warehouse, gap_minutes).read()
    padded_start = F.timestamp_add("MINUTE", F.lit(-gap_minutes), "episode_start").cast(
        "date"
    )
    padded_end = F.timestamp_add("MINUTE", F.lit(gap_minutes), "episode_end").cast(
        "date"
    )
    is_within_month = F.trunc(padded_start, "month") == F.trunc(padded_end, "month")
    return segments_df.filter(is_within_month).unionByName(
        merge_episodes(segments_df.filter(~is_within_month), gap_minutes)
    )


def merge_episodes(
    episodes_df: DataFrame, gap_minutes: int, *partition_cols: str
) -> DataFrame:
    """Merge each airport's episodes that overlap or are at most `gap_minutes` apart."""
    window = Window.partitionBy("airport_iata", *partition_cols).orderBy(
        "episode_start", "episode_end"
    )
    previous_max_end = F.max("episode_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merge_cutoff = F.timestamp_add("MINUTE", F.lit(gap_minutes), previous_max_end)
    return (
        episodes_df.withColumn("is_new", F.col("episode_start") > merge_cutoff)
        .withColumn("episode", F.count_if("is_new").over(window))
        .groupBy("airport_iata", *partition_cols, "episode")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            measures.total("delayed_flights"),
            measures.total("total_delay_min"),
        )
        .drop("episode", *partition_cols)
    )


def _episodes_table(warehouse: Warehouse, gap_minutes: int) -> FoldedTable:
    def merge_within_months(segments_df: DataFrame) -> DataFrame:
        with_month_df = segments_df.withColumn(
            "month", F.expr(DELAY_EPISODES.partitioning.value)
        )
        return merge_episodes(with_month_df, gap_minutes, "month")

    return FoldedTable(warehouse, DELAY_EPISODES, merge_within_months)


def _preaggregate_episodes(events_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Split each day into buckets too short to contain a session gap, and aggregate per bucket.

    This limits each airport to roughly one row per hour in the merge, regardless of its traffic.
    """
    minute = F.col("minute")
    bucket_start = F.greatest(
        F.floor(minute / (gap_minutes + 1)) * (gap_minutes + 1),
        minute_to_day(minute) * MINUTES_PER_DAY,
    ).alias("slot")
    return (
        events_df.groupBy(F.col("origin").alias("airport_iata"), bucket_start)
        .agg(
            F.min(to_local_timestamp("minute")).alias("episode_start"),
            F.max(to_local_timestamp("minute")).alias("episode_end"),
            F.count("*").alias("delayed_flights"),
            F.sum("dep_delay").alias("total_delay_min"),
        )
        .drop("slot")
    )
