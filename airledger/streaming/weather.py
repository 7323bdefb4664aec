"""Streaming upsert of revised weather files, which may arrive out of order."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from airledger import schemas
from airledger.operators.merging import last_per_key
from airledger.sources import weather
from airledger.sources.landing import FILES_PER_BATCH, WEATHER, Landing
from airledger.streaming import sinks
from airledger.streaming.sinks import BATCH_ID, BY_BATCH
from airledger.warehouse import LIVE, WEATHER_DAILY, TableSpec, Warehouse

# Each row stores its revision so that a late-arriving older file cannot overwrite it. The initial
# rows have a null revision, so any file supersedes them.
LIVE_WEATHER = replace(
    WEATHER_DAILY,
    layer=LIVE,
    schema=StructType(
        [
            *(field for field in schemas.WEATHER_DAILY if field.name != "loaded_at"),
            StructField("landed_at", TimestampType()),
            StructField("path", StringType()),
            StructField("block_pos", IntegerType()),
            StructField("day_pos", IntegerType()),
            BATCH_ID,
        ]
    ),
    defaults=dict.fromkeys([*weather.REVISION_ORDER, "batch_id"], "NULL"),
    rebalance=True,
)
UNREADABLE_FILES = TableSpec(
    LIVE,
    "unreadable_weather_files",
    StructType([*schemas.text_fields("path", "fault"), BATCH_ID]),
    partitioning=BY_BATCH,
    rebalance=False,
)


def start_weather_upsert(
    warehouse: Warehouse,
    landing: Landing,
    initial_df: DataFrame | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Upsert readable files into the live weather table and record unreadable files separately.

    If the table is empty, it is first seeded with `initial_df`. Read it with `current_weather`.
    """
    weather_table = _weather_table(warehouse)
    unreadable_table = warehouse.table(UNREADABLE_FILES)
    if initial_df is not None and weather_table.settled.read().isEmpty():
        weather_table.settled.replace(initial_df)

    def get_unreadable_files(files_df: DataFrame) -> DataFrame:
        return weather.assess(files_df).filter("fault IS NOT NULL")

    stream_df = landing.stream_files(WEATHER, files_per_batch)
    scan_empty_files = sinks.watch_for_empty_files(
        unreadable_table,
        landing,
        WEATHER,
        lambda df: get_unreadable_files(landing.as_weather_files(df)),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with sinks.cached(
            weather.parse(landing.as_weather_files(batch_df))
        ) as parsed_df:
            sinks.append_batch(
                unreadable_table, get_unreadable_files(parsed_df), batch_id
            )
            weather_table.add(weather.flatten(parsed_df), batch_id)
        scan_empty_files()

    return sinks.start_stream(
        stream_df, warehouse, LIVE_WEATHER.name, write_batch, every
    )


def current_weather(warehouse: Warehouse) -> DataFrame:
    """Return the latest row per airport and day, with its `source_path` (null for seeded rows)."""
    df = _weather_table(warehouse).read()
    return df.selectExpr(
        *schemas.WEATHER_KEY, *schemas.WEATHER_MEASURES, "path AS source_path"
    )


def _weather_table(warehouse: Warehouse) -> sinks.FoldedTable:
    keep_latest = partial(
        last_per_key, keys=schemas.WEATHER_KEY, order=weather.REVISION_ORDER
    )
    return sinks.FoldedTable(warehouse, LIVE_WEATHER, keep_latest)
