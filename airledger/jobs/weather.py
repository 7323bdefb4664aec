"""Ingestion of hub airports and their daily weather."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.jobs.audit import record_loads, reject_files, weather_load
from airledger.operators.merging import last_per_key
from airledger.schemas import WEATHER_KEY, WEATHER_SOURCE
from airledger.sources import weather
from airledger.sources.landing import Landing
from airledger.storage import checkpoint
from airledger.warehouse import AIRPORTS, WEATHER_DAILY, Warehouse

log = logging.getLogger(__name__)


def upsert_hubs(warehouse: Warehouse, hub_list: DataFrame) -> None:
    """Upsert the listed airports as hubs, leaving unlisted airports unchanged.

    For duplicate codes, the last entry in the list sets all attributes, including nulls.
    """
    hubs = last_per_key(hub_list, AIRPORTS.key, ["list_pos"]).withColumn(
        "is_hub", F.lit(True)
    )
    warehouse.table(AIRPORTS).upsert(hubs)


def reload_weather_year(
    warehouse: Warehouse, landing: Landing, year: int, now: datetime
) -> weather.DeliveryResult:
    """Upsert the hubs, overwrite a year of weather from its files, and record it in the audit log.

    The year is dropped for all airports, even those absent from the new files. Incoming rows
    outside the year are upserted. If there are no files, or any is unreadable, the weather table
    and audit log are left unchanged.
    """
    upsert_hubs(warehouse, landing.hub_list())

    files = landing.weather_files(year)
    result = weather.validate_year(files)
    if result.is_accepted:
        warehouse.table(WEATHER_DAILY).upsert(
            checkpoint(_timestamped_weather_rows(files, now)), discard=[year]
        )
        record_loads(warehouse, [weather_load(year, result.row_count)], now)
    else:
        log.warning("the weather of %d is %s", year, result.outcome)
        reject_files(warehouse, WEATHER_SOURCE, weather.assess(files), now)
    return result


def merge_weather(warehouse: Warehouse, files: DataFrame, now: datetime) -> DataFrame:
    """Upsert the daily rows of all readable `files` into the weather table, without deletes.

    Unreadable files are logged in `rejected_files`. Returns the merged table, with an `action`
    of `inserted`, `updated` or `kept` for each row.
    """
    reject_files(warehouse, WEATHER_SOURCE, weather.assess(files), now)
    table = warehouse.table(WEATHER_DAILY)
    key_cols = list(WEATHER_KEY)
    existing_keys = table.read().select(*key_cols, F.lit("updated").alias("action"))
    changes = checkpoint(
        _timestamped_weather_rows(files, now)
        .join(existing_keys, key_cols, "left")
        .fillna("inserted", ["action"])
    )
    table.upsert(changes)
    return (
        table.read()
        .join(changes.select(*key_cols, "action"), key_cols, "left")
        .fillna("kept", ["action"])
    )


def _timestamped_weather_rows(files: DataFrame, now: datetime) -> DataFrame:
    daily_weather = weather.get_latest_revisions(files).withColumn(
        "loaded_at", F.lit(now)
    )
    return daily_weather.select(*WEATHER_DAILY.schema.names)
