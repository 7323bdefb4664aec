"""Dry-run previews of the changes that a reload would make."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics.weather import severity_to_bucket, max_daily_severity
from airledger.functions import measures
from airledger.operators.merging import upsert_rows
from airledger.plans.staging import clean_flights, stage_weather
from airledger.plans.star import (
    AIRPORT_DAY,
    FLIGHT_KEY,
    to_legs,
    aggregate_by_origin_day,
    read_legs,
    with_flight_key,
)
from airledger.quality.profiles import find_cast_failures
from airledger.schemas import WEATHER_KEY
from airledger.sources import archives, weather
from airledger.sources.landing import Landing
from airledger.sources.records import build_month_batch
from airledger.sources.snapshot import (
    REPORT_TIME,
    REPORT_YEAR,
    RESTATED_MONTH,
    read_table,
)
from airledger.warehouse import FLIGHTS, WEATHER_DAILY, Warehouse, period

# A change in any of these columns affects the marts.
COMPARED_COLUMNS = ("dep_delay", "arr_delay", "cancelled", "diverted", "distance")


def compare_flights(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the flights `added`, `removed` or `changed` between two raw flight DataFrames.

    A flight's rows are compared as multisets, so a different duplicate count is a change. Both
    sides are counted in one aggregation, because a join would fan out on duplicate keys.
    """

    def tag_version(flights: DataFrame, is_new: bool) -> DataFrame:
        keyed = with_flight_key(flights).fillna("", ["flight_number"])
        return keyed.select(
            *FLIGHT_KEY, *COMPARED_COLUMNS, F.lit(is_new).alias("is_new")
        )

    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return (
        tag_version(old_df, False)
        .union(tag_version(new_df, True))
        .groupBy(*FLIGHT_KEY, *COMPARED_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.bool_or(F.col("old_rows") != F.col("new_rows")).alias("differs"),
            measures.total("old_rows"),
            measures.total("new_rows"),
        )
        .filter("differs")
        .select(*FLIGHT_KEY, "old_rows", "new_rows", change_type.alias("change"))
    )


def compare_weather(old_df: DataFrame, new_df: DataFrame, legs: DataFrame) -> DataFrame:
    """Summarise, per airport, the days whose bucket differs between two raw weather DataFrames.

    Each day uses the most severe bucket of its rows, or `unknown` if it has none. `flight_count`
    is the number of departures on the affected days.
    """
    before, after = (
        max_daily_severity(stage_weather(df)).withColumnRenamed("severity", name)
        for name, df in (("before", old_df), ("after", new_df))
    )
    buckets = severity_to_bucket("before").alias("old_bucket"), severity_to_bucket(
        "after"
    ).alias("new_bucket")
    return (
        before.join(after, AIRPORT_DAY, "full")
        .filter("before IS DISTINCT FROM after")
        .join(
            aggregate_by_origin_day(legs, measures.flight_count()), AIRPORT_DAY, "left"
        )
        .groupBy("airport_iata", *buckets)
        .agg(
            F.count("*").alias("day_count"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
            measures.total("flight_count"),
        )
    )


def weather_after_reload(stored: DataFrame, files: DataFrame, year: int) -> DataFrame:
    """Simulate reloading raw weather for `year`. Return `stored` if `files` fail validation."""
    if not weather.validate_year(files).is_accepted:
        return stored
    other_years = stored.filter(F.year("weather_date") != year).drop("loaded_at")
    return upsert_rows(other_years, weather.get_latest_revisions(files), WEATHER_KEY)


def preview_flight_load(landing: Landing, year: int) -> dict[str, DataFrame]:
    """Return preview reports, keyed by title, for loading a year's landed flight archives."""
    files = landing.archives(year)
    header_counts = (
        archives.resolve_headers(files)
        .groupBy("target_column", "source_header")
        .count()
    )
    return {
        "Archives": archives.validate_files(files).orderBy(F.desc("verdict"), "path"),
        "Headers in use": header_counts.orderBy("count", "target_column"),
    }


def preview_weather_load(
    warehouse: Warehouse, landing: Landing, year: int
) -> dict[str, DataFrame]:
    """Return preview reports, keyed by title, for loading a year's landed weather files."""
    files = landing.weather_files(year)
    stored = warehouse.table(WEATHER_DAILY).read()
    legs = to_legs(clean_flights(warehouse.table(FLIGHTS).read()))
    changes = compare_weather(stored, weather_after_reload(stored, files, year), legs)
    return {
        "Files": weather.assess(files).orderBy(F.desc("fault"), "path"),
        "Days that would change bucket": changes.orderBy(
            F.desc("flight_count"), "airport_iata"
        ),
    }


def of_restatement(
    warehouse: Warehouse, landing: Landing, year: int, month: int
) -> dict[str, DataFrame]:
    """Return preview reports, keyed by title, for restating a month from the landed extracts."""
    records = landing.extracts()
    stored = warehouse.table(FLIGHTS).read([period(year, month)])
    changes = compare_flights(
        stored, build_month_batch(records, year, month, REPORT_TIME)
    )
    return {
        "Values that would be lost": find_cast_failures(records).orderBy(
            F.desc("lost_count")
        ),
        "Flights that would change": changes.groupBy("change")
        .count()
        .orderBy("change"),
    }


def restatement_diff(
    spark: SparkSession,
    snapshot: str,
    year: int = REPORT_YEAR,
    month: int = RESTATED_MONTH,
) -> DataFrame:
    """Return the flights that reloading a month would add, remove or change."""
    stored = read_table(spark, snapshot, "flights")
    batch = build_month_batch(
        read_table(spark, snapshot, "flight_records"), year, month, REPORT_TIME
    )
    return compare_flights(
        stored.filter((F.col("year") == year) & (F.col("month") == month)), batch
    )


def weather_reload_diff(
    spark: SparkSession, snapshot: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the days and departures that would change bucket if a year's weather were reloaded.

    This mainly identifies hubs missing from the new files, which would lose the whole year's data.
    """
    stored = read_table(spark, snapshot, "weather_daily")
    files = weather.filter_by_year(read_table(spark, snapshot, "weather_files"), year)
    reloaded = weather_after_reload(stored, files, year)
    return compare_weather(stored, reloaded, read_legs(spark, snapshot))
