"""The star schema: the flight fact table and its carrier, airport and date dimensions.

Dimensions use natural keys and contain exactly the values that flights reference. They can be
derived from staged flights, the fact table or any mart that has the dimension's key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.calendar import day_of_week, month_label
from airledger.plans.staging import (
    UNKNOWN,
    attach_origin_weather,
    clean_code,
    clean_flights,
    get_extra_columns,
    stg_airports,
    stg_flights,
    stg_weather_daily,
)
from airledger.schemas import CARRIER_NAMES, CODE_COLUMNS, DELAY_CAUSES
from airledger.sources.csv_files import read_lookup
from airledger.sources.snapshot import read_table
from airledger.warehouse import Warehouse

ROUTE = ("origin_airport", "dest_airport")
SERVICE = ("carrier_code", "flight_number", *ROUTE)
FLIGHT_KEY = ("fl_date", *SERVICE)
AIRPORT_DAY = ["airport_iata", "fl_date"]

_KEY_RENAMES = dict(
    zip(("op_unique_carrier", "op_carrier_fl_num", "origin", "dest"), SERVICE)
)

FACT_COLUMNS = (
    "fl_date",
    "year",
    "month",
    *SERVICE,
    "dep_delay",
    "arr_delay",
    "cancelled",
    "diverted",
    "distance",
    "is_on_time",
    *(f"{cause}_delay" for cause in DELAY_CAUSES),
    "origin_temp_max_c",
    "origin_precip_mm",
    "origin_wind_max_kmh",
    "origin_weather_bucket",
)


def to_legs(staged_flights: DataFrame) -> DataFrame:
    """Rename key columns to their star schema names, giving the legs used by marts and analyses."""
    return staged_flights.withColumnsRenamed(_KEY_RENAMES)


def with_flight_key(raw_flights: DataFrame) -> DataFrame:
    """Normalize and rename raw key columns to `FLIGHT_KEY`, leaving other columns unchanged."""
    normalized_codes = {name: F.expr(clean_code(name)) for name in CODE_COLUMNS}
    return to_legs(raw_flights.withColumns(normalized_codes))


def aggregate_by_origin_day(legs: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate departures by origin (`airport_iata`) and `fl_date`."""
    return legs.groupBy(F.col("origin_airport").alias("airport_iata"), "fl_date").agg(
        *aggregates
    )


def join_origin_weather(
    daily_totals: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Left join `aggregate_by_origin_day` totals to weather, defaulting the bucket to `unknown`.

    All departures on an airport-day share its weather, so reports with additive measures can
    aggregate before the join. This avoids shuffling flights, however large the weather table is.
    """
    weather = staged_weather.withColumnRenamed("weather_date", "fl_date")
    return daily_totals.join(weather, AIRPORT_DAY, "left").fillna(
        UNKNOWN, ["weather_bucket"]
    )


def flight_fact(staged_flights: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Return one row per enriched flight with its keys, delays and origin weather."""
    enriched = to_legs(attach_origin_weather(staged_flights, staged_weather))
    return enriched.selectExpr(*FACT_COLUMNS, *get_extra_columns(staged_flights))


def carrier_dimension(flights: DataFrame, carrier_names: DataFrame) -> DataFrame:
    """Return all carriers with flights. Names missing from the lookup default to the code."""
    carriers = to_legs(flights).select("carrier_code").distinct()
    return carriers.join(carrier_names, "carrier_code", "left").withColumn(
        "carrier_name", F.coalesce("carrier_name", "carrier_code")
    )


def airport_dimension(flights: DataFrame, staged_airports: DataFrame) -> DataFrame:
    """Return all origins and destinations. The name defaults to the code and `is_hub` to false."""
    airport_codes = (
        to_legs(flights)
        .select(F.explode(F.array(*ROUTE)).alias("iata_code"))
        .distinct()
    )
    return airport_codes.join(staged_airports, "iata_code", "left").withColumns(
        {
            "airport_name": F.coalesce("airport_name", "iata_code"),
            "is_hub": F.coalesce("is_hub", F.lit(False)),
        }
    )


def date_dimension(flights: DataFrame) -> DataFrame:
    """Return every day from the first flight date to the last, including days without flights."""
    date_range = flights.agg(
        F.sequence(F.min("fl_date"), F.max("fl_date")).alias("days")
    )
    return date_range.select(F.explode("days").alias("date_day")).select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        day_of_week("date_day"),
        month_label("date_day").alias("year_month"),
    )


def read_legs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the flight legs from a snapshot.

    The raw table already guarantees non-null dates and codes. Skipping the null checks lets reports
    prune those columns from the scan.
    """
    return to_legs(clean_flights(read_table(spark, snapshot, "flights")))


def fct_flights(
    spark: SparkSession, snapshot: str, target: Warehouse | None = None
) -> DataFrame:
    """Build the flight fact table, overwrite the published version and read it back."""
    fact = flight_fact(stg_flights(spark, snapshot), stg_weather_daily(spark, snapshot))
    return (target or Warehouse.scratch(spark)).publish_table("fct_flights", fact)


def dim_carrier(
    spark: SparkSession, snapshot: str, names_csv: str | None = None
) -> DataFrame:
    """Build the carrier dimension, taking names from `names_csv` if given, else the snapshot."""
    if names_csv:
        carrier_names = read_lookup(spark, names_csv, CARRIER_NAMES)
    else:
        carrier_names = read_table(spark, snapshot, "carrier_names")
    return carrier_dimension(read_legs(spark, snapshot), carrier_names)


def dim_airport(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the airport dimension, with attributes for every origin and destination."""
    return airport_dimension(read_legs(spark, snapshot), stg_airports(spark, snapshot))


def dim_date(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a contiguous date dimension that spans all flight dates."""
    return date_dimension(read_legs(spark, snapshot))
