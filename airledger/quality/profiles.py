"""Data profiling reports for missing values, drift and cast failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions import measures, parsing
from airledger.functions.calendar import month_start
from airledger.plans.staging import stg_airports, stg_weather_daily
from airledger.plans.star import aggregate_by_origin_day, read_legs
from airledger.schemas import INTEGER_COLUMNS, MEASURE_COLUMNS
from airledger.sources.snapshot import read_table


def monthly_profile(
    raw_flights: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute row, null and exact distinct counts, min, max and mean per month and numeric column.

    Pre-aggregating by value gives the distinct count at no extra cost and keeps the shuffle small.
    """
    value, frequency = F.col("value"), F.col("count")
    non_null_count = F.sum(F.when(value.isNotNull(), frequency).otherwise(0))
    return (
        raw_flights.select(month_start(), *columns)
        .unpivot("month_start", list(columns), "column_name", "value")
        .groupBy("month_start", "column_name", value)
        .count()
        .groupBy("month_start", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            (F.sum(frequency) - non_null_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(F.sum(value * frequency), non_null_count).alias("mean_value"),
        )
    )


def find_cast_failures(records: DataFrame) -> DataFrame:
    """Count non-empty values that cast to null per source file and column, with an example.

    Strings of only spaces count as non-empty. Columns without cast failures are omitted.
    """
    column_name = F.col("column_name")
    text = F.col("text")
    cast_failed = (
        F.when(column_name == "fl_date", parsing.parse_date(text).isNull())
        .when(column_name.isin(*INTEGER_COLUMNS), parsing.parse_integer(text).isNull())
        .otherwise(parsing.parse_double(text).isNull())
    )
    cast_columns = ["fl_date", *INTEGER_COLUMNS, *MEASURE_COLUMNS]
    return (
        records.unpivot("source_file", cast_columns, "column_name", "text")
        .filter(text != "")
        # min() on strings requires a sort, so pre-aggregate all valid values into one row first.
        .groupBy(
            "source_file", column_name, F.when(cast_failed, text).alias("lost_text")
        )
        .count()
        .groupBy("source_file", column_name)
        .agg(
            F.sum("count").alias("given_count"),
            F.sum(F.when(F.isnotnull("lost_text"), F.col("count"))).alias("lost_count"),
            F.min("lost_text").alias("example"),
        )
        .filter("lost_count > 0")
    )


def find_weather_gaps(
    legs: DataFrame, staged_weather: DataFrame, staged_airports: DataFrame
) -> DataFrame:
    """Return each hub's date ranges with no weather data between the first and last flight date.

    A gap is keyed by the preceding date with weather data and ends the day before data resumes.
    A sentinel weather row on the day after the period closes any trailing gap.
    """
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in legs.agg(F.min("fl_date"), F.max("fl_date")).first()
    )
    hubs = staged_airports.filter("is_hub").select(
        F.col("iata_code").alias("airport_iata")
    )
    weather_days = (
        staged_weather.select("airport_iata", F.col("weather_date").alias("fl_date"))
        .filter(F.col("fl_date").between(first_day, last_day))
        .unionByName(hubs.withColumn("fl_date", last_day + 1))
        .distinct()
        .withColumn("weather_day", F.col("fl_date"))
    )
    window = Window.partitionBy("airport_iata").orderBy("fl_date")
    gap_start = (
        F.max("weather_day").over(window.rowsBetween(Window.unboundedPreceding, -1)) + 1
    )
    unclassified_flights = F.when(
        F.isnull("weather_day"), F.col("flight_count")
    ).otherwise(0)
    return (
        aggregate_by_origin_day(legs, measures.flight_count())
        .join(weather_days, ["airport_iata", "fl_date"], "full")
        .join(hubs, "airport_iata", "left_semi")
        .withColumn("gap_start", F.coalesce(gap_start, first_day))
        .groupBy("airport_iata", "gap_start")
        .agg(
            (F.max("fl_date") - 1).alias("gap_end"),
            F.datediff(F.max("fl_date"), "gap_start").alias("gap_days"),
            F.sum(unclassified_flights).alias("flight_count"),
        )
        .filter("gap_days > 0")
    )


def profile_flight_measures(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile every numeric flight measure by month to detect gaps and drift between loads."""
    return monthly_profile(read_table(spark, snapshot, "flights"))


def coercion_loss_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the values that lenient casting silently sets to null, per source file and column."""
    return find_cast_failures(read_table(spark, snapshot, "flight_records"))


def weather_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report gaps in each hub's weather data and the number of flights left unclassified."""
    weather = stg_weather_daily(spark, snapshot)
    airports = stg_airports(spark, snapshot)
    return find_weather_gaps(read_legs(spark, snapshot), weather, airports)
