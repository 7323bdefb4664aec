"""Weather impact on delays and cancellations.

Normalizing airport codes can produce multiple weather rows per airport-day. Where a flight must be
counted only once, these rows are deduplicated by taking the maximum severity.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import measures, moments
from airledger.operators.joins import left_join_lookup
from airledger.operators.nearest import find_nearest_site
from airledger.operators.ranking import consecutive_group_id
from airledger.plans.staging import (
    UNKNOWN,
    WEATHER_BUCKETS,
    clean_code,
    stg_weather_daily,
)
from airledger.plans.star import AIRPORT_DAY, ROUTE, aggregate_by_origin_day, read_legs
from airledger.sources.snapshot import read_table
from airledger.storage import checkpoint

_SEVERE = len(WEATHER_BUCKETS)


def severity() -> Column:
    """Map `weather_bucket` to a 1-based severity level, where higher is worse."""
    return F.array_position(F.lit(list(WEATHER_BUCKETS)), F.col("weather_bucket")).cast(
        "int"
    )


def severity_to_bucket(severity_column: str) -> Column:
    """Map a severity level back to its weather bucket, or to `unknown` if null."""
    cases = (
        F.when(F.col(severity_column) == level, bucket)
        for level, bucket in enumerate(WEATHER_BUCKETS, 1)
    )
    return F.coalesce(*cases, F.lit(UNKNOWN))


def max_daily_severity(
    staged_weather: DataFrame, airport_alias: str = "airport_iata"
) -> DataFrame:
    """Return the maximum `severity` per airport-day, with join keys renamed to match flights."""
    grouped = staged_weather.groupBy(
        F.col("airport_iata").alias(airport_alias),
        F.col("weather_date").alias("fl_date"),
    )
    return grouped.agg(F.max(severity()).alias("severity"))


def compute_delay_weather_moments(
    legs: DataFrame, staged_weather: DataFrame, *group_keys: str
) -> DataFrame:
    """Compute arrival delay and weather moments per origin and `group_keys` on all joined rows."""
    weather = staged_weather.select(
        "airport_iata",
        F.col("weather_date").alias("fl_date"),
        *moments.weather_summary(),
    )
    daily_delays = (
        legs.filter(measures.has_arrived())
        .groupBy(*group_keys, F.col("origin_airport").alias("airport_iata"), "fl_date")
        .agg(*moments.delay_summary())
    )
    return moments.pool_summaries(
        daily_delays.join(weather, AIRPORT_DAY), *group_keys, "airport_iata"
    )


def correlate_with_delay(legs: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Compute each origin's Pearson correlation of arrival delay with precipitation and with wind.

    Observations are weighted by flight, not by day. The result is null if a variable is constant.
    """

    def compute_correlation(variable: str) -> Column:
        coefficient = F.expr(
            f"try_divide({variable}_delay, sqrt({variable}_{variable} * delay_delay))"
        )
        clamped = coefficient / F.greatest(F.abs(coefficient), F.lit(1.0))
        return F.when(
            moments.has_variance("delay") & moments.has_variance(variable), clamped
        )

    return compute_delay_weather_moments(legs, staged_weather).select(
        "airport_iata",
        "observations",
        compute_correlation("rain").alias("precip_correlation"),
        compute_correlation("wind").alias("wind_correlation"),
    )


def reliability_by_weather_pair(
    legs: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Compute reliability by origin and destination weather bucket on the flight date.

    Flights are pre-aggregated by destination and day after the first join to keep the second small.
    """
    daily_severity = checkpoint(max_daily_severity(staged_weather))
    origin_weather, dest_weather = (
        daily_severity.withColumnRenamed("airport_iata", key) for key in ROUTE
    )
    return (
        left_join_lookup(
            legs,
            origin_weather,
            ["origin_airport", "fl_date"],
            ["dest_airport", "arr_delay"],
        )
        .groupBy(F.col("severity").alias("origin_severity"), "dest_airport", "fl_date")
        .agg(
            measures.flight_count(),
            measures.cancelled_flights(),
            F.count_if(F.col("diverted") == 1).alias("diverted_flights"),
            *measures.partial_average_aggs("arr_delay"),
            *measures.partial_average_aggs("is_on_time"),
        )
        .join(dest_weather, ["dest_airport", "fl_date"], "left")
        .groupBy(
            severity_to_bucket("origin_severity").alias("origin_bucket"),
            severity_to_bucket("severity").alias("dest_bucket"),
        )
        .agg(
            measures.total("flight_count"),
            (F.sum("cancelled_flights") / F.sum("flight_count")).alias("cancel_rate"),
            (F.sum("diverted_flights") / F.sum("flight_count")).alias("divert_rate"),
            measures.merge_partial_averages("arr_delay").alias("avg_arr_delay_min"),
            measures.merge_partial_averages("is_on_time").alias("on_time_rate"),
        )
    )


def find_severe_weather_streaks(
    legs: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Find severe-weather streaks per airport, with departure metrics during and the day after."""
    streaks = (
        max_daily_severity(staged_weather.filter(severity() == _SEVERE))
        .withColumn(
            "run", consecutive_group_id(["airport_iata"], F.unix_date("fl_date"))
        )
        .groupBy("airport_iata", "run")
        .agg(
            F.min("fl_date").alias("spell_start"),
            F.max("fl_date").alias("spell_end"),
            F.count("*").cast("int").alias("spell_days"),
        )
    )
    daily = aggregate_by_origin_day(
        legs,
        measures.flight_count(),
        measures.cancelled_flights(),
        *measures.partial_average_aggs("dep_delay"),
    )
    in_streak = F.col("fl_date") <= F.col("spell_end")

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    def avg_dep_delay_if(condition: Column) -> Column:
        return F.try_divide(
            sum_if("dep_delay_sum", condition), sum_if("dep_delay_count", condition)
        )

    return (
        streaks.withColumn(
            "fl_date", F.explode(F.sequence("spell_start", F.col("spell_end") + 1))
        )
        .join(daily, AIRPORT_DAY, "left")
        .groupBy("airport_iata", "spell_start", "spell_end", "spell_days")
        .agg(
            sum_if("flight_count", in_streak).alias("flight_count"),
            sum_if("cancelled_flights", in_streak).alias("cancelled_flights"),
            avg_dep_delay_if(in_streak).alias("avg_dep_delay_min"),
            avg_dep_delay_if(~in_streak).alias("next_day_dep_delay_min"),
        )
    )


def nearest_hub_weather_coverage(
    legs: DataFrame,
    staged_weather: DataFrame,
    raw_airports: DataFrame,
    radius_km: float = 500,
) -> DataFrame:
    """Find each non-hub airport's nearest hub and count departures covered by its weather data.

    Airports are deduplicated by normalized code, keeping the row with the smallest raw code.
    """
    airports = (
        raw_airports.groupBy(F.expr(clean_code("iata_code")).alias("code"))
        .agg(
            F.min_by(F.struct("latitude", "longitude", "is_hub"), "iata_code").alias(
                "first"
            )
        )
        .select("code", "first.*")
    )
    non_hubs = airports.filter("NOT is_hub").selectExpr(
        "code AS point", "latitude", "longitude"
    )
    hubs = airports.filter("is_hub").selectExpr("code AS site", "latitude", "longitude")

    def count_flights_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("flight_count")).otherwise(0))

    return (
        non_hubs.join(find_nearest_site(non_hubs, hubs, radius_km), "point", "left")
        .selectExpr("point AS airport_iata", "site AS hub_iata", "distance_km")
        .join(
            aggregate_by_origin_day(legs, measures.flight_count()),
            "airport_iata",
            "left",
        )
        .join(
            max_daily_severity(staged_weather, "hub_iata"),
            ["hub_iata", "fl_date"],
            "left",
        )
        .groupBy("airport_iata", "hub_iata", "distance_km")
        .agg(
            measures.total("flight_count"),
            count_flights_if(F.col("severity").isNotNull()).alias("covered_flights"),
            count_flights_if(F.col("severity") == _SEVERE).alias("severe_flights"),
        )
    )


def weather_delay_correlation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the correlation of precipitation and wind with arrival delay at each origin."""
    return correlate_with_delay(
        read_legs(spark, snapshot), stg_weather_daily(spark, snapshot)
    )


def both_ends_weather_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return delays, cancellations and diversions by origin and destination weather."""
    return reliability_by_weather_pair(
        read_legs(spark, snapshot), stg_weather_daily(spark, snapshot)
    )


def severe_weather_spells(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return severe-weather streaks with their impact on departures and next-day delay."""
    return find_severe_weather_streaks(
        read_legs(spark, snapshot), stg_weather_daily(spark, snapshot)
    )


def nearest_hub_weather(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure how much imputing weather from the nearest hub would reduce the unknown bucket."""
    return nearest_hub_weather_coverage(
        read_legs(spark, snapshot),
        stg_weather_daily(spark, snapshot),
        read_table(spark, snapshot, "airports"),
    )
