"""Timetable effects on punctuality: peak hours, congestion, turnarounds and connections.

Metrics over flight pairs are derived from per-minute counts, avoiding a self-join. Windows are
partitioned by airport-day with an overlap to limit skew: even the busiest hub is split into one
window partition per day, each with at most a few thousand rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.functions.calendar import (
    arrival_minute,
    minute_to_day,
    day_of_week,
    departure_minute,
    minute_of_day,
    month_start,
)
from airledger.operators.ranking import with_previous_values
from airledger.plans.star import FLIGHT_KEY, ROUTE, read_legs

UNKNOWN_HOUR = -1


def hourly_profile(legs: DataFrame) -> DataFrame:
    """Aggregate departures by origin, weekday and scheduled hour, mapping 2400 to hour 23."""
    minute = minute_of_day("crs_dep_time")
    hour = F.when(minute.isNull(), UNKNOWN_HOUR).otherwise(
        F.least(F.floor(minute / 60), F.lit(23))
    )
    return legs.groupBy(
        F.col("origin_airport").alias("airport_iata"),
        day_of_week("fl_date"),
        hour.cast("int").alias("dep_hour"),
    ).agg(
        measures.flight_count(),
        measures.cancel_rate(),
        measures.average_minutes("dep_delay"),
        measures.average_minutes("taxi_out"),
    )


def congestion(legs: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Average taxi time and delay by count of other flown departures scheduled `within_minutes`."""
    minute = F.col("minute")
    sliding_window = (
        Window.partitionBy("airport_iata", "day")
        .orderBy(minute)
        .rangeBetween(-within_minutes, within_minutes)
    )
    return (
        legs.withColumn("minute", departure_minute())
        .filter(measures.is_flown() & minute.isNotNull())
        .groupBy(F.col("origin_airport").alias("airport_iata"), minute)
        .agg(
            measures.flight_count(),
            *measures.partial_average_aggs("taxi_out"),
            *measures.partial_average_aggs("dep_delay"),
        )
        # Replicate rows near midnight into the adjacent day, but report them only in their own day.
        .withColumn(
            "day", _explode_days(minute - within_minutes, minute + within_minutes)
        )
        .withColumn("nearby_departures", F.sum("flight_count").over(sliding_window) - 1)
        .filter(F.col("day") == minute_to_day(minute))
        .groupBy("airport_iata", "nearby_departures")
        .agg(
            measures.total("flight_count"),
            measures.merge_partial_averages("taxi_out").alias("avg_taxi_out_min"),
            measures.merge_partial_averages("dep_delay").alias("avg_dep_delay_min"),
        )
    )


def compute_delay_propagation(legs: DataFrame) -> DataFrame:
    """Aggregate departure delay by the arrival delay of the same flight number's previous leg.

    Legs are deduplicated first, keeping the maximum departure and arrival delays.
    """
    partition_keys = ("fl_date", "carrier_code", "flight_number")
    inbound_delay = F.col("previous.arr_delay")
    delay_band = (
        F.when(inbound_delay <= 0, "early")
        .when(inbound_delay <= 15, "on_time")
        .when(inbound_delay <= 60, "late")
        .otherwise("very_late")
    )
    flown = (
        legs.withColumn("minute", minute_of_day("crs_dep_time"))
        .filter(measures.is_flown())
        .filter("flight_number IS NOT NULL AND minute IS NOT NULL")
        .groupBy(*FLIGHT_KEY, "minute")
        .agg(
            F.max("dep_delay").alias("outbound"), F.max("arr_delay").alias("arr_delay")
        )
    )
    return (
        with_previous_values(
            flown, partition_keys, "minute", ROUTE, ["dest_airport", "arr_delay"]
        )
        .filter("previous.dest_airport = origin_airport AND outbound IS NOT NULL")
        .filter(inbound_delay.isNotNull())
        .groupBy("carrier_code", delay_band.alias("inbound_band"))
        .agg(
            F.count("*").alias("turn_count"),
            F.avg(inbound_delay).alias("avg_inbound_delay_min"),
            F.avg("outbound").alias("avg_outbound_delay_min"),
        )
    )


def count_connections(
    legs: DataFrame,
    min_layover: int = 45,
    max_layover: int = 180,
    transfer_minutes: int = 30,
) -> DataFrame:
    """Count scheduled and missed same-carrier connections per airport and month.

    A connection departs `min_layover` to `max_layover` minutes after the scheduled arrival. It is
    missed if the inbound flight is cancelled or its delay leaves less than `transfer_minutes`.

    Arrivals and departures are unioned into one timeline per airport, carrier and day. An arrival's
    connections are the departures in a sliding window. Missed connections are the running total of
    departures at the last missed minute, minus the running total just before the window starts.
    """
    arrival = F.col("arrives")
    lower_bound = arrival + min_layover - 1
    upper_bound = arrival + max_layover
    transfer_cutoff = (
        arrival + transfer_minutes - 1 + F.coalesce("arr_delay", F.lit(0.0))
    )
    last_missed = F.when(measures.is_cancelled(), upper_bound).otherwise(
        F.ceil(F.least(F.greatest(transfer_cutoff, lower_bound), upper_bound))
    )

    def build_event(minute: Column, arrivals: int, sign: int) -> Column:
        weights = F.lit(arrivals).alias("arrivals"), F.lit(sign).alias("sign")
        return F.struct(minute.alias("minute"), *weights)

    boundary_events = (
        legs.withColumn("arrives", arrival_minute())
        .filter(arrival.isNotNull())
        .select(
            F.col("dest_airport").alias("airport_iata"),
            "carrier_code",
            minute_to_day(arrival).alias("day"),
            month_start(),
            F.inline(
                F.array(build_event(lower_bound, 1, -1), build_event(last_missed, 0, 1))
            ),
        )
    )
    minute = F.col("minute")
    departures = (
        legs.withColumn("minute", departure_minute())
        .filter(minute.isNotNull())
        .select(
            F.col("origin_airport").alias("airport_iata"),
            "carrier_code",
            _explode_days(minute - max_layover, minute - min_layover).alias("day"),
            minute,
            F.lit(1).alias("departures"),
        )
    )
    partition_keys = ("day", "airport_iata", "carrier_code")
    running_window = Window.partitionBy(*partition_keys).orderBy(minute)
    layover_window = running_window.rangeBetween(1, max_layover - min_layover + 1)
    departure_count = F.sum("departures")
    return (
        boundary_events.unionByName(departures, allowMissingColumns=True)
        .groupBy(*partition_keys, "minute", "month_start")
        .agg(*map(measures.total, ("departures", "arrivals", "sign")))
        .withColumns(
            {
                "offered": departure_count.over(layover_window),
                "so_far": departure_count.over(running_window),
            }
        )
        .filter("month_start IS NOT NULL")
        .groupBy("airport_iata", "carrier_code", "month_start")
        .agg(
            F.sum(F.col("arrivals") * F.col("offered")).alias("connection_count"),
            F.sum(F.col("sign") * F.col("so_far")).alias("missed_count"),
        )
        .filter("connection_count > 0")
    )


def _explode_days(start_minute: Column, end_minute: Column) -> Column:
    """Explode a minute range into one row for each day it overlaps."""
    return F.explode(F.sequence(minute_to_day(start_minute), minute_to_day(end_minute)))


def departure_hour_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return delays and cancellations at each origin by weekday and scheduled hour."""
    return hourly_profile(read_legs(spark, snapshot))


def departure_congestion(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return taxi-out time and departure delay by the number of departures around the same time."""
    return congestion(read_legs(spark, snapshot))


def delay_propagation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure how much arrival delay propagates to the next leg with the same flight number."""
    return compute_delay_propagation(read_legs(spark, snapshot))


def missed_connections(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count each carrier's scheduled connections and those missed due to delay or cancellation."""
    return count_connections(read_legs(spark, snapshot))
