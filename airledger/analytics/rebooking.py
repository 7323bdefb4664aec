"""Rebooking wait times from a cancelled flight to the next flight on the same route."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.functions.calendar import departure_minute, is_clock_time
from airledger.operators.joins import broadcast_or_salted_join
from airledger.plans.star import FLIGHT_KEY, ROUTE, read_legs
from airledger.storage import checkpoint_counting

# Target number of flights per aggregation or sort task, regardless of table size.
FLIGHTS_PER_TASK = 250_000


def find_next_flights(legs: DataFrame) -> DataFrame:
    """Return each cancelled flight with the wait time and carrier of the next flight on its route.

    Wait times use scheduled departures and can span any number of days. Only flown, non-diverted
    flights are candidates. `own_wait_min` is the wait for the same carrier. Flights are
    pre-aggregated into (route, carrier, minute) slots, so the date range bounds the sort size and
    no pairwise self-join is needed.

    Few flights share a slot, so map-side aggregation would hold a whole input split in memory.
    Flights are repartitioned first, with a partition count that scales with the row count.
    """
    slot_keys = [*ROUTE, "carrier_code", "minute"]
    scheduled = legs.filter(is_clock_time("crs_dep_time")).withColumn(
        "minute", departure_minute()
    )
    parallelism = legs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(legs.count() / FLIGHTS_PER_TASK))
    is_completed = measures.is_flown() & (F.col("diverted") == 0)
    slots = (
        scheduled.select(
            *slot_keys,
            is_completed.alias("flew"),
            measures.is_cancelled().alias("is_cancelled"),
        )
        .repartition(num_partitions, *slot_keys)
        .groupBy(slot_keys)
        .agg(
            F.bool_or("flew").alias("flew"),
            F.bool_or("is_cancelled").alias("has_cancellation"),
        )
        .repartition(num_partitions, *ROUTE)
        # Sorting is much faster with a well-distributed numeric hash as the leading sort key.
        .withColumn("route_hash", F.xxhash64(*ROUTE))
    )
    route_keys = ["route_hash", *ROUTE]
    departure = F.when(F.col("flew"), F.struct("minute", "carrier_code"))
    carrier_departure = F.when(F.col("flew"), F.col("minute"))
    lookahead_window = Window.orderBy(F.desc("minute")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    wait_times, row_count = checkpoint_counting(
        slots.withColumn(
            "next", F.min(departure).over(lookahead_window.partitionBy(*route_keys))
        )
        .withColumn(
            "own",
            F.min(carrier_departure).over(
                lookahead_window.partitionBy(*route_keys, "carrier_code")
            ),
        )
        .filter("has_cancellation")
        .selectExpr(
            *slot_keys,
            "next.minute - minute AS wait_min",
            "next.carrier_code AS next_carrier",
            "own - minute AS own_wait_min",
        )
    )
    cancelled = scheduled.filter(measures.is_cancelled())
    return broadcast_or_salted_join(
        cancelled, wait_times, row_count, slot_keys, "flight_number"
    ).select(*FLIGHT_KEY, "crs_dep_time", "wait_min", "next_carrier", "own_wait_min")


def cancellation_rebooking(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return any-carrier and same-carrier rebooking wait times for each cancelled flight."""
    return find_next_flights(read_legs(spark, snapshot))
