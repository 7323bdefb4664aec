"""Infer airport time zones from the flight schedule.

A flight's local arrival time minus its local departure time and duration gives the time zone
difference between its airports. Offsets are propagated breadth-first from the busiest airport, for
all months at once, and each airport is assigned the offset implied by the most flights.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.calendar import minute_of_day, month_start
from airledger.operators.joins import broadcast_if_small, broadcast_or_salted_join
from airledger.plans.star import ROUTE, read_legs
from airledger.storage import checkpoint, checkpoint_counting, materialize_and_count

_AIRPORT_MONTH = ["month_start", "airport_iata"]


def infer_clock_offsets(legs: DataFrame) -> DataFrame:
    """Compute each airport's `hops` and `offset_hours` from the busiest origin, per month.

    The offset (-12 to 11) is the most common one implied by flights to and from airports with fewer
    hops, and `agreement` is the fraction of those flights that imply it. Airports not connected to
    the busiest origin get nulls.
    """
    routes = checkpoint(_count_clock_shifts(legs))
    traffic = routes.groupBy("origin_airport").agg(F.sum("flights").alias("flights"))
    [hub] = traffic.selectExpr(
        "min_by(origin_airport, (-flights, origin_airport))"
    ).first()
    edges = routes.selectExpr(
        "month_start",
        "flights",
        "stack(2, origin_airport, dest_airport, shift, dest_airport, origin_airport, -shift)"
        " AS (nearer, airport_iata, shift)",
    )
    airports = edges.select(_AIRPORT_MONTH).distinct()
    start = airports.filter(F.col("airport_iata") == hub)
    frontier, frontier_count = checkpoint_counting(
        start.selectExpr("*", "0 offset_hours", "1D agreement")
    )
    levels = [frontier.withColumn("hops", F.lit(0))]
    visited_count = frontier_count
    while frontier_count:
        visited = broadcast_if_small(
            reduce(DataFrame.union, levels).select(_AIRPORT_MONTH), visited_count
        )
        edges_to_unvisited = edges.join(visited, _AIRPORT_MONTH, "left_anti")
        predecessors = frontier.withColumnRenamed("airport_iata", "nearer")
        candidates = broadcast_or_salted_join(
            edges_to_unvisited,
            predecessors,
            frontier_count,
            ["month_start", "nearer"],
            "airport_iata",
            "inner",
        )
        frontier, frontier_count = materialize_and_count(
            _select_most_common_offset(candidates), "clock-offsets"
        )
        levels.append(frontier.withColumn("hops", F.lit(len(levels))))
        visited_count += frontier_count
    return airports.join(
        reduce(DataFrame.union, levels), _AIRPORT_MONTH, "left"
    ).select(*_AIRPORT_MONTH, "hops", "offset_hours", "agreement")


def _count_clock_shifts(legs: DataFrame) -> DataFrame:
    """Count `flights` by month, route and time zone difference in hours, modulo 24."""
    minutes = minute_of_day("crs_arr_time") - minute_of_day("crs_dep_time")
    hours = F.rint((minutes - F.col("crs_elapsed_time")) / 60)
    return (
        legs.withColumn("shift", F.pmod(hours, F.lit(24)).try_cast("int"))
        .filter(
            "origin_airport != dest_airport AND crs_elapsed_time > 0 AND shift IS NOT NULL"
        )
        .groupBy(month_start(), *ROUTE, "shift")
        .agg(F.count("*").alias("flights"))
    )


def _select_most_common_offset(candidates: DataFrame) -> DataFrame:
    candidate_offset = F.expr("pmod(offset_hours + shift + 12, 24) - 12 AS proposal")
    return (
        candidates.groupBy(*_AIRPORT_MONTH, candidate_offset)
        .agg(F.sum("flights").alias("votes"))
        .groupBy(_AIRPORT_MONTH)
        .agg(
            F.expr("min_by(proposal, (-votes, proposal)) AS offset_hours"),
            F.expr("max(votes) / sum(votes) AS agreement"),
        )
    )


def airport_clock_offsets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each airport's time zone offset from the busiest airport, per month."""
    return infer_clock_offsets(read_legs(spark, snapshot))
