"""Shortest paths and earliest arrivals from a source airport, by default the busiest one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.functions.calendar import (
    arrival_minute,
    departure_minute,
    to_local_timestamp,
    month_start,
)
from airledger.operators.graph import propagate_min_costs
from airledger.operators.joins import broadcast_if_small
from airledger.plans.star import ROUTE, read_legs
from airledger.storage import checkpoint, checkpoint_counting


def shortest_routes(legs: DataFrame, start: str | None = None) -> DataFrame:
    """Compute the minimum legs and minimum miles to each airport, or null if it is unreachable.

    The two may come from different paths. A route's length is its minimum positive distance.
    """
    routes = checkpoint(
        legs.filter(measures.is_flown() & (F.col("distance") > 0))
        .groupBy(*ROUTE)
        .agg(F.min("distance").alias("miles"), measures.flight_count())
    )
    start = _busiest_origin(routes, F.sum("flight_count")) if start is None else start

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return routes.join(
            frontier, F.expr("origin_airport = airport_iata")
        ).selectExpr(
            "dest_airport AS airport_iata",
            "min_legs + 1 AS min_legs",
            "min_miles + miles AS min_miles",
        )

    airports = routes.select(
        F.explode(F.array(*ROUTE)).alias("airport_iata")
    ).distinct()
    initial_costs = airports.filter(F.col("airport_iata") == start).selectExpr(
        "airport_iata", "0 AS min_legs", "0D AS min_miles"
    )
    min_costs = propagate_min_costs(
        initial_costs, ["airport_iata"], ["min_legs", "min_miles"], expand_frontier
    )
    return airports.join(min_costs, "airport_iata", "left")


def earliest_arrivals(
    legs: DataFrame, start: str | None = None, transfer_minutes: int = 45
) -> DataFrame:
    """Compute the earliest scheduled arrival at each reachable airport, per month.

    An itinerary may change carriers and needs at least `transfer_minutes` between legs. All months
    are searched at once. Flights that arrive no earlier than the first direct flight cannot improve
    the result, so most of the schedule is pruned before the search begins.
    """
    flights = (
        legs.filter(measures.is_flown())
        .select(month_start(), *ROUTE, departure_minute(), arrival_minute())
        .toDF("month_start", "origin_airport", "airport_iata", "departs", "lands")
        .filter("lands IS NOT NULL")
    )
    start = _busiest_origin(flights, F.count("*")) if start is None else start
    keys = ["month_start", "airport_iata"]
    candidates = flights.filter(F.col("airport_iata") != start)
    from_start = candidates.filter(F.col("origin_airport") == start).groupBy(keys)
    direct_arrivals, direct_count = checkpoint_counting(
        from_start.agg(F.min("lands").alias("lands"))
    )
    pruned_flights = checkpoint(
        candidates.join(
            broadcast_if_small(direct_arrivals.toDF(*keys, "to_beat"), direct_count),
            keys,
            "left",
        )
        .filter("to_beat IS NULL OR lands < to_beat")
        .drop("to_beat")
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        arrivals = frontier.toDF("month_start", "origin_airport", "landed")
        connections = pruned_flights.join(arrivals, ["month_start", "origin_airport"])
        return connections.filter(
            F.col("departs") >= F.col("landed") + transfer_minutes
        )

    earliest = propagate_min_costs(direct_arrivals, keys, ["lands"], expand_frontier)
    return earliest.select(*keys, to_local_timestamp("lands").alias("arrival_time"))


def _busiest_origin(df: DataFrame, flight_count: Column) -> str | None:
    """Return the origin with the most flights, breaking ties by the smallest airport code."""
    origins = df.groupBy("origin_airport").agg(flight_count.alias("flights"))
    busiest = origins.orderBy(F.desc("flights"), "origin_airport").first()
    return busiest.origin_airport if busiest else None


def shortest_routes_from_hub(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the minimum legs and minimum miles from the busiest airport to every other airport."""
    return shortest_routes(read_legs(spark, snapshot))


def earliest_arrival(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the earliest scheduled arrival at each airport from the busiest one, per month."""
    return earliest_arrivals(read_legs(spark, snapshot))
