"""The four monthly marts.

Each is a single aggregation with a map-side combine, so skewed carriers or airports add no cost.
Months come from `fl_date`, not from the reporting period used for loading. Only the weather mart
requires the fact table; the other three accept either the fact table or plain legs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.functions.calendar import month_start
from airledger.plans.staging import stg_weather_daily
from airledger.plans.star import (
    ROUTE,
    join_origin_weather,
    aggregate_by_origin_day,
    read_legs,
)


def carrier_reliability(legs: DataFrame) -> DataFrame:
    """Aggregate flights by carrier and month."""
    return legs.groupBy("carrier_code", month_start()).agg(
        measures.flight_count(),
        measures.cancelled_flights(),
        measures.cancel_rate(),
        measures.average_minutes("arr_delay"),
        measures.on_time_rate(),
    )


def airport_operations(legs: DataFrame) -> DataFrame:
    """Aggregate flights by origin airport and month."""
    return legs.groupBy(
        F.col("origin_airport").alias("airport_iata"), month_start()
    ).agg(
        measures.flight_count(),
        measures.cancelled_flights(),
        measures.cancel_rate(),
        measures.average_minutes("dep_delay"),
        measures.average_minutes("arr_delay"),
        measures.on_time_rate(),
    )


def route_performance(legs: DataFrame, min_flights: int = 1) -> DataFrame:
    """Aggregate by directed route and month. Average distance includes cancelled flights."""
    routes = legs.groupBy(*ROUTE, month_start()).agg(
        measures.flight_count(),
        measures.average_minutes("arr_delay"),
        measures.on_time_rate(),
        F.avg("distance").alias("avg_distance_miles"),
    )
    return routes.filter(F.col("flight_count") >= min_flights)


def weather_impact(fact: DataFrame) -> DataFrame:
    """Aggregate by weather bucket and month, weighting precipitation and wind by flight count."""
    return fact.groupBy(
        F.col("origin_weather_bucket").alias("weather_bucket"), month_start()
    ).agg(
        measures.flight_count(),
        measures.average_minutes("arr_delay"),
        measures.average_minutes("dep_delay"),
        measures.on_time_rate(),
        measures.average_minutes("weather_delay"),
        F.avg("origin_precip_mm").alias("avg_precip_mm"),
        F.avg("origin_wind_max_kmh").alias("avg_wind_kmh"),
    )


def weather_impact_from_days(legs: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Compute `weather_impact` from daily aggregates, for use without a materialized fact table."""
    average_aliases = {
        "arr_delay": "avg_arr_delay_min",
        "dep_delay": "avg_dep_delay_min",
        "is_on_time": "on_time_rate",
        "weather_delay": "avg_weather_delay_min",
    }
    partial_aggs = (
        agg
        for column in average_aliases
        for agg in measures.partial_average_aggs(column)
    )
    flight_count = F.col("flight_count")
    return (
        join_origin_weather(
            aggregate_by_origin_day(legs, measures.flight_count(), *partial_aggs),
            staged_weather,
        )
        .groupBy("weather_bucket", month_start())
        .agg(
            measures.total("flight_count"),
            *(
                measures.merge_partial_averages(column).alias(name)
                for column, name in average_aliases.items()
            ),
            (F.sum(flight_count * F.col("precip_mm")) / F.sum(flight_count)).alias(
                "avg_precip_mm"
            ),
            (F.sum(flight_count * F.col("wind_max_kmh")) / F.sum(flight_count)).alias(
                "avg_wind_kmh"
            ),
        )
    )


def mart_carrier_reliability(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly cancellations, arrival delay and on-time rate per carrier."""
    return carrier_reliability(read_legs(spark, snapshot))


def mart_airport_ops(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly delays and cancellations per origin airport."""
    return airport_operations(read_legs(spark, snapshot))


def mart_route_performance(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly volume, delay and distance per directed route."""
    return route_performance(read_legs(spark, snapshot))


def mart_weather_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly delays per origin weather bucket: fair, adverse, severe or unknown."""
    return weather_impact_from_days(
        read_legs(spark, snapshot), stg_weather_daily(spark, snapshot)
    )
