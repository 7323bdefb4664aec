"""Dashboard panels and two operational views of the load audit log.

Monthly averages cannot be rolled up, since `flight_count` is not their denominator. Panels that
show an average over a longer period therefore read flights rather than a mart.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.errors import MissingSourceError
from airledger.functions import measures
from airledger.functions.calendar import in_month
from airledger.operators.ranking import add_row_numbers, top_rows
from airledger.plans.marts import carrier_reliability
from airledger.plans.staging import stg_ingestion_runs, stg_weather_daily
from airledger.plans.star import (
    ROUTE,
    join_origin_weather,
    aggregate_by_origin_day,
    read_legs,
)
from airledger.sources.snapshot import REPORT_YEAR, read_table
from airledger.warehouse import STAGING, Warehouse


def build_dashboard(
    warehouse: Warehouse, year: int, month: int, count: int = 10
) -> dict[str, DataFrame]:
    """Build the four panels, keyed by title, from the warehouse's published models."""
    model_names = ("fct_flights", "mart_carrier_reliability", "mart_route_performance")
    fact, carriers, routes = models = [
        warehouse.published(name) for name in model_names
    ]
    if any(model is None for model in models):
        raise MissingSourceError("the warehouse's models have not been built")
    weather = warehouse.spark.table(warehouse.full_name(STAGING, "stg_weather_daily"))
    carriers_in_month = carriers.filter(F.col("month_start") == date(year, month, 1))
    flights_in_year = fact.filter(F.year("month_start") == year)
    return {
        f"Carrier reliability in {year}-{month:02d}": rank_carriers_by_on_time_rate(
            carriers_in_month
        ),
        f"Weather impact in {year}": delay_by_weather(flights_in_year, weather),
        "Most delayed origins": most_delayed_airports(fact, count),
        "Busiest routes": busiest_routes(routes, count),
    }


def rank_carriers_by_on_time_rate(carrier_mart: DataFrame) -> DataFrame:
    """Rank carriers within each month by descending on-time rate, nulls last."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("on_time_rate"), "carrier_code"
    )
    position = F.row_number().over(rank_window).alias("position")
    output_cols = ("carrier_code", "month_start", "on_time_rate", "cancel_rate")
    return carrier_mart.select(position, *output_cols)


def delay_by_weather(legs: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Return the flight count and average arrival delay per origin weather bucket."""
    daily_totals = aggregate_by_origin_day(
        legs, measures.flight_count(), *measures.partial_average_aggs("arr_delay")
    )
    return (
        join_origin_weather(daily_totals, staged_weather)
        .groupBy("weather_bucket")
        .agg(
            measures.total("flight_count"),
            measures.merge_partial_averages("arr_delay").alias("avg_arr_delay_min"),
        )
    )


def most_delayed_airports(legs: DataFrame, count: int) -> DataFrame:
    """Return the origins with the highest average departure delay, regardless of volume."""
    airports = legs.groupBy(F.col("origin_airport").alias("airport_iata")).agg(
        measures.flight_count(), measures.average_minutes("dep_delay")
    )
    with_delay_data = airports.filter(F.col("avg_dep_delay_min").isNotNull())
    return top_rows(
        with_delay_data, [F.desc("avg_dep_delay_min"), "airport_iata"], count
    )


def busiest_routes(route_volumes: DataFrame, count: int) -> DataFrame:
    """Return the top directed routes by total `flight_count`, including cancelled flights."""
    routes = route_volumes.groupBy(*ROUTE).agg(measures.total("flight_count"))
    return top_rows(routes, [F.desc("flight_count"), *ROUTE], count)


def latest_runs(runs: DataFrame, count: int) -> DataFrame:
    """Return the latest audit records without normalizing their values."""
    return top_rows(runs, _latest_run_order(), count).drop("run_id", "started_at")


def rank_runs_by_recency(runs: DataFrame) -> DataFrame:
    """Return all audit records with a `position`, starting at 1 for the latest."""
    return add_row_numbers(runs, _latest_run_order())


def _latest_run_order() -> list[Column]:
    """Return a latest-first sort order, with nulls first since those loads may still be running."""
    return [F.desc_nulls_first("finished_at"), F.desc("run_id")]


def panel_carrier_reliability(
    spark: SparkSession, snapshot: str, year: int = REPORT_YEAR, month: int = 7
) -> DataFrame:
    """Return carriers ranked by on-time rate for one month, with their cancellation rates."""
    legs = read_legs(spark, snapshot).filter(in_month(date(year, month, 1)))
    return rank_carriers_by_on_time_rate(carrier_reliability(legs))


def panel_weather_impact(
    spark: SparkSession, snapshot: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the average arrival delay per weather bucket for one year."""
    in_year = F.col("fl_date").between(date(year, 1, 1), date(year, 12, 31))
    legs = read_legs(spark, snapshot).filter(in_year)
    return delay_by_weather(legs, stg_weather_daily(spark, snapshot))


def panel_top_delay_airports(
    spark: SparkSession, snapshot: str, count: int = 10
) -> DataFrame:
    """Return the origins with the highest average departure delay."""
    return most_delayed_airports(read_legs(spark, snapshot), count)


def panel_busiest_routes(
    spark: SparkSession, snapshot: str, count: int = 10
) -> DataFrame:
    """Return the directed routes with the most flights."""
    return busiest_routes(
        read_legs(spark, snapshot).withColumn("flight_count", F.lit(1)), count
    )


def recent_loads(spark: SparkSession, snapshot: str, count: int = 10) -> DataFrame:
    """Return the latest records in the load audit log."""
    return latest_runs(read_table(spark, snapshot, "ingestion_runs"), count)


def load_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the full staged load audit log, numbered from newest to oldest."""
    return rank_runs_by_recency(stg_ingestion_runs(spark, snapshot))
