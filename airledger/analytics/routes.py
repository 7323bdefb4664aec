"""Delays, schedule padding, competition and network changes on directed routes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.functions.calendar import month_start
from airledger.operators.percentiles import exact_percentiles
from airledger.plans.star import ROUTE, read_legs

_DELAY_PERCENTS = {
    "p50_delay_min": 50,
    "p90_delay_min": 90,
    "p99_delay_min": 99,
    "max_delay_min": 100,
}


def delay_percentiles(legs: DataFrame) -> DataFrame:
    """Compute arrival delay percentiles per route, using observed values without interpolation."""
    arrived = legs.filter(measures.has_arrived())
    percentiles = exact_percentiles(arrived, ROUTE, "arr_delay", _DELAY_PERCENTS)
    return percentiles.withColumnRenamed("value_count", "flight_count")


def adjust_for_route_mix(legs: DataFrame) -> DataFrame:
    """Compare each carrier's monthly late flights with the all-carrier baseline on the same routes.

    A `late_ratio` above 1 means more late flights than expected for the carrier's route mix.
    """
    route_window = Window.partitionBy(*ROUTE, "month_start")
    route_late_rate = F.sum("late_flights").over(route_window) / F.sum(
        "flight_count"
    ).over(route_window)
    return (
        legs.filter(measures.has_arrived())
        .groupBy("carrier_code", *ROUTE, month_start())
        .agg(measures.flight_count(), measures.late_flights())
        .withColumn("expected", F.col("flight_count") * route_late_rate)
        .groupBy("carrier_code", "month_start")
        .agg(
            measures.total("flight_count"),
            measures.total("late_flights"),
            F.sum("expected").alias("expected_late_flights"),
        )
        .withColumn("late_ratio", F.try_divide("late_flights", "expected_late_flights"))
    )


def compute_schedule_padding(
    legs: DataFrame, unimpeded_percentile: int = 10
) -> DataFrame:
    """Compute scheduled minutes in excess of the unimpeded route time, per carrier and month.

    A route's unimpeded time is the `unimpeded_percentile` of its gate-to-gate times across all
    carriers and dates. Diverted flights and those without a scheduled or actual time are excluded.
    """
    scheduled = F.col("crs_elapsed_time")
    actual = F.col("actual_elapsed_time")
    completed = legs.filter(measures.is_flown() & (F.col("diverted") == 0))
    valid_legs = completed.filter((scheduled > 0) & (actual > 0))
    unimpeded_times = exact_percentiles(
        valid_legs, ROUTE, "actual_elapsed_time", {"needed": unimpeded_percentile}
    )

    def avg_per_flight(total_expr: str) -> Column:
        return F.sum(F.expr(total_expr)) / F.sum("flight_count")

    return (
        valid_legs.groupBy("carrier_code", *ROUTE, month_start())
        .agg(
            measures.flight_count(),
            F.sum(scheduled).alias("scheduled"),
            F.count_if(actual <= scheduled).alias("within_schedule"),
        )
        .join(unimpeded_times, list(ROUTE))
        .groupBy("carrier_code", "month_start")
        .agg(
            measures.total("flight_count"),
            avg_per_flight("scheduled").alias("avg_scheduled_min"),
            avg_per_flight("scheduled - flight_count * needed").alias(
                "avg_padding_min"
            ),
            avg_per_flight("within_schedule").alias("within_schedule_rate"),
        )
    )


def compute_market_concentration(legs: DataFrame) -> DataFrame:
    """Compute carrier count, top carrier share and Herfindahl-Hirschman index per route-month."""
    flights = F.col("flight_count").cast("double")
    return (
        _carrier_route_months(legs)
        .groupBy(*ROUTE, "month_start")
        .agg(
            measures.total("flight_count"),
            F.count("*").alias("carrier_count"),
            F.min_by("carrier_code", F.struct(-flights, "carrier_code")).alias(
                "top_carrier"
            ),
            (F.max(flights) / F.sum(flights)).alias("top_share"),
            (F.sum(flights**2) / F.sum(flights) ** 2).alias("concentration"),
        )
    )


def network_changes(legs: DataFrame) -> DataFrame:
    """Find the months in which a carrier opened, resumed or dropped a route.

    Each change is dated to the later of the two months compared, with the flight count of the
    active month. No openings are reported in the dataset's first month, nor drops after its last.
    """

    def build_event(event_month: Column, change_type: Column) -> Column:
        return F.struct(event_month.alias("month_start"), change_type.alias("change"))

    month = F.col("month_start")
    prev_month = F.add_months(month, -1)
    next_month = F.add_months(month, 1)
    is_start = (month > F.col("first_day")) & ~prev_month.eqNullSafe(
        F.col("served_before")
    )
    is_end = (next_month <= F.col("last_day")) & ~next_month.eqNullSafe(
        F.col("served_next")
    )
    start_type = F.when(F.col("served_before").isNull(), "opened").otherwise("resumed")
    changes = F.array(
        F.when(is_start, build_event(month, start_type)),
        F.when(is_end, build_event(next_month, F.lit("dropped"))),
    )
    carrier_route_window = Window.partitionBy("carrier_code", *ROUTE).orderBy(month)
    return (
        _carrier_route_months(legs)
        .withColumn("served_before", F.lag(month).over(carrier_route_window))
        .withColumn("served_next", F.lead(month).over(carrier_route_window))
        .withColumn("first_day", legs.select(F.min("fl_date")).scalar())
        .withColumn("last_day", legs.select(F.max("fl_date")).scalar())
        .select("carrier_code", *ROUTE, F.inline(changes), "flight_count")
        .filter(F.col("change").isNotNull())
    )


def _carrier_route_months(legs: DataFrame) -> DataFrame:
    return legs.groupBy("carrier_code", *ROUTE, month_start()).agg(
        measures.flight_count()
    )


def route_delay_percentiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return exact arrival delay percentiles per route, exposing the tail that averages hide."""
    return delay_percentiles(read_legs(spark, snapshot))


def route_adjusted_reliability(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare each carrier's late flights with the number expected for its route mix."""
    return adjust_for_route_mix(read_legs(spark, snapshot))


def schedule_padding(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each carrier's schedule padding, which raises on-time rates without faster flights."""
    return compute_schedule_padding(read_legs(spark, snapshot))


def route_competition(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each route's monthly carrier count, top carrier and market concentration."""
    return compute_market_concentration(read_legs(spark, snapshot))


def route_network_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the routes that each carrier opened, resumed or dropped from month to month."""
    return network_changes(read_legs(spark, snapshot))
