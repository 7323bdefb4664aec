"""Approximate aggregations in bounded memory, using Spark's built-in mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics.reliability import ALL
from airledger.functions import measures
from airledger.functions.calendar import month_label, month_start
from airledger.plans.star import ROUTE, read_legs
from airledger.storage import new_temp_path, write_through

_DELAY_QUANTILES = {"p50_delay_min": 0.5, "p90_delay_min": 0.9, "p99_delay_min": 0.99}


def delay_quantiles(legs: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate arrival delay quantiles per origin, by month and over `ALL` months, in one pass.

    Each quantile is an observed delay with a rank error of at most `relative_error` * group size.
    """
    quantiles = F.percentile_approx(
        "arr_delay", [*_DELAY_QUANTILES.values()], int(1 / relative_error)
    )
    monthly_keys = ["airport_iata", "month_start"]
    return (
        legs.filter(measures.has_arrived())
        .select(
            F.col("origin_airport").alias("airport_iata"), month_start(), "arr_delay"
        )
        .groupingSets([monthly_keys, ["airport_iata"]], *monthly_keys)
        .agg(measures.flight_count(), quantiles.alias("quantiles"))
        .select(
            "airport_iata",
            F.coalesce(month_label("month_start"), F.lit(ALL)).alias("period"),
            "flight_count",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
        )
    )


def service_sketches(legs: DataFrame, log2_buckets: int = 15) -> DataFrame:
    """Build a HyperLogLog sketch of (flight number, route) pairs per carrier and month.

    By default a sketch takes at most 16 KiB, and its standard error is 0.6 percent.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("flight_number", *ROUTE), log2_buckets)
    return (
        legs.filter(F.col("flight_number").isNotNull())
        .groupBy("carrier_code", month_start())
        .agg(measures.flight_count(), sketch.alias("services"))
    )


def services_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct services per month, per year and over `ALL`."""
    periods = F.array(
        month_label("month_start"), F.date_format("month_start", "yyyy"), F.lit(ALL)
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("carrier_code", "period")
        .agg(
            measures.total("flight_count"),
            F.hll_sketch_estimate(F.hll_union_agg("services")).alias("approx_services"),
        )
    )


def heavy_routes(legs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find routes with at least `min_share` of all flights, without counting every route.

    A frequent-items sketch returns at most 2 / `min_share` heavy-hitter candidates, with no false
    negatives. A second pass counts only those candidates.
    """
    hashed = legs.select(*ROUTE, F.xxhash64(*ROUTE).alias("route"))
    candidates = hashed.freqItems(["route"], support=min_share / 2).first()[0]
    return (
        hashed.filter(f"route IN ({', '.join(map(str, candidates)) or 'NULL'})")
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("approx_flights"))
        .withColumn("total_flights", F.lit(legs.count()).cast("long"))
        .filter(F.try_divide("approx_flights", "total_flights") >= min_share)
    )


def approx_delay_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate arrival delay quantiles per origin, by month and over all months."""
    return delay_quantiles(read_legs(spark, snapshot))


def approx_distinct_services(
    spark: SparkSession, snapshot: str, sketch_path: str | None = None
) -> DataFrame:
    """Estimate each carrier's distinct scheduled services per month, per year and overall.

    Monthly sketches are written to a new directory at `sketch_path` and read back for the estimate.
    """
    sketch_path = sketch_path or new_temp_path(spark, "service-sketches")
    sketches = service_sketches(read_legs(spark, snapshot))
    return services_per_period(write_through(sketches, sketch_path))


def approx_busiest_routes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the routes with a significant share of all flights, using bounded memory."""
    return heavy_routes(read_legs(spark, snapshot))
