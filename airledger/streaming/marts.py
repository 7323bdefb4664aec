"""Incrementally update marts from a stream of raw flights, including arbitrarily late data.

Spark's state store holds one small entry per group, and each micro-batch rewrites only the table
partitions with changed groups. Every micro-batch also commits all `state_partitions`, however small
they are. The number of state partitions is fixed when a stream first starts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from airledger.analytics.weather import severity_to_bucket, severity
from airledger.functions import measures
from airledger.plans.marts import carrier_reliability
from airledger.plans.staging import stage_flights, stage_weather
from airledger.plans.star import AIRPORT_DAY, to_legs
from airledger.session import overridden
from airledger.streaming.sinks import start_stream, upsert_totals
from airledger.warehouse import (
    BY_FLIGHT_MONTH,
    LIVE,
    Partitioning,
    TableSpec,
    Warehouse,
)

CARRIER_RELIABILITY = TableSpec(
    LIVE,
    "carrier_reliability",
    StructType(
        [
            StructField("carrier_code", StringType()),
            StructField("month_start", DateType()),
            StructField("flight_count", LongType()),
            StructField("cancelled_flights", LongType()),
            StructField("cancel_rate", DoubleType()),
            StructField("avg_arr_delay_min", DoubleType()),
            StructField("on_time_rate", DoubleType()),
        ]
    ),
    key=("carrier_code", "month_start"),
    partitioning=Partitioning("year", "int", "year(month_start)"),
)
AIRPORT_DAYS = TableSpec(
    LIVE,
    "airport_days",
    StructType(
        [
            StructField("airport_iata", StringType()),
            StructField("fl_date", DateType()),
            StructField("weather_bucket", StringType()),
            StructField("flight_count", LongType()),
            StructField("cancelled_flights", LongType()),
            StructField("avg_arr_delay_min", DoubleType()),
        ]
    ),
    key=tuple(AIRPORT_DAY),
    partitioning=BY_FLIGHT_MONTH,
)


def start_carrier_reliability(
    warehouse: Warehouse,
    flights_df: DataFrame,
    trigger_interval: str | None = None,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Start a stream that keeps `live.carrier_reliability` consistent with the batch mart."""
    mart_df = carrier_reliability(to_legs(stage_flights(flights_df)))
    return _start_upsert_stream(
        warehouse, CARRIER_RELIABILITY, mart_df, trigger_interval, state_partitions
    )


def start_weather_impact(
    warehouse: Warehouse,
    flights_df: DataFrame,
    weather_df: DataFrame,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream each origin's daily metrics and worst reported weather into `live.airport_days`.

    Both streams are unioned into one aggregation, so arrival order does not matter. A stream-stream
    join would keep every flight in state indefinitely, and could not retract an `unknown` once the
    weather arrives. State grows with the flight network, so `state_partitions` defaults to the
    session's shuffle partition count.
    """
    departures_df = stage_flights(flights_df).selectExpr(
        "origin AS airport_iata", "fl_date", "cancelled", "arr_delay"
    )
    severity_df = stage_weather(weather_df).select(
        "airport_iata",
        F.col("weather_date").alias("fl_date"),
        severity().alias("severity"),
    )
    airport_days_df = (
        departures_df.unionByName(severity_df, allowMissingColumns=True)
        .groupBy(AIRPORT_DAY)
        .agg(
            F.max("severity").alias("worst"),
            F.count_if(F.isnull("severity")).alias("flight_count"),
            measures.cancelled_flights(),
            measures.average_minutes("arr_delay"),
        )
        .filter("flight_count > 0")
        .withColumn("weather_bucket", severity_to_bucket("worst"))
    )
    return _start_upsert_stream(
        warehouse, AIRPORT_DAYS, airport_days_df, trigger_interval, state_partitions
    )


def _start_upsert_stream(
    warehouse: Warehouse,
    spec: TableSpec,
    aggregated_df: DataFrame,
    trigger_interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    table = warehouse.table(spec)
    conf_overrides = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with overridden(aggregated_df.sparkSession, conf_overrides):
        return start_stream(
            aggregated_df,
            warehouse,
            spec.name,
            lambda batch_df, _: upsert_totals(table, batch_df),
            trigger_interval,
        )
