"""Forecast the monthly on-time rate for each carrier and route from previous months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.functions.calendar import month_start
from airledger.plans.star import ROUTE, read_legs
from airledger.prediction.relative_risk import fit_ratios, with_relative_risk

_CARRIER_ROUTE = ["carrier_code", *ROUTE]
_LEVELS = (["carrier_code"], ["origin_airport"], ["dest_airport"], _CARRIER_ROUTE)


def forecast_latest_month(legs: DataFrame) -> DataFrame:
    """Return the latest month's actual and forecast on-time rates per carrier and route.

    The historical late rate is adjusted for the carrier, both airports and the carrier's history
    on the route. Low-volume or new routes therefore fall back on the carrier and airport effects.
    """
    arrived = legs.filter(measures.has_arrived())
    latest_month = arrived.agg(F.trunc(F.max("fl_date"), "month")).first()[0]
    is_training = F.col("fl_date") < F.lit(latest_month)
    late_rate, ratios = fit_ratios(
        arrived.filter(is_training), measures.is_late(), _LEVELS
    )
    actuals = (
        arrived.filter(~is_training)
        .groupBy(*_CARRIER_ROUTE, month_start())
        .agg(measures.flight_count(), measures.on_time_rate())
    )
    forecast = F.greatest(1 - late_rate * F.col("relative_risk"), F.lit(0.0))
    return with_relative_risk(actuals, ratios, _LEVELS).select(
        *actuals.columns, forecast.alias("forecast_rate")
    )


def route_on_time_forecast(spark: SparkSession, snapshot: str) -> DataFrame:
    """Forecast the latest month's on-time rate per carrier and route from earlier months."""
    return forecast_latest_month(read_legs(spark, snapshot))
