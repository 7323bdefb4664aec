"""Estimate the effect of rain and wind on arrival delay minutes for each carrier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics.weather import compute_delay_weather_moments
from airledger.functions import moments
from airledger.plans.staging import stg_weather_daily
from airledger.plans.star import read_legs

# Conservative bound on the relative rounding error when summing many doubles.
_TOLERANCE = 1e-12


def fit_weather_effects(
    legs: DataFrame, staged_weather: DataFrame, min_observations: int = 30
) -> DataFrame:
    """Regress arrival delay on origin precipitation and wind using ordinary least squares.

    With two predictors the normal equations have a closed form, so one pass fits all carriers.
    Results are null if there are too few flights, the delay is constant or no unique fit exists.
    """
    origin_moments = compute_delay_weather_moments(legs, staged_weather, "carrier_code")
    carrier_moments = moments.pool_summaries(origin_moments, "carrier_code")
    has_variance = (
        moments.has_variance("rain")
        & moments.has_variance("wind")
        & moments.has_variance("delay")
    )
    determinant = F.expr("rain_rain * wind_wind - rain_wind * rain_wind")
    # When rain and wind are collinear, rounding error can leave a determinant of up to this size.
    error_bound = _TOLERANCE * F.expr("rain_rain * wind_wind")
    is_solvable = (
        has_variance
        & (F.col("observations") >= min_observations)
        & (determinant > error_bound)
    )
    rain_coef = (
        "try_divide(rain_delay * wind_wind - wind_delay * rain_wind, determinant)"
    )
    wind_coef = (
        "try_divide(wind_delay * rain_rain - rain_delay * rain_wind, determinant)"
    )
    explained_variation = "minutes_per_mm * rain_delay + minutes_per_kmh * wind_delay"
    return (
        carrier_moments.withColumn("determinant", F.when(is_solvable, determinant))
        .withColumns(
            {"minutes_per_mm": F.expr(rain_coef), "minutes_per_kmh": F.expr(wind_coef)}
        )
        .selectExpr(
            "carrier_code",
            "observations",
            "delay - minutes_per_mm * rain - minutes_per_kmh * wind AS intercept",
            "minutes_per_mm",
            "minutes_per_kmh",
            f"try_divide({explained_variation}, delay_delay) AS r_squared",
        )
    )


def weather_delay_regression(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate each carrier's added arrival delay per millimetre of rain and per km/h of wind."""
    return fit_weather_effects(
        read_legs(spark, snapshot), stg_weather_daily(spark, snapshot)
    )
