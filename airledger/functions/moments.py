"""Means and co-moments of arrival delay and weather, computed from daily flight aggregates.

All departures on an airport-day share the same weather. Their count, mean and variance are thus
sufficient statistics for correlation and least squares, so only these are joined to the weather.

A summary holds the `observations` count, each variable's mean (e.g. `rain`), its min and max
(e.g. `rain_min`), and the covariance of each pair (e.g. `rain_delay`).
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VARIABLES = ("rain", "wind", "delay")

_PAIRS = tuple(combinations_with_replacement(VARIABLES, 2))


def delay_summary() -> list[Column]:
    """Return the arrival delay aggregates for a daily summary."""
    delay = F.col("arr_delay")
    return [
        F.count(delay).alias("observations"),
        F.avg(delay).alias("delay"),
        F.var_pop(delay).alias("delay_delay"),
        F.min(delay).alias("delay_min"),
        F.max(delay).alias("delay_max"),
    ]


def weather_summary() -> list[Column]:
    """Return a daily summary's weather columns. Covariances are 0, as daily weather is constant."""
    weather_cols = {"rain": F.col("precip_mm"), "wind": F.col("wind_max_kmh")}
    stats = [
        weather_cols[name].alias(name + suffix)
        for name in weather_cols
        for suffix in ("", "_min", "_max")
    ]
    return stats + [
        F.lit(0.0).alias(f"{a}_{b}") for a, b in _PAIRS if a in weather_cols
    ]


def pool_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Combine summaries into one pooled summary per key.

    Means are centred before multiplication to avoid losing precision when the offset is large.
    """
    weight = F.col("observations")
    window = Window.partitionBy(*keys)

    def weighted_mean(expr: str) -> Column:
        return F.sum(weight * F.expr(expr)) / F.sum(weight)

    def subtract_mean(name: str) -> Column:
        return F.col(name) - F.sum(weight * F.col(name)).over(window) / F.sum(
            weight
        ).over(window)

    return (
        summaries.withColumns(
            {f"{name}_off": subtract_mean(name) for name in VARIABLES}
        )
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("observations"),
            *(weighted_mean(name).alias(name) for name in VARIABLES),
            *(
                weighted_mean(f"{a}_{b} + {a}_off * {b}_off").alias(f"{a}_{b}")
                for a, b in _PAIRS
            ),
            *(F.min(f"{name}_min").alias(f"{name}_min") for name in VARIABLES),
            *(F.max(f"{name}_max").alias(f"{name}_max") for name in VARIABLES),
        )
    )


def has_variance(name: str) -> Column:
    """Check min < max, since rounding errors can give a constant a non-zero computed variance."""
    return F.col(f"{name}_min") < F.col(f"{name}_max")
