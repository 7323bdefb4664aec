"""Estimate the relative risk of a flight event by carrier, airport or route.

The models use this to encode categorical features. Their cardinality is unbounded, so the effects
are stored in a lookup table and joined, rather than held in a coefficient vector.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import materialize_lookup, hot_values, left_join_lookup
from airledger.storage import checkpoint

Levels = Sequence[Sequence[str]]


def fit_ratios(
    legs: DataFrame, is_event: Column, levels: Levels, prior_events: float = 15.0
) -> tuple[float, DataFrame]:
    """Return an event's base rate and a table with the risk `ratio` for each `level` and key.

    Each level is fitted to the residual of the previous levels. `prior_events` is added to both
    the observed and expected counts, which shrinks the ratios of small groups towards 1. The base
    rate is Laplace-smoothed, so it is 0.5 when there are no flights.
    """
    keys = dict.fromkeys(key for level in levels for key in level)
    counts = checkpoint(
        legs.groupBy(*keys).agg(
            F.count("*").alias("flights"), F.count_if(is_event).alias("events")
        )
    )
    total_flights, total_events = counts.agg(F.sum("flights"), F.sum("events")).first()
    base_rate = ((total_events or 0) + 1) / ((total_flights or 0) + 2)

    counts = counts.withColumn("expected", F.col("flights") * base_rate)
    ratio = (F.sum("events") + prior_events) / (F.sum("expected") + prior_events)
    ratio_dfs = []
    for level_index, level in enumerate(levels):
        ratios = materialize_lookup(counts.groupBy(*level).agg(ratio.alias("ratio")))
        ratio_dfs.append(ratios.withColumn("level", F.lit(level_index)))
        counts = (
            counts.join(ratios, list(level))
            .withColumn("expected", F.col("expected") * F.col("ratio"))
            .drop("ratio")
        )
    return base_rate, reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), ratio_dfs
    )


def with_relative_risk(df: DataFrame, ratios: DataFrame, levels: Levels) -> DataFrame:
    """Add `relative_risk`, the product of a row's ratios. Unseen keys default to a ratio of 1."""
    scored = df.withColumn("relative_risk", F.lit(1.0))
    for level_index, level in enumerate(levels):
        level_ratios = ratios.filter(F.col("level") == level_index).select(
            *level, "ratio"
        )
        find_hot_keys = partial(hot_values, df, level[0])
        scored = (
            left_join_lookup(
                scored, level_ratios, level, sorted(set().union(*levels)), find_hot_keys
            )
            .withColumn(
                "relative_risk",
                F.col("relative_risk") * F.coalesce("ratio", F.lit(1.0)),
            )
            .drop("ratio")
        )
    return scored
