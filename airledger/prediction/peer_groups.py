"""Cluster airports into peer groups with similar operating performance for benchmarking."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.plans.star import read_legs
from airledger.session import run_concurrently
from airledger.storage import checkpoint

FEATURES = ("cancel_rate", "avg_dep_delay_min", "avg_taxi_out_min", "on_time_rate")


def airport_profiles(legs: DataFrame, min_flights: int = 30) -> DataFrame:
    """Compute `FEATURES` per origin, dropping airports with too few flights or a null feature."""
    return (
        legs.groupBy(F.col("origin_airport").alias("airport_iata"))
        .agg(
            measures.flight_count(),
            measures.cancel_rate(),
            measures.average_minutes("dep_delay"),
            measures.average_minutes("taxi_out"),
            measures.on_time_rate(),
        )
        .filter(F.col("flight_count") >= min_flights)
        .select("airport_iata", *FEATURES)
        .dropna()
    )


def cluster_profiles(
    profiles: DataFrame, groups: int = 4, num_starts: int = 3
) -> DataFrame:
    """Add `cluster_id`, the smallest airport code in each profile's k-means cluster.

    Features are standardised first. k-means can converge to a poor local optimum, so `num_starts`
    models are fitted concurrently with different seeds and the best fit is used.
    """
    profiles = checkpoint(profiles)
    if profiles.select(*FEATURES).distinct().count() <= groups:
        clustered = profiles.withColumn("group", F.struct(*FEATURES))
    else:
        scaled = _standardise_features(profiles)
        fit_tasks = [
            partial(_fit_kmeans, scaled, groups, seed) for seed in range(num_starts)
        ]
        _, best_model = min(
            run_concurrently(profiles.sparkSession, fit_tasks), key=lambda fit: fit[0]
        )
        clustered = best_model.transform(scaled)
    cluster_ids = clustered.groupBy("group").agg(
        F.min("airport_iata").alias("cluster_id")
    )
    # Safe to broadcast: `cluster_ids` has at most `groups` rows.
    return clustered.join(F.broadcast(cluster_ids), "group").select(
        *profiles.columns, "cluster_id"
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add a `features` vector scaled to mean 0 and variance 1. Constant features become 0."""
    feature_stats = profiles.select(
        [
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        ]
    ).first()
    scaled = (
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
    )
    return profiles.withColumn("features", array_to_vector(F.array(*scaled)))


def _fit_kmeans(
    scaled: DataFrame, groups: int, seed: int
) -> tuple[tuple[int, float], KMeansModel]:
    """Fit k-means once and return its sort key (empty clusters, training cost) and the model."""
    kmeans = KMeans(
        k=groups, seed=seed, initSteps=3, maxIter=100, predictionCol="group"
    )
    model = kmeans.fit(scaled)
    non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return (groups - non_empty_clusters, model.summary.trainingCost), model


def airport_profile_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster origin airports into four peer groups by operating performance."""
    return cluster_profiles(airport_profiles(read_legs(spark, snapshot)))
