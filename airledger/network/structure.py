"""Airport centrality and connected components of the route network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.operators.graph import connected_components, pagerank
from airledger.plans.star import read_legs


def rank_airports(
    legs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by the number of flights flown."""
    routes = (
        _flown_edges(legs)
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(routes, iterations, damping).withColumnRenamed(
        "node", "airport_iata"
    )


def carrier_networks(legs: DataFrame) -> DataFrame:
    """Assign each carrier's airports to networks, each identified by its smallest airport code.

    A network is a connected component of the carrier's flown legs, treated as undirected edges.
    """
    components = connected_components(_flown_edges(legs), ["carrier_code"])
    network_keys = ["carrier_code", "component"]
    networks = components.groupBy(network_keys).agg(
        F.min("node").alias("network_id"), F.count("*").alias("network_size")
    )
    return components.join(networks, network_keys).selectExpr(
        "carrier_code", "node AS airport_iata", "network_id", "network_size"
    )


def _flown_edges(legs: DataFrame) -> DataFrame:
    flown_legs = legs.filter(measures.is_flown())
    return flown_legs.selectExpr(
        "carrier_code", "origin_airport AS source", "dest_airport AS target"
    )


def airport_pagerank(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each airport's PageRank in the route network, weighted by flight count."""
    return rank_airports(read_legs(spark, snapshot))


def carrier_network_components(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the connected components of each carrier's route network."""
    return carrier_networks(read_legs(spark, snapshot))
