"""Join strategies for small tables that may grow. Every broadcast is guarded by a row count.

Spark estimates an aggregate to be as large as its input, so it would shuffle the large side of a
join before discovering that the other has a few hundred rows. Counting that side first avoids this.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.session import shuffle_partitions
from airledger.storage import checkpoint, checkpoint_counting

# About 100 MB for rows with a short key and a few numeric columns.
BROADCAST_ROW_LIMIT = 1_000_000
# Minimum fraction of rows for a value to count as hot, so there are at most 200 hot values.
HOT_SHARE = 0.005
# Number of salt buckets that a hot key's rows are distributed across.
HOT_KEY_SALT_BUCKETS = 64

_SLICES_PER_TASK = 3


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to narrow `rows` if `count` is small enough; otherwise joins shuffle."""
    return F.broadcast(rows) if count <= BROADCAST_ROW_LIMIT else rows


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table, and add a broadcast hint if it is small enough."""
    return broadcast_if_small(*checkpoint_counting(rows))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed `rows` to a `table` with few rows per key, using salted join keys.

    Each key's rows are distributed across all partitions by a hash of `salt_by`, and `table` rows
    are replicated only for the salts that occur. Nothing is broadcast, and hot keys need not be
    known in advance. The keys of `rows` are scanned twice.
    """
    num_salts = F.lit(shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts))
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    count: int,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Broadcast-join the narrow `table` if its row `count` allows; otherwise use `salted_join`."""
    if count <= BROADCAST_ROW_LIMIT:
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, salt_by, how)


def left_join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    get_hot_values: Callable[[], list] | None = None,
    cluster_by: Column | None = None,
    order_by: Column | None = None,
) -> DataFrame:
    """Left-join the large `rows` DataFrame, which is scanned once, to a narrow `lookup` table.

    A small lookup is broadcast. Otherwise both sides are shuffled: rows with a hot value in the
    first join key are salted on their `salt_by` columns, and only the lookup rows for those values
    are replicated. Pass `get_hot_values` to skip the extra scan of that key to detect hot values.

    `cluster_by` and `order_by` are integer expressions over the keys, such as the month and day
    numbers by which the output will be stored. The shuffle then gives each task few clusters (one
    if they are consecutive), sorted by `order_by`, so that it writes few files at low cost.
    """
    num_clusters = (
        F.lit(1) if cluster_by is None else F.approx_count_distinct(cluster_by)
    )
    count, num_clusters = lookup.agg(F.count("*"), num_clusters).first()
    if count <= BROADCAST_ROW_LIMIT:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    is_hot = F.col(keys[0]).isin(
        get_hot_values() if get_hot_values else hot_values(rows, keys[0])
    )
    num_salts = F.when(is_hot, HOT_KEY_SALT_BUCKETS).otherwise(1)
    rows = rows.withColumn("_salt", F.pmod(F.hash(*salt_by), num_salts))
    lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    if cluster_by is None:
        return rows.join(lookup, [*keys, "_salt"], "left").drop("_salt")
    order = F.lit(0) if order_by is None else order_by
    joined = _clustered_left_join(
        rows, lookup, [*keys, "_salt"], cluster_by, max(num_clusters, 1), order
    )
    return joined.drop("_salt")


def hot_values(rows: DataFrame, *columns: str) -> list:
    """Return the values whose relative frequency across `columns` is at least `HOT_SHARE`."""
    counts = checkpoint(
        rows.select(F.explode(F.array(*columns))).groupBy("col").count()
    )
    hot_counts = counts.filter(
        F.col("count") >= HOT_SHARE * counts.select(F.sum("count")).scalar()
    )
    return [value for value, _ in hot_counts.collect()]


def _clustered_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    cluster_by: Column,
    num_clusters: int,
    order: Column,
) -> DataFrame:
    """Left-join within hash buckets of each cluster, using one partition per bucket.

    Spark's built-in join requires a shuffle on all join keys, which spreads every cluster across
    all tasks. A window accepts any coarser partitioning, so this unions both sides and matches
    them in a window instead.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    buckets_per_cluster = math.ceil(
        _SLICES_PER_TASK * shuffle_partitions(rows.sparkSession) / num_clusters
    )
    matches = lookup.dropna(subset=keys).select(
        *keys, F.struct(*value_cols).alias("_match")
    )
    key_hash = F.xxhash64(*keys)
    cluster_id = F.pmod(F.coalesce(cluster_by, F.lit(0)), F.lit(num_clusters))
    partition_id = cluster_id * buckets_per_cluster + F.pmod(
        key_hash, F.lit(buckets_per_cluster)
    )
    # This packed 64-bit key resolves nearly all sort comparisons on its own.
    sort_key = F.shiftleft(order.cast("long"), 32) + F.shiftrightunsigned(key_hash, 32)
    key_window = Window.partitionBy("_key", "_task", *keys)
    return (
        rows.unionByName(matches, allowMissingColumns=True)
        .withColumn("_task", partition_id.cast("int"))
        .repartitionById(num_clusters * buckets_per_cluster, F.col("_task"))
        .withColumn("_key", sort_key)
        .withColumn("_matches", F.collect_list("_match").over(key_window))
        .filter(F.isnull("_match"))
        .select(*keys, *rows.drop(*keys).columns, F.inline_outer("_matches"))
    )
