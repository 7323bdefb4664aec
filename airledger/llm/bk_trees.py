"""Link 64-bit fingerprints within a given Hamming distance using sharded BK-trees.

In a BK-tree each edge is labeled with the Hamming distance between parent and child. By the
triangle inequality, a probe at distance d from a node can only match in the subtrees whose edge
labels range from d - radius to d + radius.

Searching a single tree of all fingerprints would still take near-quadratic time, so they are
sharded. The bits are split into radius + `key_blocks` blocks. Two fingerprints within the radius
agree on at least `key_blocks` of them, and so share a bucket for at least one combination of
blocks. Each bucket is split into shards of bounded size, each shard is indexed as one tree, and
each tree is matched against its whole bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.groups import merge_components
from airledger.operators.joins import salted_join
from airledger.session import shuffle_partitions
from airledger.storage import materialize

# A node takes 12 bytes and a tree about 100, so this limit keeps the broadcast under 40 MB.
BROADCAST_NODE_LIMIT = 500_000

_EDGES_PER_NODE = 65
_VISIT_BATCH_SIZE = 1 << 17

Batches = Iterator[pa.RecordBatch]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 4096, key_blocks: int = 2
) -> DataFrame:
    """Return (`source`, `target`) edges linking distinct `fingerprint` values within `radius` bits.

    The edges form the same connected components as the full set of matching pairs, but a task
    emits at most one edge per source fingerprint per batch. `shard_size` and `key_blocks` only
    affect performance. The trees contain only fingerprints that share a bucket. They are broadcast
    if the node count is within `BROADCAST_NODE_LIMIT`, and otherwise replicated for a shuffle join
    with the probes.
    """
    if not 0 <= radius <= 64 - key_blocks:
        raise ValueError(f"the radius must be from 0 to {64 - key_blocks} bits")
    shards = _build_shards(fingerprints, radius, shard_size, key_blocks)
    schema = "bucket long, shards int, shard int, nodes array<long>, slots array<int>"
    trees = materialize(shards.mapInArrow(_build_trees, schema), "bk-trees")

    join_keys = ["bucket", "shard", "probe_shard"]
    probes = trees.selectExpr(
        "bucket",
        "shard AS probe_shard",
        "nodes AS probes",
        "explode(sequence(shard, shards - 1)) AS later_shard",
    ).withColumnRenamed("later_shard", "shard")
    probes = probes.repartition(shuffle_partitions(trees.sparkSession), *join_keys)
    if (trees.select(F.sum(F.size("nodes"))).first()[0] or 0) <= BROADCAST_NODE_LIMIT:
        searches = probes.join(F.broadcast(trees), ["bucket", "shard"])
    else:
        replicated_trees = trees.withColumn(
            "probe_shard", F.expr("explode(sequence(0, shard))")
        )
        searches = probes.join(replicated_trees, join_keys)
    return searches.select("probes", "nodes", "slots").mapInArrow(
        partial(_link_matches, radius=radius), "source long, target long"
    )


def insert_nodes(nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert each node into its root's tree, building all trees together one level at a time.

    Returns each node's slot: 65 times its parent's index within the tree, plus the Hamming
    distance to that parent.
    """
    parents = roots.copy()
    distances = np.zeros(len(nodes), np.int64)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        distances[pending] = np.bitwise_count(nodes[pending] ^ nodes[parents[pending]])
        target_slots = parents[pending] * _EDGES_PER_NODE + distances[pending]
        _, first_idx, slot_idx = np.unique(
            target_slots, return_index=True, return_inverse=True
        )
        child_idx = pending[first_idx][slot_idx]
        has_collision = child_idx != pending
        pending = pending[has_collision]
        parents[pending] = child_idx[has_collision]
    return (parents - roots) * _EDGES_PER_NODE + distances


def search(
    nodes: np.ndarray,
    roots: np.ndarray,
    slots: np.ndarray,
    probes: np.ndarray,
    probe_roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe indices, node indices) of matches within `radius`, starting at `probe_roots`."""
    edges = roots * _EDGES_PER_NODE + slots
    children = np.argsort(edges)
    edges = edges[children]
    stack = [(np.arange(len(probes)), probe_roots)]
    while stack:
        probe_idx, node_idx = stack.pop()
        if len(probe_idx) > _VISIT_BATCH_SIZE:
            stack.append((probe_idx[_VISIT_BATCH_SIZE:], node_idx[_VISIT_BATCH_SIZE:]))
            probe_idx = probe_idx[:_VISIT_BATCH_SIZE]
            node_idx = node_idx[:_VISIT_BATCH_SIZE]
        distance = np.bitwise_count(probes[probe_idx] ^ nodes[node_idx]).astype(
            np.int64
        )
        yield probe_idx[distance <= radius], node_idx[distance <= radius]

        edge_base = node_idx * _EDGES_PER_NODE
        start = edges.searchsorted(edge_base + np.maximum(distance - radius, 1))
        counts = (
            edges.searchsorted(edge_base + np.minimum(distance + radius, 64), "right")
            - start
        )
        if total := counts.sum():
            edge_idx = np.arange(total) + np.repeat(
                start - (counts.cumsum() - counts), counts
            )
            stack.append((np.repeat(probe_idx, counts), children[edge_idx]))


def _build_shards(
    fingerprints: DataFrame, radius: int, shard_size: int, key_blocks: int
) -> DataFrame:
    """Collect fingerprints into `nodes` per `bucket` and `shard`, dropping singleton buckets."""
    num_blocks = radius + key_blocks
    boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, key_blocks)], np.uint64
    )
    buckets = [
        F.xxhash64(F.lit(mask_idx), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask_idx, mask in enumerate(masks.view(np.int64).tolist())
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    shard_counts = (
        entries.groupBy("bucket")
        .count()
        .filter("count > 1")
        .selectExpr("bucket", f"int(ceil(count / {shard_size})) AS shards")
    )
    return (
        salted_join(entries, shard_counts, ["bucket"], "fingerprint", "inner")
        .groupBy("bucket", "shards", F.expr("pmod(hash(fingerprint), shards) AS shard"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
    )


def _build_trees(shards: Batches) -> Batches:
    for batch in shards:
        nodes, sizes = _flatten_lists(batch["nodes"])
        offsets = np.concatenate([[0], sizes.cumsum()])
        slots = insert_nodes(nodes, np.repeat(offsets[:-1], sizes)).astype(np.int32)
        yield batch.append_column("slots", pa.ListArray.from_arrays(offsets, slots))


def _link_matches(searches: Batches, radius: int) -> Batches:
    for batch in searches:
        nodes, sizes = _flatten_lists(batch["nodes"])
        probes, probe_counts = _flatten_lists(batch["probes"])
        offsets = sizes.cumsum() - sizes
        roots = np.repeat(offsets, sizes)
        probe_roots = np.repeat(offsets, probe_counts)
        slots = batch["slots"].flatten().to_numpy()

        values, vertex_ids = np.unique(
            np.concatenate([nodes, probes]), return_inverse=True
        )
        labels = np.arange(len(values))
        for probe_idx, node_idx in search(
            nodes, roots, slots, probes, probe_roots, radius
        ):
            merge_components(
                labels, vertex_ids[len(nodes) + probe_idx], vertex_ids[node_idx]
            )
        is_linked = labels != np.arange(len(values))
        values = values.view(np.int64)
        yield pa.record_batch(
            {"source": values[is_linked], "target": values[labels[is_linked]]}
        )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    return lists.flatten().to_numpy().view(np.uint64), sizes
