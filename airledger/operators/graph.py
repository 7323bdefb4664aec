"""Iterative join-based graph algorithms that truncate lineage by writing to shared storage."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import broadcast_if_small, broadcast_or_salted_join
from airledger.storage import (
    checkpoint,
    checkpoint_counting,
    scratch_folder,
    materialize,
    write_and_count,
    write_through,
)

_STEPS_PER_CHECKPOINT = 7


def propagate_min_costs(
    start: DataFrame,
    keys: Sequence[str],
    cost_cols: Sequence[str],
    expand_frontier: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Relax edges until convergence, minimizing each of a node's cost columns independently.

    `start` holds the initial costs, one row per node. `expand_frontier` takes the nodes whose costs
    just improved and returns candidate costs for their neighbours. The frontier is broadcast when
    its row count is small enough, to avoid shuffling the edges; otherwise the join shuffles. There
    is no iteration limit.
    """
    is_improved = reduce(
        or_,
        (
            ~F.min(cost).eqNullSafe(F.min(F.when(F.col("known"), F.col(cost))))
            for cost in cost_cols
        ),
    )
    min_costs, frontier_count = checkpoint_counting(
        start.withColumn("improved", F.lit(True)), "improved"
    )
    while frontier_count:
        frontier = broadcast_if_small(
            min_costs.filter("improved").select(*keys, *cost_cols), frontier_count
        )
        updated_costs = (
            min_costs.select(*keys, *cost_cols, F.lit(True).alias("known"))
            .unionByName(
                expand_frontier(frontier).select(
                    *keys, *cost_cols, F.lit(False).alias("known")
                )
            )
            .groupBy(*keys)
            .agg(
                is_improved.alias("improved"),
                *(F.min(cost).alias(cost) for cost in cost_cols),
            )
        )
        min_costs, frontier_count = checkpoint_counting(updated_costs, "improved")
    return min_costs.select(*keys, *cost_cols)


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each `node` of the undirected (`source`, `target`) edges with its `component`.

    Each distinct value of the `scope` columns is a separate graph. Every iteration contracts each
    node into the lowest-hash node among itself and its neighbours. The graph shrinks quickly, and
    even a long chain converges in a logarithmic number of iterations.
    """

    def relabel(
        df: DataFrame, node_col: str, salt_by: str, mapping: DataFrame, count: int
    ) -> DataFrame:
        """Replace each node in `node_col` with the node it was contracted into."""
        lookup = mapping.selectExpr(
            *scope, f"node AS {node_col}", "component AS leader"
        )
        joined = broadcast_or_salted_join(
            df, lookup, count, [*scope, node_col], salt_by
        )
        return joined.withColumn(node_col, F.coalesce("leader", node_col)).drop(
            "leader"
        )

    symmetrize_expr = "stack(2, source, target, target, source) AS (source, target)"
    min_hash_expr = "min(least((xxhash64(source), source AS node), (xxhash64(target), target AS node)))"
    contractions: list[tuple[DataFrame, int]] = []
    # Write tables: a checkpoint's size estimate would be cubed every iteration and stall planning.
    with scratch_folder(edges.sparkSession, "components") as folder:
        current_edges = write_through(
            edges.selectExpr(*scope, symmetrize_expr), f"{folder}/links-0"
        )
        while True:
            parents = current_edges.groupBy(*scope, F.col("source").alias("node")).agg(
                F.expr(f"{min_hash_expr}.node AS component")
            )
            contractions.append(
                contraction := write_and_count(
                    parents, f"{folder}/merges-{len(contractions)}"
                )
            )
            relabeled = relabel(
                relabel(current_edges, "source", "target", *contraction),
                "target",
                "source",
                *contraction,
            )
            current_edges, edge_count = write_and_count(
                relabeled.filter("source != target").distinct(),
                f"{folder}/links-{len(contractions)}",
            )
            if not edge_count:
                break
        labels, count = contractions.pop()
        for prev_labels, prev_count in reversed(contractions):
            labels, count = (
                relabel(prev_labels, "component", "node", labels, count),
                prev_count,
            )
        return materialize(labels.select(*scope, "node", "component"), "members")


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank `score` per `node` from distinct (`source`, `target`, `weight`) edges.

    Scores are initialized uniformly and always sum to 1. A dangling node (one with no outgoing
    edges) distributes its score evenly across all nodes.
    """
    edges = checkpoint(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (node, weight)"
    )
    nodes, count = checkpoint_counting(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    transitions = checkpoint(_build_transitions(edges, nodes, count, damping))
    scores = transitions.filter(F.col("source").isNull()).selectExpr(
        "target AS node", "share AS score"
    )
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(
                broadcast_if_small(scores, count), F.expr("source <=> node")
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.expr("sum(score * share) AS score"))
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores.filter(F.col("node").isNotNull())


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, count: int, damping: float
) -> DataFrame:
    """Compute the `share` of its score that each `source` sends to each `target` per iteration.

    Teleport and dangling-node mass is routed through a virtual node with a null ID. Each transition
    also sends that node the mass its target will redistribute in the next iteration. An iteration
    is therefore a single join and sum, with no global aggregation over all nodes.
    """

    def add_outgoing_weight(df: DataFrame, node_col: str) -> DataFrame:
        return df.join(
            broadcast_if_small(nodes.withColumnRenamed("node", node_col), count),
            node_col,
        )

    edge_transitions = add_outgoing_weight(edges, "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    from_virtual_node = nodes.select(
        F.col("node").alias("target"), F.lit(1 / max(count, 1)).alias("share")
    )
    transitions = edge_transitions.unionByName(
        from_virtual_node, allowMissingColumns=True
    )
    teleport_prob = F.when(F.col("outgoing") > 0, 1 - damping).otherwise(1.0)
    to_virtual_node = (
        add_outgoing_weight(transitions, "target")
        .groupBy("source")
        .agg(F.sum(F.col("share") * teleport_prob).alias("share"))
    )
    return transitions.unionByName(to_virtual_node, allowMissingColumns=True)
