"""Connected components of near-duplicate graphs, merged within each task and then across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.graph import connected_components
from airledger.operators.joins import salted_join


def merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (`left`, `right`) node pair, updating the union-find array `roots` in place.

    This lets a task emit one edge per node, to its root, regardless of how many pairs it finds.
    """
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def merge_components_by_adjacency(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> None:
    """Apply `merge_components` to the edges of a `left` by `right` boolean adjacency matrix.

    Each iteration merges a node with one neighbor in another component, which avoids materializing
    every pair in a dense cluster.
    """
    while (adjacency := adjacency & (roots[left][:, None] != roots[right])).any():
        row_mask = adjacency.any(1)
        col_mask = adjacency.any(0)
        merge_components(roots, left[row_mask], right[adjacency.argmax(1)[row_mask]])
        merge_components(roots, left[adjacency.argmax(0)[col_mask]], right[col_mask])


def label_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `smallest` column with the minimum `label` in the component of each `node`.

    `edges` has `source` and `target` columns. Isolated nodes keep their own label.
    """
    components = connected_components(edges)
    min_labels = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("label").alias("least"))
    )
    node_labels = salted_join(components, min_labels, ["component"], "node").select(
        "node", "least"
    )
    labelled = nodes.join(node_labels, "node", "left")
    return labelled.withColumn("smallest", F.coalesce("least", "label")).drop("least")
