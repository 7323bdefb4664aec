"""Near-duplicate detection for embeddings using an exact epsilon grid order join.

Two unit vectors have cosine similarity at least c if they are within epsilon = sqrt(2 - 2c).
Vectors are projected onto the top principal axes and sorted by grid cell, with cell width epsilon,
so each interval of the sorted sequence has a small bounding box. Projection never increases
distance, so interval pairs whose boxes are more than epsilon apart contain no matches. The join
recursively splits and prunes intervals: in Spark down to block pairs, then within each task down to
small matrix products. An upper bound on each similarity, at a quarter of the cost, filters the
candidates before the exact computation.

Pruning effectiveness depends on the data. If vectors are spread uniformly over many dimensions,
nothing can be pruned and the join is quadratic, though still exact and balanced across tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.corpus import read_corpus
from airledger.llm.groups import (
    merge_components_by_adjacency,
    label_connected_components,
)
from airledger.operators.joins import broadcast_if_small, salted_join
from airledger.storage import new_temp_path, materialize, materialize_and_count

MIN_COSINE = 0.9
GRID_DIMENSIONS = 12
# Approximate maximum size of a block of vectors in double precision. Each task holds two blocks.
BLOCK_BYTES = 32 << 20

_BRANCHING_FACTOR = 16
_LEAF_VECTORS = 512
_ROUNDING_TOLERANCE = 1e-9
_BLOCK_JOIN_SCHEMA = "node long, links long, root long"
_VALID_EMBEDDING_EXPR = """coalesce(
    forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0), false)"""

Batches = Iterator[pa.RecordBatch]
Interval = tuple[int, int]


@dataclass(frozen=True)
class Grid:
    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon_squared(self) -> float:
        return 2 - 2 * self.min_cosine + _ROUNDING_TOLERANCE

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        width = min(unit_vectors.shape[1], len(self.axes))
        return unit_vectors[:, :width] @ self.axes[:width]

    def cells(self, points: np.ndarray) -> np.ndarray:
        return np.floor(points / math.sqrt(self.epsilon_squared)).astype(np.int32)


def cluster_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    vectors_per_block: int | None = None,
) -> DataFrame:
    """Cluster embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Two rows are linked if the double-precision cosine similarity of their `embedding` values is at
    least `min_cosine`. Each connected component is identified by its minimum ID, and that row is
    marked `kept`. Vectors that are null, empty or zero, or contain null or non-finite values, never
    match. Neither do vectors of different lengths. Duplicate rows match each other, null IDs sort
    last, other columns are ignored, and empty input returns no rows. `vectors_per_block` affects
    only performance.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vectors = embeddings.selectExpr(
        "vec_id", f"if({_VALID_EMBEDDING_EXPR}, embedding, NULL) AS embedding"
    )
    # Join results back on a 128-bit hash to avoid shuffling the vectors again.
    hash_cols = {
        f"hash{seed}": F.xxhash64(F.lit(seed), "embedding") for seed in range(2)
    }
    vectors = vectors.withColumns(hash_cols)
    distinct_vectors = materialize(
        vectors.dropna(subset="embedding")
        .groupBy(*hash_cols, "embedding")
        .agg(F.min("vec_id").alias("label"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    matches = _join_in_grid_order(distinct_vectors, min_cosine, vectors_per_block)
    edges = matches.filter("node != root").selectExpr(
        "node AS source", "root AS target"
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    assignments = (
        label_connected_components(distinct_vectors, edges)
        .join(degrees, "node", "left")
        .selectExpr(*hash_cols, "smallest", "copies - 1 + coalesce(links, 0) AS links")
    )
    vector_hashes = materialize(vectors.drop("embedding"), "vector-digests")
    return salted_join(
        vector_hashes, assignments, list(hash_cols), "vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "vec_id <=> coalesce(smallest, vec_id) AS kept",
    )


def candidate_interval_pairs(
    points: np.ndarray, first: Interval, second: Interval, epsilon_squared: float
) -> Iterator[tuple[slice, slice]]:
    """Bisect two intervals of `points`, yielding leaf pairs with bounding boxes within epsilon."""

    @cache
    def bounding_box(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        return points[start:end].min(0), points[start:end].max(0)

    def split_interval(start: int, end: int) -> list[Interval]:
        middle = (start + end) // 2
        return (
            [(start, middle), (middle, end)]
            if end - start > _LEAF_VECTORS
            else [(start, end)]
        )

    def find_leaf_pairs(
        left: Interval, right: Interval
    ) -> Iterator[tuple[slice, slice]]:
        (left_min, left_max), (right_min, right_max) = bounding_box(
            *left
        ), bounding_box(*right)
        gaps = np.maximum(left_min - right_max, right_min - left_max).clip(0)
        if gaps @ gaps > epsilon_squared:
            return
        child_pairs = [
            (a, b)
            for a in split_interval(*left)
            for b in split_interval(*right)
            if a <= b
        ]
        if len(child_pairs) == 1:
            yield slice(*left), slice(*right)
        else:
            for pair in child_pairs:
                yield from find_leaf_pairs(*pair)

    if first[0] < first[1] and second[0] < second[1]:
        yield from find_leaf_pairs(first, second)


def filter_candidate_vectors(
    unit_vectors: np.ndarray,
    interval_pairs: Iterable[tuple[slice, slice]],
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each interval pair, yield the indices of vectors that may have a match on the other side.

    Replacing the second half of each vector with its norm gives an upper bound on the dot product.
    Bounds are computed in single precision, with a tolerance for worst-case rounding error.
    """
    half = unit_vectors.shape[1] // 2
    tail_norms = np.linalg.norm(unit_vectors[:, half:], axis=1)
    reduced_vectors = np.column_stack([unit_vectors[:, :half], tail_norms]).astype(
        np.float32
    )
    threshold = min_cosine - (half + 4) * np.finfo(np.float32).eps
    for left, right in interval_pairs:
        is_candidate = reduced_vectors[left] @ reduced_vectors[right].T >= threshold
        if left == right:
            np.fill_diagonal(is_candidate, False)
        if len(left_offsets := np.flatnonzero(is_candidate.any(1))):
            yield left.start + left_offsets, right.start + np.flatnonzero(
                is_candidate.any(0)
            )


def candidate_block_pairs(
    bounding_boxes: DataFrame, num_blocks: int, dimensions: int, epsilon_squared: float
) -> DataFrame:
    """Return the block pairs (`first` <= `second`) whose bounding boxes are within epsilon.

    Starting with the full sequence paired with itself, each level splits the remaining interval
    pairs and prunes those whose bounding boxes are too far apart.
    """
    axes = range(dimensions)
    squared_distance_expr = " + ".join(
        f"pow(greatest(a.low{axis} - b.high{axis}, b.low{axis} - a.high{axis}, 0), 2)"
        for axis in axes
    )
    spans = [1]
    while spans[-1] * _BRANCHING_FACTOR < num_blocks:
        spans.append(spans[-1] * _BRANCHING_FACTOR)
    pairs = bounding_boxes.sparkSession.range(0, 1, 1, 1).selectExpr(
        "id AS first", "id AS second"
    )
    for span in reversed(spans):
        intervals = bounding_boxes.groupBy(F.expr(f"block div {span} AS place")).agg(
            *(F.min(f"low{axis}").alias(f"low{axis}") for axis in axes),
            *(F.max(f"high{axis}").alias(f"high{axis}") for axis in axes),
        )
        for side in ("first", "second"):
            start = F.col(side) * _BRANCHING_FACTOR
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(start, start + _BRANCHING_FACTOR - 1))
            )
        pairs = (
            pairs.filter("first <= second")
            .join(intervals.alias("a"), F.expr("a.place = first"))
            .join(intervals.alias("b"), F.expr("b.place = second"))
            .filter(F.expr(squared_distance_expr) <= epsilon_squared)
            .select("first", "second")
        )
    return pairs


def _join_in_grid_order(
    distinct_vectors: DataFrame, min_cosine: float, vectors_per_block: int | None
) -> DataFrame:
    """Return each matched `node` with its degree (`links`) and component `root`, per block pair."""
    spark = distinct_vectors.sparkSession
    length_counts = dict(
        distinct_vectors.groupBy(F.size("embedding")).count().collect()
    )
    width = max(sorted(length_counts), key=length_counts.get, default=1)
    grid = Grid(_principal_axes(distinct_vectors, width), min_cosine)

    num_cores = spark.sparkContext.defaultParallelism
    num_vectors = sum(length_counts.values())
    target_block_size = max(num_vectors / math.sqrt(6 * num_cores), _LEAF_VECTORS)
    vectors_per_block = vectors_per_block or min(
        target_block_size, BLOCK_BYTES / (8 * width)
    )
    num_blocks = max(math.ceil(num_vectors / vectors_per_block), 1)
    partitioned, bounding_boxes = _sort_into_blocks(distinct_vectors, grid, num_blocks)
    pairs, pair_count = materialize_and_count(
        candidate_block_pairs(
            bounding_boxes, num_blocks, grid.axes.shape[1], grid.epsilon_squared
        ),
        "block-pairs",
    )

    def join_blocks(vectors: pa.Table) -> pa.Table:
        return _join_blocks(vectors, grid)

    # Batch the pairs so each shuffle holds only a few copies of the vectors, whatever the pair count.
    num_batches = max(math.ceil(pair_count / max(2 * num_blocks, 8 * num_cores)), 1)
    output_dir = new_temp_path(spark, "vector-links")
    for batch_id in range(num_batches):
        pair_blocks = pairs.filter(
            f"pmod(hash(first, second), {num_batches}) = {batch_id}"
        ).selectExpr(
            "first", "second", "explode(array_distinct(array(first, second))) AS block"
        )
        pair_vectors = partitioned.drop("point").join(
            broadcast_if_small(pair_blocks, 2 * pair_count), "block"
        )
        matches = pair_vectors.groupBy("first", "second").applyInArrow(
            join_blocks, _BLOCK_JOIN_SCHEMA
        )
        matches.write.parquet(f"{output_dir}/{batch_id}")
    return spark.read.schema(_BLOCK_JOIN_SCHEMA).parquet(
        output_dir, recursiveFileLookup=True
    )


def _principal_axes(distinct_vectors: DataFrame, width: int) -> np.ndarray:
    """Return the top principal axes of vectors of length `width`, collecting only their moments."""
    embeddings = distinct_vectors.select("embedding").filter(
        F.size("embedding") == width
    )
    partial_sums = embeddings.mapInArrow(
        partial(_moments, width=width), "place long, total double"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[sums["place"].to_numpy()] = sums["total"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :GRID_DIMENSIONS].copy()


def _moments(batches: Batches, width: int) -> Batches:
    total = np.zeros((width + 1, width + 1))
    for batch in batches:
        for _, unit_vectors in _unit_vectors(batch["embedding"]):
            augmented = np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
            total += augmented.T @ augmented
    yield pa.record_batch({"place": np.flatnonzero(total), "total": total[total != 0]})


def _sort_into_blocks(
    distinct_vectors: DataFrame, grid: Grid, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors range-partitioned by grid order, and the bounding box of each `block`.

    Blocks are evenly sized, so a dense cell is split across several blocks.
    """
    dimensions = grid.axes.shape[1]

    @F.arrow_udf("struct<point: array<double>, cell: array<int>>")
    def project_to_grid(embeddings: pa.Array) -> pa.Array:
        points = np.empty((len(embeddings), dimensions))
        for row_indices, unit_vectors in _unit_vectors(embeddings):
            points[row_indices] = grid.project(unit_vectors)
        offsets = np.arange(len(points) + 1) * dimensions
        fields = [
            pa.ListArray.from_arrays(offsets, x.ravel())
            for x in (points, grid.cells(points))
        ]
        return pa.StructArray.from_arrays(fields, ["point", "cell"])

    partitioned = materialize(
        distinct_vectors.withColumn("place", project_to_grid("embedding"))
        .repartitionByRange(num_blocks, "place.cell", F.col("place.point")[0], "node")
        .selectExpr(
            "bigint(spark_partition_id()) AS block",
            "node",
            "copies",
            "embedding",
            "place.point",
        ),
        "grid-order",
    )
    bounding_boxes = partitioned.groupBy("block").agg(
        *(
            F.min(F.col("point")[axis]).alias(f"low{axis}")
            for axis in range(dimensions)
        ),
        *(
            F.max(F.col("point")[axis]).alias(f"high{axis}")
            for axis in range(dimensions)
        ),
    )
    return partitioned, bounding_boxes


def _join_blocks(vectors: pa.Table, grid: Grid) -> pa.Table:
    """Run the similarity join on a block pair, or a self-join if both blocks are the same."""
    first = vectors["first"][0].as_py()
    second = vectors["second"][0].as_py()
    in_second = vectors["block"].to_numpy() != first
    nodes = vectors["node"].to_numpy()
    copies = vectors["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for row_indices, unit_vectors in _unit_vectors(
        vectors["embedding"].combine_chunks()
    ):
        points = grid.project(unit_vectors)
        order = np.lexsort(
            [points[:, 0], *grid.cells(points).T[::-1], in_second[row_indices]]
        )
        row_indices = row_indices[order]
        unit_vectors = unit_vectors[order]
        points = points[order]
        first_interval = (0, int(np.count_nonzero(~in_second[row_indices])))
        second_interval = (
            first_interval if first == second else (first_interval[1], len(row_indices))
        )
        interval_pairs = candidate_interval_pairs(
            points, first_interval, second_interval, grid.epsilon_squared
        )
        for left, right in filter_candidate_vectors(
            unit_vectors, interval_pairs, grid.min_cosine
        ):
            adjacency = (
                unit_vectors[left] @ unit_vectors[right].T >= grid.min_cosine
            ) & (left[:, None] < right)
            left_rows = row_indices[left]
            right_rows = row_indices[right]
            degrees[left_rows] += adjacency @ copies[right_rows]
            degrees[right_rows] += np.einsum("i,ij", copies[left_rows], adjacency)
            merge_components_by_adjacency(roots, left_rows, right_rows, adjacency)
    has_match = degrees > 0
    return pa.table(
        {
            "node": nodes[has_match],
            "links": degrees[has_match],
            "root": nodes[roots[has_match]],
        }
    )


def _unit_vectors(embeddings: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, L2-normalized vectors) for each distinct embedding length."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        values = (
            embeddings.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        # Scale by the maximum absolute value first to avoid overflow or underflow when squaring.
        values /= np.abs(values).max(1, keepdims=True)
        yield row_indices, values / np.linalg.norm(values, axis=1, keepdims=True)


def embedding_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the near-duplicate count and connected component of each embedding."""
    return cluster_similar_vectors(read_corpus(spark, corpus, "embeddings"))
