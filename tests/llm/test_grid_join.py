import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm import grid_join
from airledger.portable_sql import portable_sql
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.made_up import table, write_corpus


def generate_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate noisy clusters with similarities near the threshold.

    A third of the vectors are exact or near duplicates of a single vector.
    """
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(count // 6, dimensions))
    vectors = rng.choice(centroids, count) + rng.normal(0, 0.33, (count, dimensions))
    vectors[::3] = vectors[0]
    vectors[::6] += rng.normal(0, 0.01, vectors[::6].shape)
    return vectors


@pytest.mark.parametrize(
    ("count", "dimensions", "min_cosine", "block_vectors"),
    [(600, 24, 0.9, 40), (900, 3, 0.998, 20), (2400, 5, 0.99, 1200)],
)
def test_neighbor_counts_and_components_match_brute_force(
    spark, count, dimensions, min_cosine, block_vectors
):
    vectors = generate_clustered_vectors(count, dimensions)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    component_ids = find_connected_components(adjacency)
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(count)
    ]

    embeddings = table(spark, "embeddings", list(enumerate(vectors.tolist())))
    assert_rows_equal(
        grid_join.cluster_similar_vectors(embeddings, min_cosine, block_vectors),
        expected,
    )


def test_clustering_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (None, [1.0, 0.1]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (22, [-1.0, 0.0]),
        (23, [1.0]),
    ]
    assert_rows_equal(
        grid_join.cluster_similar_vectors(table(spark, "embeddings", rows)),
        [(n, 0, n, True) for n in (*range(12), 22, 23)]
        + [
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            *[(22, 1, 22, True)] * 2,
        ],
    )


@pytest.mark.parametrize("count", [0, 90])
def test_embedding_components_match_reference_sql(spark, tmp_path, count):
    vectors = [None, [0.0] * 16, *generate_clustered_vectors(90, 16).tolist()][:count]
    corpus = write_corpus(tmp_path, embeddings=list(enumerate(vectors)))
    actual = grid_join.embedding_components(spark, corpus)
    assert_matches_sql(actual, portable_sql("embedding_components"), corpus)


def test_prunes_distant_interval_pairs():
    points = np.linspace(0, 100, 64 * 512)[:, None]
    full_range = (0, len(points))
    pairs = grid_join.candidate_interval_pairs(
        points, full_range, full_range, epsilon_squared=0.2
    )
    actual = sorted((left.start // 512, right.start // 512) for left, right in pairs)
    assert actual == [
        (left, right) for left in range(64) for right in (left, left + 1) if right < 64
    ]


@pytest.mark.parametrize("dimensions", [4, 65, 1536])
def test_candidate_filter_keeps_pair_exactly_at_threshold(dimensions):
    for pair in np.random.default_rng(0).uniform(size=(300, 2, dimensions)):
        pair[1, dimensions // 2 :] = pair[0, dimensions // 2 :]
        unit_vectors = pair / np.linalg.norm(pair, axis=1, keepdims=True)
        interval_pairs = [(slice(0, 1), slice(1, 2))]
        assert list(
            grid_join.filter_candidate_vectors(
                unit_vectors, interval_pairs, float(unit_vectors[0] @ unit_vectors[1])
            )
        )


def test_candidate_filter_prunes_dissimilar_vectors():
    vectors = np.random.default_rng(0).normal(size=(500, 256))
    vectors[400] = vectors[7]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    [(left, right)] = grid_join.filter_candidate_vectors(
        unit_vectors, [(slice(0, 500),) * 2], 0.9
    )
    assert left.tolist() == right.tolist() == [7, 400]


def test_prunes_distant_block_pairs(spark):
    block = F.col("id")
    bounding_boxes = (
        spark.range(300)
        .select(block, block * 1.0, block + 0.9)
        .toDF("block", "low0", "high0")
    )
    actual = collect_sorted_rows(
        grid_join.candidate_block_pairs(
            bounding_boxes, 300, dimensions=1, epsilon_squared=0.2
        )
    )
    assert actual == [
        (left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]
