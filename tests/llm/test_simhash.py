import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import bk_trees, simhash
from airledger.operators import joins
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.made_up import prose, table, write_corpus


def compute_reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def build_hamming_adjacency_matrix(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def generate_similar_fingerprints(count: int, seed: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few bits of previously generated ones."""
    rng = np.random.default_rng(seed)
    fingerprints = rng.integers(0, 2**64, 3, np.uint64).tolist()
    while len(fingerprints) < count:
        bits_to_flip = rng.choice(64, rng.integers(1, 6), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "oNE",
        "two words",
        "É a\u00a0b\x0bc",
        "é a\u00a0b c",
    ]
    texts += ["a b c d", "a a a a a b", prose(0, 250_000)]
    texts += [
        prose(seed, 400 + extra)
        for seed in range(1, 9)
        for extra in (0, 0, 1, 3, 8, 20, 60)
    ]
    fingerprints = np.array(
        [compute_reference_fingerprint(text) for text in texts], np.uint64
    )
    component_ids = find_connected_components(
        build_hamming_adjacency_matrix(fingerprints, 3)
    )
    assert len(set(fingerprints)) > len(set(component_ids)) > 16

    corpus = write_corpus(tmp_path, documents=list(enumerate(texts)))
    assert_rows_equal(
        simhash.simhash_components(spark, corpus),
        [
            (n, f"{fingerprints[n]:016x}", component_ids[n], component_ids[n] == n)
            for n in range(len(texts))
        ],
    )


@pytest.mark.parametrize(("radius", "may_broadcast"), [(3, True), (2, False)])
def test_sharded_buckets_preserve_connected_components(
    spark, monkeypatch, radius, may_broadcast
):
    if not may_broadcast:
        monkeypatch.setattr(bk_trees, "BROADCAST_NODE_LIMIT", 0)
    fingerprints = generate_similar_fingerprints(700, radius)
    signed_values = fingerprints.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [[value] for value in signed_values], "fingerprint long"
    )
    adjacency = np.zeros((len(signed_values), len(signed_values)), bool)
    for source, target in bk_trees.find_hamming_edges(
        fingerprints_df, radius, shard_size=8
    ).collect():
        adjacency[signed_values.index(source), signed_values.index(target)] = True
    assert find_connected_components(
        adjacency | adjacency.T
    ) == find_connected_components(build_hamming_adjacency_matrix(fingerprints, radius))


@given(seed=st.integers(0, 10**6), radius=st.integers(0, 64))
@settings(max_examples=60, deadline=None, database=None)
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(seed, radius):
    nodes = generate_similar_fingerprints(120, seed)
    roots = np.zeros(len(nodes), np.int64)
    slots = bk_trees.insert_nodes(nodes, roots)
    parents, distances = np.divmod(slots, 65)
    assert len(set(slots)) == len(slots)
    assert (np.bitwise_count(nodes ^ nodes[parents]) == distances).all()

    match_counts = np.zeros((len(nodes), len(nodes)), int)
    for probe, node in bk_trees.search(nodes, roots, slots, nodes, roots, radius):
        np.add.at(match_counts, (probe, node), 1)
    assert (match_counts == build_hamming_adjacency_matrix(nodes, radius)).all()


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    text_a = prose(1, 900)
    near_duplicate_a = prose(1, 901)
    text_b = prose(2)
    text_c = prose(3)
    text_d = prose(4)
    rows = [
        (5, text_a),
        (3, near_duplicate_a),
        (3, near_duplicate_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_d),
    ]
    documents = table(spark, "documents", [*rows, (8, None), (9, "")])
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected = [
        (3, near_duplicate_a),
        (3, text_b),
        (None, text_c),
        (None, text_d),
        (8, None),
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(
            simhash.find_near_duplicate_groups(table(spark, "documents", []))
        )
        == []
    )
