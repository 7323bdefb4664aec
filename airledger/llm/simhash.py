"""Detect near-duplicate documents by the Hamming distance between 64-bit SimHash fingerprints.

Texts are read once and hashed without a shuffle. Later stages work on distinct fingerprints, so
exact duplicates add no matching cost.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.bk_trees import find_hamming_edges
from airledger.llm.corpus import (
    document_key,
    filter_by_key,
    split_passages,
    read_corpus,
    utf8_bytes,
)
from airledger.llm.groups import label_connected_components
from airledger.operators.joins import salted_join
from airledger.storage import materialize, materialize_and_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed long.

    ASCII letters are lowercased, and each shingle of `shingle_words` words is joined by spaces and
    hashed with XXH64, including duplicates. A bit is set if it is set in more than half the hashes.
    Shorter texts form a single shingle, and null texts or texts with no words hash to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash_from_shingles(_iter_shingles(text.as_py(), shingle_words))
            for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(utf8_bytes(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint`, `component_id`, `kept` flag and `key`.

    Documents share an edge if their fingerprints differ in at most `max_distance` bits. Each
    connected component is labelled with its smallest id, and that document is marked `kept`. All
    texts with no words share a component. Duplicate rows are preserved, null ids sort last, other
    columns are ignored, and empty input returns no rows.
    """
    fingerprint = compute_simhash(F.col("text"), shingle_words).alias("node")
    hashed = materialize(
        documents.select(document_key(documents).alias("key"), fingerprint),
        "fingerprints",
    )
    nodes = materialize(
        hashed.groupBy("node").agg(F.min("key").alias("label")), "fingerprints"
    )
    edges = find_hamming_edges(nodes.selectExpr("node AS fingerprint"), max_distance)
    components = label_connected_components(nodes, edges).select("node", "smallest")
    return salted_join(hashed, components, ["node"], "key").selectExpr(
        "key.doc_id",
        "node AS fingerprint",
        "smallest.doc_id AS component_id",
        "key = smallest AS kept",
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    key_counts = groups.groupBy("key", "kept").count()
    duplicate_keys, count = materialize_and_count(
        key_counts.filter("NOT kept OR count > 1"), "near-duplicates"
    )
    unique_docs = filter_by_key(documents, duplicate_keys, count, keep=False)
    if duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    exact_duplicates = filter_by_key(
        documents, duplicate_keys.filter("kept"), count, keep=True
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield a batch of shingles per passage, including those that span passage boundaries."""
    overlap: list[bytes] = []
    is_short = True
    for passage in split_passages(text):
        words = overlap + passage.lower().split()
        if len(words) >= width:
            is_short = False
            yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        overlap = words[max(len(words) - width + 1, 0) :]
    if is_short and overlap:
        yield [b" ".join(overlap)]


def _simhash_from_shingles(shingle_batches: Iterator[Iterable[bytes]]) -> int:
    bit_counts, hash_count = np.zeros(64, np.int64), 0
    for shingles in shingle_batches:
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
        )
        hash_count += len(hashes)
    return int(np.packbits(2 * bit_counts > hash_count).view(np.int64)[0])


def simhash_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and near-duplicate group."""
    return find_near_duplicate_groups(
        read_corpus(spark, corpus, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )
