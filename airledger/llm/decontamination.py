"""Benchmark contamination detection using size-partitioned MinHash and exact verification.

Containment is the fraction of an item's word shingles that occur in a document. The measure is
asymmetric because Jaccard similarity would miss a short item in a long document. An item's
signature is its k smallest shingle hashes. A document's sketch is all of its hashes up to the
maximum in any signature, so it grows with the document and retains every signature hash it has.

Items are bucketed by size into powers of two. Each bucket's k is slightly larger than the number of
shingles a match may be missing from its largest item. A contained item therefore always overlaps
the sketch, and there are no false negatives. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.corpus import document_key, filter_by_key, read_corpus
from airledger.operators.joins import broadcast_if_small, broadcast_or_salted_join
from airledger.storage import materialize_and_count

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Match only on letters and digits, since copies of an item vary in case, punctuation and layout.
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Texts that may exceed this word count are shingled in overlapping passages to bound memory.
_PASSAGE_WORDS = 100_000
# Minimum signature hashes a candidate must match, unless the item has fewer.
_MIN_SIGNATURE_HITS = 2
# Shingles shared by more items than this are boilerplate, used in signatures only as a last resort.
_COMMON_SHINGLE_THRESHOLD = 16


def find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return each (`doc_id`, `item_id`) pair whose `containment` is at least `min_containment`.

    Containment is `shared_shingles` / `item_shingles`, counting distinct shingles. The output also
    includes the document `key`. Items shorter than one shingle must match in full, so filter out
    trivial items such as "yes" first. Texts that are null or have no words never match, duplicate
    rows are reported once, null IDs are preserved, and other columns are ignored. Texts are not
    truncated. The result is empty if either input is empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        F.size("words") > 0
    )
    items, item_count = materialize_and_count(
        items.withColumn("item", F.xxhash64("words")).distinct(), "items"
    )
    index, index_size = materialize_and_count(
        _build_shingle_index(items, shingle_words, min_containment), "item-index"
    )
    signatures = index.filter("in_signature")
    widths, max_hash = signatures.select(
        F.collect_set("width"), F.max("shingle")
    ).first()

    def shingle_documents(df: DataFrame) -> DataFrame:
        passthrough_cols = ["key", "most_words"]
        tokenized = _split_passages(df, shingle_words).select(
            *passthrough_cols, _tokenize().alias("words")
        )
        return _hash_shingles(tokenized, passthrough_cols, widths or [shingle_words])

    sketches = shingle_documents(documents).filter(F.col("shingle") <= max_hash)
    signature_lookup = signatures.select("shingle", "item", "least_words", "least_hits")
    candidates, candidate_count = materialize_and_count(
        broadcast_or_salted_join(
            sketches, signature_lookup, index_size, ["shingle"], "key", "inner"
        )
        .filter("most_words >= least_words")
        .groupBy("key", "item", "least_hits")
        .agg(F.count_distinct("shingle").alias("hits"))
        .filter("hits >= least_hits")
        .select("key", "item"),
        "candidates",
    )

    candidate_shingles = shingle_documents(
        filter_by_key(documents, candidates, candidate_count, keep=True)
    )
    full_index = index.select("shingle", "item", "item_shingles", "least_shared")
    verified = (
        broadcast_or_salted_join(
            candidate_shingles, full_index, index_size, ["shingle"], "key", "inner"
        )
        .join(
            broadcast_if_small(candidates, candidate_count),
            ["key", "item"],
            "left_semi",
        )
        .groupBy("key", "item", "item_shingles", "least_shared")
        .agg(F.count_distinct("shingle").alias("shared_shingles"))
        .filter("shared_shingles >= least_shared")
    )
    matches = broadcast_or_salted_join(
        verified, items.drop("words"), item_count, ["item"], "key", "inner"
    )
    return matches.selectExpr(
        "key.doc_id",
        "item_id",
        "shared_shingles / item_shingles AS containment",
        "shared_shingles",
        "item_shingles",
        "key",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the documents matched by `find_contained_items`, leaving other rows unchanged."""
    matches = find_contained_items(documents, benchmark, shingle_words, min_containment)
    contaminated, count = materialize_and_count(
        matches.select("key").distinct(), "contaminated"
    )
    return filter_by_key(documents, contaminated, count, keep=False)


def _split_passages(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Split each `text` into overlapping passages that preserve all of its shingles.

    `most_words` is an upper bound on the word count of the full text.
    """
    text = F.col("text").cast("string")
    word_pattern = f"(?:[^{_WORD_CHARS}]*+[{_WORD_CHARS}]++)"
    overlap_pattern = f"{word_pattern}{{1,{_PASSAGE_WORDS + shingle_words - 1}}}+"
    passage_pattern = rf"\G(?=({overlap_pattern})){word_pattern}{{1,{_PASSAGE_WORDS}}}+"
    max_words = (F.octet_length(text) + 1) / 2
    passages = F.when(
        max_words > _PASSAGE_WORDS, F.regexp_extract_all(text, F.lit(passage_pattern))
    )
    # Explode in a separate select, or Spark recomputes the full text's hash and length per passage.
    keyed = documents.select(
        document_key(documents), max_words, passages.otherwise(F.array(text))
    )
    return keyed.toDF("key", "most_words", "parts").select(
        "key", "most_words", F.explode_outer("parts").alias("text")
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(f"[{_WORD_CHARS}]+"), 0
    )


def _hash_shingles(
    tokenized: DataFrame, passthrough_cols: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Hash the n-gram of each width at every `start` in `words`, truncated at the end of the text."""
    shifted = [
        F.slice("words", offset + 1, F.col("word_count")).alias(f"word{offset}")
        for offset in range(max(widths))
    ]
    ngrams = tokenized.withColumn("word_count", F.array_size("words")).select(
        *passthrough_cols,
        "word_count",
        F.posexplode(F.arrays_zip(*shifted)).alias("start", "run"),
    )
    hashes = [F.xxhash64(*(f"run.word{i}" for i in range(width))) for width in widths]
    shingle = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    return ngrams.select(
        *passthrough_cols, "word_count", "start", shingle.alias("shingle")
    )


def _build_shingle_index(
    items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return distinct (`item`, `shingle`) rows with an `in_signature` flag and match thresholds.

    `least_shared` is the minimum overlap with all of the item's shingles, and `least_hits` with its
    signature. `least_words` is the minimum document length to contain any item in its size bucket.
    """

    def min_overlap(size: Column) -> Column:
        return F.greatest(F.ceil(size * min_containment - 1e-9), F.lit(1))

    shingles = (
        _hash_shingles(items, ["item"], [shingle_words])
        .filter(f"start = 0 OR start + {shingle_words} <= word_count")
        .selectExpr("item", "shingle", f"least(word_count, {shingle_words}) AS width")
        .distinct()
    )
    common_shingles = (
        shingles.groupBy("shingle")
        .count()
        .filter(F.col("count") > _COMMON_SHINGLE_THRESHOLD)
    )
    item_window = Window.partitionBy("item")
    ranked = shingles.join(common_shingles, "shingle", "left").withColumns(
        {
            "item_shingles": F.count("*").over(item_window),
            "rank": F.row_number().over(
                item_window.orderBy(F.asc_nulls_first("count"), "shingle")
            ),
        }
    )
    size = F.col("item_shingles")
    bucket_max = F.pow(2, F.ceil(F.log2(size)))
    signature_size = F.least(
        bucket_max - min_overlap(bucket_max) + _MIN_SIGNATURE_HITS, size
    ).cast("long")
    return ranked.select(
        "item",
        "shingle",
        "width",
        "item_shingles",
        (F.col("rank") <= signature_size).alias("in_signature"),
        min_overlap(size).alias("least_shared"),
        (signature_size - size + min_overlap(size)).alias("least_hits"),
        min_overlap(bucket_max / 2).alias("least_words"),
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the benchmark items found in each document, with their containment scores."""
    documents, benchmark = (
        read_corpus(spark, corpus, name) for name in ("documents", "benchmark")
    )
    return find_contained_items(documents, benchmark).drop("key")
