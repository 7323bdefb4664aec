"""Corpus table layout and helpers shared by the corpus operators.

A corpus is a directory with a `<table>.parquet` for each of the following tables that a job needs:

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id`, `quality` (1 good, 0 poor), for a subset of the documents
- `benchmark`: `item_id`, `text`, the test items that must be excluded from training data
- `pages`: `page_id`, `url`, `html`
- `files`: `doc_id`, `path`, `text`, for documents in a directory tree, such as source code
- `embeddings`: `vec_id`, `embedding`
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.joins import broadcast_if_small

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def read_corpus(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def utf8_bytes(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def split_passages(text: bytes, target_bytes: int = 1 << 20) -> Iterator[bytes]:
    """Split `text` at whitespace into passages of about `target_bytes` to bound task memory."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + target_bytes)
        end = separator.start() if separator else len(text)
        yield text[start:end]
        start = end


def document_key(documents: DataFrame) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate IDs.

    Keys sort by `doc_id`, nulls last.
    """
    return F.struct(
        documents["doc_id"].isNull().alias("unnumbered"),
        documents["doc_id"].alias("doc_id"),
        F.xxhash64(documents["text"]).alias("text_hash"),
    )


def filter_by_key(
    documents: DataFrame, keys_df: DataFrame, key_count: int, keep: bool
) -> DataFrame:
    """Keep the documents whose `key` is in `keys_df`, or drop them if `keep` is false.

    `key_count` is an upper bound on the rows in `keys_df`, used to decide whether to broadcast it.
    """
    keys = broadcast_if_small(keys_df.select("key"), key_count)
    join_condition = document_key(documents) == keys["key"]
    return documents.join(keys, join_condition, "left_semi" if keep else "left_anti")
