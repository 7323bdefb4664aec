"""Builders for small test corpora. All languages and texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ri mo tu sha ne lo pi".split(),
    "bb": "str ung ich ver zü gel öst ach".split(),
    "cc": "да ло ми ско при ен ов ть".split(),
}
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())},
    "files": {"doc_id": pa.int64(), "path": pa.string(), "text": pa.string()},
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """_salt basis block budget component_id content copies count draw embedding_id
    file fingerprint folder found held_out item kept key label lang_pred license node payload
    predicted quality row score secrets shingle size source_key target turn words""".split()


def prose(seed: int, words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        token + rng.choice(["", "", "", "", ",", "."]) for token in tokens
    ).capitalize()


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are null."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name: str, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(make_arrow_table(name, rows)).repartition(3)
    extra_columns = (
        column for column in CONFLICTING_COLUMN_NAMES if column not in SCHEMAS[name]
    )
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("?")))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
