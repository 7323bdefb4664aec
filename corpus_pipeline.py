"""Five-stage pipeline that builds a training mix from raw documents.

    python corpus_pipeline.py CORPUS OUTPUT

Each stage takes the session, the previous stage's output, and the corpus directory. Its result is
materialized to shared storage, so losing an executor recomputes at most one stage. Every stage
processes texts of any length without truncation, returns no rows for empty input, and passes extra
columns through regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from airledger.llm.corpus import read_corpus
from airledger.llm.decontamination import drop_contaminated
from airledger.llm.language import filter_identified_documents, train_language_model
from airledger.llm.mixing import cyclic_weights, document_sizes, plan_mix, sample_mix
from airledger.llm.secret_scan import redact_secrets
from airledger.llm.simhash import drop_near_duplicates
from airledger.session import start_session
from airledger.storage import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and drop unidentified documents.

    A text is unidentified if it is null, has no letters, or no language reaches 50% probability.
    Rows with a null id or label are excluded from training but still scored. Duplicates are kept.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id per near-duplicate cluster.

    Exact duplicates collapse to one row, as do all texts that are null or have no words. Null ids
    sort last, and ties between different texts with the same id go to the smaller hash.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark.

    Each row is checked on its own text, even if its id is null or reused, so duplicates are kept or
    dropped together. Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret with a placeholder, keeping every document.

    Overlapping secrets share one placeholder, and `n_chars` is updated when the text changes. Null
    and empty texts are unchanged, and duplicate rows are preserved.
    """
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, using the input's total word count as the budget.

    Returns one row per document and `epoch`, replacing any existing `epoch` column. Null is treated
    as its own source, and null or empty texts count as zero words. Rows with the same id and source
    are sampled together.
    """
    sizes_df = document_sizes(docs)
    return sample_mix(docs, plan_mix(sizes_df, cyclic_weights(sizes_df)))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir` and return the training mix."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(start_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
