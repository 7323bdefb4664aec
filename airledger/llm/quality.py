"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. It has about 5,000 parameters and
is serialized with each task, so documents are scored in full without a shuffle.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.byte_network import Network, fit
from airledger.llm.corpus import read_corpus, utf8_bytes
from airledger.llm.training import is_holdout, sample_per_class
from airledger.storage import materialize

MIN_SCORE = 0.7


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 2000,
    bytes_per_label: int = 16 << 20,
    steps: int = 500,
    seed: int = 0,
) -> Network:
    """Train a classifier to predict the binary `quality` label from document `text` alone.

    Collects a deterministic random sample of untruncated texts for each label, limited by
    `documents_per_label` and `bytes_per_label`. The bias is then corrected to match the class
    priors of the full label set. Null ids, labels other than 0 or 1 (including null) and labels
    without a document are excluded. Unless both classes are present, the model predicts the
    smoothed base rate for every text.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        sample_per_class(matched_labels, "quality", documents_per_label)
    )
    texts = documents.select("doc_id", utf8_bytes(F.col("text")).alias("text"))
    examples = materialize(
        texts.join(sampled_labels, "doc_id").distinct(), "quality-sample"
    )
    size_bytes = F.length("text") + 1
    cumulative_bytes = F.sum(size_bytes).over(
        Window.partitionBy("quality").orderBy("turn", "text")
    )
    eligible = examples.filter(size_bytes <= bytes_per_label).withColumn(
        "so_far", cumulative_bytes
    )
    sample = (
        eligible.filter(F.col("so_far") <= bytes_per_label).toArrow().sort_by("so_far")
    )

    texts_by_label, class_sizes = ([], []), [0, 0]
    for example in sample.to_pylist():
        texts_by_label[int(example["quality"])].append(example["text"])
        class_sizes[int(example["quality"])] = example["class_size"]
    network = fit(*texts_by_label, steps, seed)
    return network._replace(
        bias=network.bias + math.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
    )


def quality_score(text: Column, model: Network) -> Column:
    """Return the probability that the full text has quality 1. Null text is scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities((text.as_py() for text in texts), len(texts))
        )

    return score(utf8_bytes(text))


def score_quality(
    documents: DataFrame, model: Network, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= min_score`) for each row.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no
    rows.
    """
    scored = documents.select(
        "doc_id", quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Score all documents with a model trained without the 25% `held_out` split."""
    documents, labels = (
        read_corpus(spark, corpus, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        documents, train_quality_model(documents, labels.filter(~is_holdout()))
    )
    return scored.select("doc_id", is_holdout(), "score", "predicted")
