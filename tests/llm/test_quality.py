"""Tests for the quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm import byte_network, quality
from airledger.llm.corpus import read_corpus
from airledger.llm.training import sample_per_class
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import prose, table


def generate_low_quality_text(seed: int, word_count: int = 60) -> str:
    words = prose(seed, word_count).split()
    return " ".join(
        f"{word}$$$" if seed % 2 else f"{word} {word} {word}" for word in words
    )


def make_random_network() -> byte_network.Network:
    rng = np.random.default_rng(1)
    shapes = (param.shape for param in byte_network.init_network(rng))
    return byte_network.Network(*(rng.normal(0, 0.3, shape) for shape in shapes))


def test_gradient_matches_finite_differences():
    network = make_random_network()
    labels = np.array([0, 1, 1])
    texts = [
        generate_low_quality_text(2, 12).encode(),
        prose(1, 20, "cc").encode(),
        b"",
    ]
    chunks = [np.vstack(list(byte_network.iter_chunks(text))) for text in texts]
    text_indices = np.repeat(range(3), [len(text_chunks) for text_chunks in chunks])
    gradient = network.gradient(np.vstack(chunks), text_indices, labels)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts, 3))).mean()

    for name, param_grad in gradient._asdict().items():
        delta = np.random.default_rng(2).normal(0, 1e-7, param_grad.shape)
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert central_diff == pytest.approx((param_grad * delta).sum(), rel=1e-4)


@pytest.mark.parametrize("length", [0, 1, 62, 63, 70, 32_766, 32_770, 100_000])
def test_chunks_overlap_and_cover_every_byte(length):
    text = prose(1, 20_000).encode()[:length]
    chunks = np.vstack(list(byte_network.iter_chunks(text)))
    strides, overlaps = np.hsplit(chunks, [byte_network.CHUNK_STRIDE])
    assert strides[strides < 512].astype(np.uint8).tobytes() == b"\n" + text + b"\n"
    assert (overlaps[:-1] == strides[1:, : overlaps.shape[1]]).all()


def test_batch_scores_match_individual_scores():
    network = make_random_network()
    texts = [prose(n, 4**n).encode() for n in range(8)]
    individual_scores = [network.probabilities([text], 1)[0] for text in texts]
    assert np.allclose(network.probabilities(texts, len(texts)), individual_scores)


def test_trained_model_scores_full_text_of_unseen_documents(spark):
    rows = [
        (n, prose(n) if n % 3 else generate_low_quality_text(n)) for n in range(90)
    ] + [(90, None), (None, "text")]
    labels = [(n, int(n % 3 > 0)) for n in range(91)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    documents = table(spark, "documents", rows)
    model = quality.train_quality_model(
        documents, table(spark, "labels", labels), 25, steps=200
    )

    unseen_texts = [
        prose(100),
        prose(101, 200_000),
        generate_low_quality_text(102),
        generate_low_quality_text(103),
    ]
    unseen_texts += [
        f"{prose(104, 5000)} {generate_low_quality_text(105, 50_000)}",
        None,
        "",
        "",
    ]
    actual = collect_sorted_rows(
        quality.score_quality(
            table(spark, "documents", [*enumerate(unseen_texts)]), model
        )
    )
    assert [predicted for *_, predicted in actual[:5]] == [1, 1, 0, 0, 0]
    assert 0 <= actual[5][1] <= 1 and actual[5][1] == pytest.approx(
        actual[6][1], rel=1e-4
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    documents = table(spark, "documents", [(1, "one"), (2, "two")])
    model = quality.train_quality_model(documents, table(spark, "labels", labels))
    scored_df = quality.score_quality(documents, model)
    assert_rows_equal(scored_df.select(F.round("score", 5)), [[score]] * 2)
    assert (
        collect_sorted_rows(quality.score_quality(table(spark, "documents", []), model))
        == []
    )


def test_training_sample_is_capped_per_class_and_deterministic(spark):
    labels = spark.range(5000).selectExpr("id AS doc_id", "int(id >= 7) AS quality")
    sample = collect_sorted_rows(
        sample_per_class(labels, "quality", 20), "quality", "class_size", "doc_id"
    )
    assert [row[:2] for row in sample] == [(0, 7)] * 7 + [(1, 4993)] * 20
    repartitioned_sample = sample_per_class(labels.repartition(5), "quality", 20)
    assert (
        collect_sorted_rows(repartitioned_sample, "quality", "class_size", "doc_id")
        == sample
    )


def test_held_out_recall_exceeds_threshold_for_both_classes(spark, typical_snapshot):
    predictions = quality.document_quality(spark, typical_snapshot).filter("held_out")
    joined_df = predictions.join(
        read_corpus(spark, typical_snapshot, "labels"), "doc_id"
    )
    recalls = collect_sorted_rows(
        joined_df.groupBy("quality").agg(F.expr("avg(int(predicted = quality))"))
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)
