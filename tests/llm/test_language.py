import base64
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.llm import language
from airledger.llm.corpus import read_corpus
from airledger.llm.segmentation import Lattice, Vocabulary
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import SYLLABLES, prose, table

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbbb"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_matches = (
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    )
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@given(st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=6))
@settings(max_examples=100, deadline=None, database=None)
def test_lattice_marginalizes_over_all_segmentations(words):
    vocabulary = Vocabulary.of(PIECES)
    piece_probs = np.random.default_rng(0).uniform(0.01, 0.3, vocabulary.size)
    likelihoods = []
    expected_counts = np.zeros(vocabulary.size)
    for count, word in enumerate(words, 1):
        segmentations = [
            (Counter(piece_ids), math.prod(piece_probs[piece_ids]))
            for piece_ids in enumerate_segmentations(word.encode())
        ]
        likelihoods.append(sum(prob for _, prob in segmentations))
        for piece_counts, prob in segmentations:
            expected_counts[list(piece_counts)] += (
                np.array([*piece_counts.values()]) * count * prob / likelihoods[-1]
            )

    lattice = Lattice(vocabulary, pa.array(["skipped", *words])[1:])
    assert np.allclose(
        lattice.log_likelihoods(np.log(piece_probs)), np.log(likelihoods)
    )
    assert np.allclose(
        lattice.expected_pieces(np.log(piece_probs), np.arange(len(words)) + 1),
        expected_counts,
    )


@pytest.fixture(scope="module")
def vocabulary_path(tmp_path_factory) -> str:
    pieces = [
        prefix + piece
        for syllables in SYLLABLES.values()
        for piece in syllables
        for prefix in ("", " ")
    ]
    lines = (
        b"%s %d" % (base64.b64encode(piece.encode()), n)
        for n, piece in enumerate(pieces)
    )
    path = tmp_path_factory.mktemp("vocabulary") / "made_up.tiktoken"
    path.write_bytes(b"\n".join(lines))
    return str(path)


@pytest.fixture(scope="module")
def model(spark, vocabulary_path):
    rows = [(n, prose(n, 40, lang), lang) for n, lang in enumerate([*SYLLABLES] * 20)]
    rows += [
        rows[0],
        (70, None, "aa"),
        (71, prose(1), None),
        (None, "x", "bb"),
        (72, "x", "und"),
    ]
    documents = table(spark, "documents", rows)
    return language.train_language_model(
        documents, vocabulary_path, documents_per_language=12
    )


def test_model_has_normalized_distribution_per_language(model):
    assert model.languages == tuple(SYLLABLES)
    assert np.allclose(np.exp(model.log_probabilities).sum(0), 1, atol=1e-4)


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    cases = [
        (prose(100 + n, 5, lang), lang) for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3_4 😀", "\u0301")]
    cases += [
        (prose(1, 9, "cc").upper(), "cc"),
        ("(1)strung", "bb"),
        ("kari" * 5000, "aa"),
    ]
    cases += [(f"{prose(2, 150_000, 'aa')} {prose(3, 400_000, 'bb')}", "bb")]
    rows = [(n, text, "cc") for n, (text, _) in enumerate(cases)]

    actual = collect_sorted_rows(
        language.identify_languages(table(spark, "documents", rows), model)
    )
    assert [lang for _, lang, _ in actual] == [lang for _, lang in cases]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )


def test_filter_drops_only_documents_with_unidentified_language(spark, model):
    valid_rows = [(1, prose(1)), (1, prose(1)), (None, prose(2, 9, "cc"))]
    documents = table(
        spark,
        "documents",
        [*valid_rows, (2, None), (3, "1 2 3"), (4, "山水 日月火" * 9)],
    )
    actual = language.filter_identified_documents(documents, model)
    assert actual.columns == documents.columns
    assert_rows_equal(actual.select("doc_id", "text"), valid_rows)


def test_language_is_undetermined_without_training_labels(spark, vocabulary_path):
    documents = table(spark, "documents", [(1, "text"), (2, "12")])
    model = language.train_language_model(documents, vocabulary_path)
    assert collect_sorted_rows(language.identify_languages(documents, model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted_rows(
        language.filter_identified_documents(documents, model), "doc_id"
    ) == [(1,)]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary"
)
def test_held_out_accuracy_exceeds_threshold(spark, typical_snapshot):
    predictions = language.document_languages(spark, typical_snapshot).filter(
        "held_out"
    )
    joined_df = predictions.join(
        read_corpus(spark, typical_snapshot, "documents"), "doc_id"
    )
    total, correct = joined_df.select(
        F.count("*"), F.expr("count_if(lang = lang_pred)")
    ).first()
    assert total > 200 and correct / total > 0.98
