"""End-to-end corpus pipeline tests. The token in one document is a fake credential."""

import os

import pytest

import corpus_pipeline
from airledger.llm.corpus import read_corpus
from airledger.storage import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import prose, table, write_corpus

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary"
)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (n, prose(n, 80, lang), lang, lang) for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    clean_rows += [(30, prose(30, 100_000), None, None), (None, prose(31))]
    dropped_by_stage = {
        "language_id": [(40, None), (41, ""), (42, "1 2 3", "aa")],
        "simhash_near_dedup": [
            clean_rows[0],
            (50, clean_rows[1][1]),
            (51, prose(30, 100_001)),
        ],
        "benchmark_decontamination": [(60, f"{prose(60)} {prose(99, 20)} {prose(61)}")],
    }
    remaining_rows = [
        *clean_rows,
        (70, f"{prose(70)} token=made-up"),
        *sum(dropped_by_stage.values(), []),
    ]
    corpus = write_corpus(tmp_path, benchmark=[(0, prose(99, 20))])
    stage_df = input_df = table(spark, "documents", remaining_rows)

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage_df = materialize(stage(spark, stage_df, corpus), name)
        for row in dropped_by_stage.get(name, []):
            remaining_rows.remove(row)
        assert stage_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(stage_df, "doc_id") == collect_sorted_rows(
            table(spark, "documents", remaining_rows), "doc_id"
        )
    assert stage_df.filter("doc_id = 70").first().text.endswith("token=[REDACTED]")

    mixed_df = mix_stage(spark, stage_df, corpus).filter("source IS NOT NULL")
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == [
        (n, epoch) for n in range(30) for epoch in (1, 2, 3)
    ]


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    corpus = write_corpus(tmp_path, documents=[], benchmark=[(0, prose(1))])
    mixed_df = corpus_pipeline.run(spark, corpus)
    assert mixed_df.columns == [
        *read_corpus(spark, corpus, "documents").columns,
        "epoch",
    ]
    assert mixed_df.isEmpty()
