from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airledger.llm import mixing
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import table, write_corpus


def compute_reference_targets(sizes: dict, weights: dict, budget: float = 1.0) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        size_per_weight = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: size_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, tmp_path):
    doc_counts = {
        "": 900,
        "B": 300,
        "a": 2,
        "b": 50,
        "c": 110,
        "\uffff": 200,
        "😀": 99,
        None: 300,
    }
    rows = [
        (" a\tb\u00a0c\n" * (n % 17), None, source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [(None, None, "0"), (" ", None, "0"), ("word " * 4000, None, "")]
    corpus = write_corpus(tmp_path, documents=[(n, *row) for n, row in enumerate(rows)])
    actual = mixing.source_mix(spark, corpus).orderBy("doc_id").collect()

    word_counts = [len((text or "").encode().split()) for text, *_ in rows]
    assert [row.size for row in actual] == word_counts
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in actual:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sources = [*sorted(source_sizes.keys() - {None}), None]
    targets = compute_reference_targets(
        source_sizes, {source: 1 + n % 3 for n, source in enumerate(sources)}
    )
    for row in actual:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= (2000 if source == "" else 16)


def test_thresholds_match_full_sort_and_copies_are_monotonic_in_budget(spark):
    doc_sizes = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 9 = 0, 'small', 'hot') AS source", "1 + id % 7 AS size"
    )
    weights = {"hot": 3.0, "small": 2.0}
    budgets = [0.01, 0.3, 0.3001, 1.5]
    weights_df = spark.createDataFrame(
        [*weights.items()], "source string, weight double"
    )
    copies_df = mixing.count_copies(
        doc_sizes, mixing.plan_mix(doc_sizes, weights_df, budgets)
    )
    copies_pdf = (
        copies_df.select("row.*", "budget", "copies")
        .select("*", mixing._sample_hash())
        .toPandas()
    )

    copies_by_doc = defaultdict(list)
    source_sizes = dict(
        collect_sorted_rows(doc_sizes.groupBy("source").agg(F.sum("size")))
    )
    for (budget, source), group in copies_pdf.sort_values("draw").groupby(
        ["budget", "source"]
    ):
        full_epochs, remainder = divmod(
            compute_reference_targets(source_sizes, weights, budget)[source],
            source_sizes[source],
        )
        assert (
            group["copies"]
            == full_epochs + (group["size"].cumsum() - group["size"] / 2 <= remainder)
        ).all()
        for doc_id, count in zip(group["doc_id"], group["copies"]):
            copies_by_doc[doc_id].append(count)
    assert all(
        len(counts) == 4 and counts == sorted(counts)
        for counts in copies_by_doc.values()
    )


def test_sample_mix_replicates_full_rows_per_epoch(spark):
    rows = [
        (None, "a b", None, None),
        *[(1, "a", None, "x")] * 2,
        (2, "a " * 50, None, "unwanted"),
    ]
    documents = table(spark, "documents", rows).withColumn("epoch", F.lit("?"))
    weights_df = spark.createDataFrame(
        [(None, 1), ("x", 1)], "source string, weight int"
    )
    mixed_df = mixing.sample_mix(
        documents, mixing.plan_mix(mixing.document_sizes(documents), weights_df)
    )
    assert mixed_df.columns == documents.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "epoch"),
        [(n, epoch) for n in (None, 1, 1) for epoch in (1, 2, 3)],
    )
