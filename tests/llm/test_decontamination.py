import random
import re

import pytest

from airledger.llm import decontamination
from airledger.operators import joins
from airledger.portable_sql import portable_sql
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import prose, table, write_corpus


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"\w+", text.lower())
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize(("threshold", "broadcast_limit"), [(0.8, 10**6), (0.5, 0)])
def test_containment_search_matches_brute_force(
    spark, monkeypatch, threshold, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    monkeypatch.setattr(decontamination, "_PASSAGE_WORDS", 90)
    rng = random.Random(0)
    boilerplate = "Which of the following is true of "
    items = [boilerplate * (n % 2) + prose(n, 5 + n * n // 8) for n in range(48)]
    texts = [
        f"{prose(90, 30_000)} {items[2].upper()} {prose(91, 30_000)}",
        "\n".join(items),
    ]
    for n in range(300):
        words = rng.choice(items).split()
        prefix = words[: round(len(words) * rng.uniform(threshold - 0.1, 1))]
        texts.append(
            " ".join(
                [boilerplate, prose(100 + n), *prefix, *prefix[:9], prose(500 + n)]
            )
        )

    benchmark_shingles = [shingles(item) for item in items]
    overlaps = (
        (doc_id, item_id, len(doc & item) / len(item), len(doc & item), len(item))
        for doc_id, doc in enumerate(map(shingles, texts))
        for item_id, item in enumerate(benchmark_shingles)
    )
    expected = [overlap for overlap in overlaps if overlap[2] >= threshold]
    assert any(overlap[2] == threshold for overlap in expected)

    documents = table(spark, "documents", list(enumerate(texts)))
    benchmark = table(spark, "benchmark", list(enumerate(items)))
    actual = decontamination.find_contained_items(
        documents, benchmark, min_containment=threshold
    )
    assert_rows_equal(actual.drop("key"), expected)


BENCHMARK_ITEM = prose(1, 20)
EDGE_CASE_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, BENCHMARK_ITEM),
    (None, "Ça va"),
    (4, None),
    (5, " ?! "),
    (6, "x y z"),
]
EDGE_CASE_DOCUMENTS = [
    *[(1, BENCHMARK_ITEM)] * 2,
    (2, None),
    (3, ""),
    (None, "ça, VA!"),
    (None, "va ça"),
    (4, "x y"),
    (5, "w x y z w w w"),
]


def test_benchmark_leaks_handles_edge_case_rows(spark, tmp_path):
    corpus = write_corpus(
        tmp_path, documents=EDGE_CASE_DOCUMENTS, benchmark=EDGE_CASE_ITEMS
    )
    actual = decontamination.benchmark_leaks(spark, corpus).cache()
    assert collect_sorted_rows(actual, "doc_id", "item_id") == [
        (None, None),
        (1, 1),
        (1, 2),
        (5, 6),
    ]
    assert_matches_sql(actual, portable_sql("benchmark_leaks"), corpus)


@pytest.mark.parametrize(
    ("items", "clean"),
    [
        (EDGE_CASE_ITEMS, [(2, None), (3, ""), (None, "va ça"), (4, "x y")]),
        ([], EDGE_CASE_DOCUMENTS),
    ],
)
def test_drop_contaminated_preserves_clean_documents(spark, items, clean):
    documents = table(spark, "documents", EDGE_CASE_DOCUMENTS)
    actual = decontamination.drop_contaminated(
        documents, table(spark, "benchmark", items)
    )
    assert actual.columns == documents.columns
    assert_rows_equal(actual.select("doc_id", "text"), clean)


def test_benchmark_leaks_matches_reference_sql(spark, typical_snapshot):
    actual = decontamination.benchmark_leaks(spark, typical_snapshot)
    assert_matches_sql(actual, portable_sql("benchmark_leaks"), typical_snapshot)
