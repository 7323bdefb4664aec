"""Tests for secret scanning. All passwords, keys and tokens here are fake."""

import hashlib
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest

from airledger.llm import randomness, secret_scan
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import SYLLABLES, prose, table, write_corpus

FAKE_SECRET = "q7Zk2VxW9bTn4LmC8yHd3RfJ6sGp0EuA"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_match_reference_regex_search(spark, tmp_path):
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "to\u212aen",
        "=",
        " : ",
        "='",
        '"',
    ]
    fragments += [
        " ",
        "\n",
        "é😀",
        "abc",
        "hunter2",
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "f" * 23,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [None, f"{prose(1, 200_000)} token={'0f' * 12}"]
    expected = []
    for doc_id, spans in enumerate(find_reference_spans(text or "") for text in texts):
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (serialized.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )

    corpus = write_corpus(tmp_path, documents=list(enumerate(texts)))
    actual = [
        (
            *row,
            ",".join(
                span for span in spans.split(",") if not span.startswith("random")
            ),
        )
        for *row, spans, _ in collect_sorted_rows(
            secret_scan.document_secrets(spark, corpus)
        )
    ]
    assert actual == expected


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    spans_by_text = {
        "😀 Password: 'hunter2'": "assign:2:20",
        "password = short": "",
        f"token={'0' * 24}": "assign:0:30,hex:6:30",
    }
    corpus = write_corpus(tmp_path, documents=list(enumerate(spans_by_text)))
    actual = secret_scan.document_secrets(spark, corpus).select("spans", "base_sha256")
    assert_rows_equal(
        actual,
        [(x, hashlib.sha256(x.encode()).hexdigest()) for x in spans_by_text.values()],
    )


def test_detects_and_redacts_random_tokens(spark):
    cases = {
        f"é😀 {FAKE_SECRET}.": "é😀 [REDACTED].",
        f"see example.com/the/shared/notes/for/the/team/{FAKE_SECRET}/edit": (
            "see example.com/the/shared/notes/for/the/team/[REDACTED]/edit"
        ),
        f"token = '{'9c' * 20}', secret: {FAKE_SECRET}": "token = '[REDACTED]', secret: [REDACTED]",
        **{text: text for text in (None, "", prose(1), "token = '[REDACTED]'")},
    }
    documents = table(
        spark, "documents", [(None, text, "aa", "s", -1) for text in [*cases] * 2]
    )
    redacted_df = secret_scan.redact_secrets(documents)
    assert redacted_df.dtypes == documents.dtypes
    expected = [
        (redacted, -1 if redacted == text else len(redacted))
        for text, redacted in cases.items()
    ]
    assert_rows_equal(redacted_df.select("text", "n_chars"), expected * 2)

    documents = table(
        spark, "documents", [(1, f"😀 {FAKE_SECRET} secret={FAKE_SECRET}")]
    )
    [(_, spans)] = secret_scan.find_secrets(documents).collect()
    assert list(map(tuple, spans)) == [("random", 2, 34), ("assign", 42, 74)]
    assert (
        collect_sorted_rows(secret_scan.find_secrets(table(spark, "documents", [])))
        == []
    )


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (digits + "ABCDEF", 32),
        (ascii_uppercase + "234567", 32),
        (ascii_letters + digits, 24),
        (ascii_letters + digits + "+/", 40),
        (ascii_letters + digits + "-_", 2000),
    ],
)
def test_detects_random_keys_with_high_recall(alphabet, length):
    rng = random.Random(length)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(400)]
    assert sum(
        len(randomness.find_random_tokens([key], 0.01)) for key in keys
    ) >= 0.95 * len(keys)


def test_long_words_cause_few_false_positives_and_do_not_mask_keys():
    rng = random.Random(0)
    words = [
        "".join(rng.choices(SYLLABLES["aa"], k=rng.randint(10, 20)))
        for _ in range(3000)
    ]
    assert sum(
        len(randomness.find_random_tokens([word], 0.01)) for word in words
    ) < 0.01 * len(words)
    assert randomness.find_random_tokens([*words, FAKE_SECRET], 0.01) == {
        FAKE_SECRET: "base62"
    }


@pytest.mark.parametrize(
    "token",
    [
        "counterrevolutionaries",
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
        "src/main/resources/Version2/settings",
        "40718293650918273645091827",
        "DEADBEEF" * 4,
        "A" * 40,
        ascii_letters + digits,
    ],
)
def test_ignores_ordinary_and_patterned_tokens(token):
    assert randomness.find_random_tokens([token], 0.01) == {}


@pytest.mark.parametrize(
    ("token", "failing"),
    [
        ("aZ3kaZk33aZkZ3ak3kZa" * 2, 0),
        ("etaoinshrETAOINSHR" * 2, 1),
        ("".join(sorted(FAKE_SECRET, key=str.islower)), 2),
        ("".join(sorted(FAKE_SECRET, key=(digits + ascii_letters).index)), 3),
    ],
)
def test_each_randomness_test_rejects_its_target_pattern(token, failing):
    encoding = randomness.infer_encoding(FAKE_SECRET)
    assert randomness.run_randomness_tests(token, encoding)[failing] < 1e-4


def test_benjamini_hochberg_uses_step_up_procedure():
    p_values = {"a": 0.02, "b": 0.024, "c": 0.04, "d": 0.9}
    assert randomness.benjamini_hochberg(p_values, 0.05) == ["a", "b"]
    assert (
        randomness.benjamini_hochberg(p_values, 0.01)
        == randomness.benjamini_hochberg({}, 0.05)
        == []
    )
