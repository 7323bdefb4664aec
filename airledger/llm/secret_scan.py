"""Detect and redact credentials using known patterns and statistical randomness tests.

Each document is scanned independently and in full, so the job needs no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.corpus import read_corpus
from airledger.llm.randomness import find_random_tokens

FALSE_DISCOVERY_RATE = 0.01
PLACEHOLDER = "[REDACTED]"

# Per kind: a regex whose first group captures the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
_TOKEN_PART = re.compile(r"[A-Za-z0-9]{20,}")
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def secret_spans(
    text: Column,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_match: bool = False,
) -> Column:
    """Return an array of each secret's `kind`, `start` and `end`, by start and then pattern order.

    Offsets are zero-based code point indices, with an exclusive end. Matches of the same pattern
    never overlap, but matches of different patterns may. The kind `random` marks tokens of 20 or
    more characters that pass the randomness tests and are not contained in a pattern match; the
    false discovery rate is controlled per text. Null text yields an empty array.

    An assignment's span covers its value. With `whole_match` it starts at the name, e.g. `token`.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        results = _scan(texts, false_discovery_rate, whole_match)
        return pa.array([spans for _, spans in results], pa.list_(_SPAN))

    return scan(_valid_text(text))


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_match: bool = False,
) -> DataFrame:
    """Return `doc_id` and the `secrets` found by `secret_spans` for each row, including duplicates.

    Null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    secrets = secret_spans(F.col("text"), false_discovery_rate, whole_match)
    return documents.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    documents: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in `text` with one placeholder.

    Updates `n_chars`, if present, for redacted rows. All other values are unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        results = _scan(texts, false_discovery_rate)
        redacted_texts = [
            _redact_spans(text, spans, placeholder) if spans else None
            for text, spans in results
        ]
        return pa.array(redacted_texts, pa.string())

    redacted = redact(_valid_text(F.col("text")))
    updates = {"text": F.coalesce(redacted, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(F.length(redacted), "n_chars")
    return documents.withColumns(updates)


def _valid_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def _scan(
    texts: pa.Array, false_discovery_rate: float, whole_match: bool = False
) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its spans, prefiltering patterns with Arrow's faster regex matcher."""
    patterns = [*(pattern for pattern, _ in SECRET_PATTERNS.values()), _TOKEN_PATTERN]
    match_mask = np.column_stack(
        [pc.match_substring_regex(texts, pattern) for pattern in patterns]
    )
    for value, (*pattern_hits, has_token) in zip(texts, match_mask.tolist()):
        text = value.as_py() if has_token or any(pattern_hits) else ""
        spans = [
            Span(kind, *match.span(0 if whole_match else 1))
            for (kind, (pattern, min_length)), has_match in zip(
                SECRET_PATTERNS.items(), pattern_hits
            )
            if has_match
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        if has_token:
            spans += _find_random_spans(text, false_discovery_rate)
        yield text, list(
            _drop_nested_random_spans(sorted(spans, key=lambda span: span.start))
        )


def _find_random_spans(text: str, false_discovery_rate: float) -> list[Span]:
    """Find random tokens, also testing their long segments to catch keys embedded in paths."""
    candidates = []
    for match in re.finditer(_TOKEN_PATTERN, text):
        candidates.append((token := match[0].rstrip("="), match.span()))
        if not token.isalnum():
            candidates += [
                (x[0], x.span()) for x in _TOKEN_PART.finditer(text, *match.span())
            ]
    random_tokens = find_random_tokens(
        (token for token, _ in candidates), false_discovery_rate
    )
    return [
        Span(RANDOM_KIND, *span) for token, span in candidates if token in random_tokens
    ]


def _drop_nested_random_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in spans:
        if span.kind != RANDOM_KIND or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def document_secrets(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's secret spans and counts by kind, without exposing the values.

    `base_sha256` is a digest of the known-pattern spans, used for change detection. Spans cover
    the whole match, so an assignment's span includes its name.
    """

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_kind_sql(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    pattern_spans = f"filter(secrets, s -> s.kind != '{RANDOM_KIND}')"
    return find_secrets(
        read_corpus(spark, corpus, "documents"), whole_match=True
    ).selectExpr(
        "doc_id",
        *map(count_kind_sql, SECRET_PATTERNS),
        f"sha2({format_spans_sql(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        count_kind_sql(RANDOM_KIND),
    )
