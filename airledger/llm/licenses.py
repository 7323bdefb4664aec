"""Detect each file's license from its own notice or the nearest license file up the directory tree.

Notices, license files, lines and sentences are compared with templates by cosine similarity of
sparse unigram and bigram TF-IDF vectors. Each distinct passage is scored once, however many files
contain it. Term weights come from the templates alone, so a file's license does not depend on what
else is scanned. Only built-in Spark functions are used.
"""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.corpus import read_corpus
from airledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from airledger.operators.joins import materialize_lookup, salted_join
from airledger.session import create_literal_df
from airledger.storage import materialize

MIN_SIMILARITY = 0.5
# The SPDX value for a license that could not be determined.
UNRECOGNISED = "NOASSERTION"

# Word stems that indicate legal text (cues), and license file names.
_LICENSE_CUE_PATTERN = (
    "licen|copyright|rights reserved|public domain|permission|warrant|distribut"
)
_LICENSE_FILE_PATTERN = (
    r"(\A|/)(?i:(un)?licen[cs]e|copying)(([-_]|\.[A-Z])[^/]*|\.(txt|md|rst))?\z"
)

# Matches a run of nearby cues, from the start of the first cue's sentence or line to the end of the
# last cue's. Quantifiers are bounded to avoid a stack overflow, so longer notices are split.
_NOTICE_PATTERN = (
    rf"(?:(?<![^\n.])[^\n.]{{0,200}}?)?(?:{_LICENSE_CUE_PATTERN})(?:(?s:.{{0,240}}?)(?:{_LICENSE_CUE_PATTERN})){{0,500}}+"
    r"(?:[^\n.]|\.(?=\S)){0,200}+"
)
_LINE_END = r"[\r\n]+"
_SENTENCE_END = r"[.!?](?<!v\.)\s+|\n\s*\n"
_COPYRIGHT_HOLDER_PATTERN = (
    r"copyright *(?:\(c\)|©|\d{4})[^\n]{0,200}?(?=\. |all rights|licen|released|\n|\z)"
)
_TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
# Bigrams such as "all rights" are too common to locate a notice.
_PHRASE_WORDS = 3


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the `license`, its `basis` and match details for each (`doc_id`, `path`, `text`) row.

    `basis` is `license_file` for license files, `notice` if any part of the text matches a
    template, `inherited` if an ancestor folder has license files, or else `none` (null license).
    `similarity` is the match's cosine similarity, and `inherited_from` is the nearest such folder.

    Each passage is scored in full, and in a template-sized window wherever it shares a phrase with
    a template, so that surrounding text does not dilute a notice's score. A window, or a line or
    sentence without a license cue, must also contain more than half of the template's words; a
    window within such a line or sentence needs more than two thirds. On cosine similarity alone,
    the German "Mit." and "under the MIT professor" would match MIT, and "[0, 1]" CC0 1.0.

    Named licenses rank above a plain "All rights reserved", then matches are ordered by highest
    similarity, then by name. Licenses from multiple license files in a folder are joined with AND.
    An unmatched license file is NOASSERTION and still overrides those in ancestor folders. A null
    text has no notice, a null path inherits nothing, duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    keywords = _select_prefilter_keywords(files, templates)
    files_with_passages = materialize(
        _with_passages(files, keywords), "license-passages"
    )
    passages = files_with_passages.select("file", F.inline("passages"))
    passage_hash = F.unhex(F.md5(F.concat(F.col("is_legal").cast("string"), "passage")))
    passages = passages.withColumn("wording", passage_hash)
    matches = _score_template_matches(passages, templates).filter(
        F.col("similarity") >= min_similarity
    )
    passage_keys = passages.select("file", "wording")
    file_matches = salted_join(
        passage_keys, _select_best_match(matches, "wording"), ["wording"], "file"
    )
    best_matches = _select_best_match(file_matches.dropna(subset="license"), "file")
    fallback_license = F.when(F.col("is_license_file"), UNRECOGNISED)
    direct_licenses = materialize(
        files_with_passages.drop("passages")
        .join(best_matches, "file", "left")
        .withColumn("license", F.coalesce("license", fallback_license)),
        "own-licenses",
    )
    return salted_join(
        direct_licenses,
        _resolve_inherited_licenses(direct_licenses),
        ["folder"],
        "file",
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(license, above.license) AS license",
        """CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'notice'
            WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS basis""",
        "if(license IS NULL, above.similarity, similarity) AS similarity",
        "if(license IS NULL, above.ancestor, NULL) AS inherited_from",
    )


def _select_prefilter_keywords(
    files: DataFrame, templates: Sequence[tuple[str, str]]
) -> set[str]:
    """Select half of each template's words as keywords for prefiltering.

    A text with no keyword cannot contain a majority of any template's words. Any half gives the
    same matches, but the half that is rarest in a sample leaves the fewest candidates to score.
    """
    tokenized_templates = _template_words(files.sparkSession, templates)
    vocabularies = [set(template.words) for template in tokenized_templates.collect()]
    text = F.lower(F.col("text").cast("string"))
    sampled_words = files.sample(0.01, seed=0).select(
        F.explode(_tokenize(text)).alias("word")
    )
    known_words = sampled_words.filter(F.col("word").isin(set().union(*vocabularies)))
    counts = dict(known_words.groupBy("word").count().collect())
    keywords = set()
    for words in vocabularies:
        rarest_first = sorted(
            words, key=lambda word: (counts.get(word, 0), -len(word), word)
        )
        keywords.update(rarest_first[: (len(words) + 1) // 2])
    return keywords


def _contains_any_word(lower_text: Column, words: set[str]) -> Column:
    """Check whether the text contains any of `words`. The regex is structured to fail fast."""
    numbers = {word for word in words if word[0].isdecimal()}
    branches = [
        f"{first_char}(?:{'|'.join(word[1:] for word in group)})(?![a-z])"
        for first_char, group in groupby(sorted(words - numbers), itemgetter(0))
    ]
    branches += [rf"{re.escape(number)}(?!\d)" for number in sorted(numbers)]
    word_pattern = "|".join(branches) or "(?!)"
    return _normalize_text(lower_text).rlike(
        rf"\A(?:(?!{word_pattern})(?:[a-z]++|\d++|(?s:.)) *+)*+(?!\z)"
    )


def _has_cue(lower_text: Column) -> Column:
    return reduce(or_, map(lower_text.contains, _LICENSE_CUE_PATTERN.split("|")))


def _with_passages(files: DataFrame, keywords: set[str]) -> DataFrame:
    """Return each `file` with its `folder` and candidate `passages`, each with an `is_legal` flag.

    Candidates are notices and any line or sentence that could match a template. License files also
    contribute each paragraph and their full text.
    """
    path = F.col("path").cast("string")
    text = F.lower(F.col("text").cast("string"))
    path_parts = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    folder = F.array_join(
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))), "/"
    )
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False))

    def is_candidate(lower_text: Column) -> Column:
        return _has_cue(lower_text) | _contains_any_word(lower_text, keywords)

    def build_passage_struct(passage: Column, is_legal: Column) -> Column:
        return F.struct(passage.alias("passage"), is_legal.alias("is_legal"))

    def extract_passages(lower_text: Column) -> Column:
        notices = F.when(
            _has_cue(lower_text),
            F.regexp_extract_all(lower_text, F.lit(_NOTICE_PATTERN), 0),
        )
        license_file_parts = F.when(
            is_license_file, F.array_append(F.split(lower_text, r"\n\s*\n"), lower_text)
        )
        legal_passages = F.array_union(
            F.coalesce(notices, F.array()), F.coalesce(license_file_parts, F.array())
        )
        segments = F.array_union(
            F.split(lower_text, _LINE_END), F.split(lower_text, _SENTENCE_END)
        )
        segments = F.when(
            is_candidate(lower_text), F.filter(segments, is_candidate)
        ).otherwise(F.array())
        return F.concat(
            F.transform(
                legal_passages,
                lambda passage: build_passage_struct(passage, F.lit(True)),
            ),
            F.transform(
                segments,
                lambda segment: build_passage_struct(segment, _has_cue(segment)),
            ),
        )

    return files.select(
        F.monotonically_increasing_id().alias("file"),
        "doc_id",
        path.alias("path"),
        folder.alias("folder"),
        is_license_file.alias("is_license_file"),
        # Pass the text through a lambda so that Spark lowercases it only once.
        F.transform(F.array(text), extract_passages)[0].alias("passages"),
    )


def _normalize_text(lower_text: Column) -> Column:
    """Remove copyright holders and normalize spellings and version numbers."""
    normalized = lower_text
    for pattern, replacement in (
        (_COPYRIGHT_HOLDER_PATTERN, " "),
        ("licence", "license"),
        (r"v\.? ?(?=\d)", " version "),
        (r"\.0\b(?<=\d\.0)", ""),
    ):
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return normalized


def _tokenize(lower_text: Column) -> Column:
    return F.regexp_extract_all(_normalize_text(lower_text), F.lit(_TERM_PATTERN), 0)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled term `frequency` of each unigram and bigram in `words`."""
    bigrams_sql = (
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b))"
    )
    return (
        texts.selectExpr(
            *keys, f"explode(concat(words, array_compact({bigrams_sql}))) AS term"
        )
        .groupBy(*keys, "term")
        .agg((1 + F.ln(F.count("*"))).alias("frequency"))
    )


def _inverse_document_frequency(
    license_count: Column, templates: Sequence[tuple[str, str]]
) -> Column:
    """Compute the smoothed IDF of a term that occurs in `license_count` licenses."""
    return 1 + F.ln((1 + len({name for name, _ in templates})) / (1 + license_count))


def _template_words(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each `template` with its `license`, tokenized `words` and `vocabulary` size."""
    rows = [
        (template_id, name, text.lower())
        for template_id, (name, text) in enumerate(templates)
    ]
    return (
        create_literal_df(spark, rows, "template int, license string, passage string")
        .coalesce(1)
        .withColumn("words", _tokenize(F.col("passage")))
        .withColumn("vocabulary", F.size(F.array_distinct("words")))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from `term` to its IDF (`rarity`) and L2-normalized `postings`."""
    keys = "template", "license", "vocabulary"
    terms = _term_frequencies(_template_words(spark, templates), *keys)
    license_count = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("frequency") * F.col("rarity")
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    return (
        terms.withColumn(
            "rarity", _inverse_document_frequency(license_count, templates)
        )
        .withColumn("share", weight / norm)
        .groupBy("term", "rarity")
        .agg(F.collect_list(F.struct(*keys, "share")).alias("postings"))
    )


def _word_slice_sql(start: str, size: str) -> str:
    """Build SQL to slice `words`. Inside a lambda, `slice` would copy the whole array each time."""
    return f"transform(sequence({start}, {start} + {size} - 1), place -> get(words, place))"


def _candidate_windows(
    distinct_passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the `words` of each `part` of a passage: the full passage (part 0) and its windows.

    A window is the span a template covers when aligned with the passage on a shared n-gram.
    """

    def explode_ngrams_sql(size: str) -> str:
        ngram_sql = f"array_join({_word_slice_sql('at', size)}, ' ')"
        return f"posexplode(transform(words, (word, at) -> {ngram_sql}))"

    anchors = materialize_lookup(
        _template_words(distinct_passages.sparkSession, templates)
        .selectExpr(
            "words",
            "size(words) AS size",
            f"least(size(words), {_PHRASE_WORDS}) AS run",
        )
        .selectExpr("size", "run", f"{explode_ngrams_sql('run')} AS (lead, phrase)")
        .filter("lead + run <= size")
        .distinct()
    )
    ngram_sizes = [
        ngram_size for (ngram_size,) in anchors.select("run").distinct().collect()
    ]
    span_sql = "(greatest(least(position - lead, length - size), 0) AS start, size)"
    spans = (
        distinct_passages.withColumn(
            "run", F.explode(F.lit(ngram_sizes).cast("array<int>"))
        )
        .withColumn("length", F.size("words"))
        .selectExpr(
            "wording",
            "length",
            "run",
            f"{explode_ngrams_sql('run')} AS (position, phrase)",
        )
        .join(anchors, ["run", "phrase"])
        .filter("size < length")
        .groupBy("wording")
        .agg(F.expr(f"collect_set({span_sql}) AS spans"))
    )
    windows_sql = f"transform(nvl(spans, array()), span -> {_word_slice_sql('span.start', 'span.size')})"
    parts_sql = f"posexplode(array_prepend({windows_sql}, words)) AS (part, words)"
    return distinct_passages.join(spans.hint("merge"), "wording", "left").selectExpr(
        "wording", "is_legal", parts_sql
    )


def _score_template_matches(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the `similarity` of each part of each distinct passage to each candidate `license`.

    One shuffle on `wording` deduplicates passages, and all later sums are partition-local.
    Out-of-vocabulary terms count as rare, so that an unknown license does not match a known one.
    A part must contain a majority of the template's words unless it is a full legal passage.
    """
    distinct_passages = passages.groupBy("wording").agg(
        _tokenize(F.first("passage")).alias("words"),
        F.first("is_legal").alias("is_legal"),
    )
    index = materialize_lookup(_build_template_index(passages.sparkSession, templates))
    self_posting_sql = (
        "(-1 AS template, string(NULL) AS license, 0 AS vocabulary, weight AS share)"
    )
    keys = "wording", "part", "is_legal"
    has_enough_words = """CASE WHEN is_legal AND part = 0 THEN true
        WHEN is_legal OR part = 0 THEN 2 * shared_words > vocabulary
        ELSE 3 * shared_words > 2 * vocabulary END"""
    dot_products = (
        _term_frequencies(_candidate_windows(distinct_passages, templates), *keys)
        .join(index, "term", "left")
        .withColumn(
            "weight",
            F.col("frequency")
            * F.nvl("rarity", _inverse_document_frequency(F.lit(1), templates)),
        )
        .selectExpr(
            "*", f"inline(array_append(nvl(postings, array()), {self_posting_sql}))"
        )
        .groupBy(*keys, "template", "license", "vocabulary")
        .agg(
            F.expr("sum(weight * share) AS product"),
            F.count_if(~F.col("term").contains(" ")).alias("shared_words"),
        )
        .filter(f"template < 0 OR {has_enough_words}")
    )
    squared_norm = F.expr("max(if(template < 0, product, NULL))").over(
        Window.partitionBy(*keys)
    )
    similarity = F.round(F.col("product") / F.sqrt(squared_norm), 9).alias("similarity")
    return dot_products.select("wording", "license", similarity).dropna(
        subset="license"
    )


def _select_best_match(matches: DataFrame, key: str) -> DataFrame:
    is_all_rights_reserved = F.col("license") == ALL_RIGHTS_RESERVED
    sort_key = F.struct(
        is_all_rights_reserved, -F.col("similarity"), "license", "similarity"
    )
    best_matches = matches.groupBy(key).agg(F.min(sort_key).alias("best"))
    return best_matches.select(key, "best.license", "best.similarity")


def _resolve_inherited_licenses(direct_licenses: DataFrame) -> DataFrame:
    """Return the license (`above`) of each `folder`'s nearest licensed `ancestor`, if any."""
    folder_licenses = (
        direct_licenses.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("license")), " AND ").alias(
                "license"
            ),
            F.min("similarity").alias("similarity"),
        )
    )
    folder_ancestors = (
        direct_licenses.select("folder")
        .dropna()
        .distinct()
        .withColumn("depth", F.expr("explode(sequence(0, size(split(folder, '/'))))"))
        .withColumn("ancestor", F.expr("substring_index(folder, '/', depth)"))
    )
    return (
        salted_join(folder_ancestors, folder_licenses, ["ancestor"], "folder", "inner")
        .groupBy("folder")
        .agg(
            F.max(F.struct("depth", "ancestor", "license", "similarity")).alias("above")
        )
    )


def file_licenses(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the license of every file in the corpus and how it was determined."""
    return scan_licenses(read_corpus(spark, corpus, "files"))
