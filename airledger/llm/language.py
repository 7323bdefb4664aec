"""Language identification using subword unigram models, marginalized over all segmentations.

All languages share a fixed public vocabulary of subword pieces, with per-language probabilities.
A text's likelihood is summed over all segmentations to avoid bias toward any one language's
tokenization. Pieces never cross word boundaries, so the likelihood factorizes over words and a task
computes it once per distinct word across many documents.

Words are lowercased sequences of letters. Sequences longer than 64 letters, as in scripts without
spaces, are split into multiple words.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.corpus import split_passages, read_corpus, utf8_bytes
from airledger.llm.segmentation import Lattice, Vocabulary
from airledger.llm.training import is_holdout, sample_per_class
from airledger.operators.joins import broadcast_if_small
from airledger.storage import materialize, materialize_and_count

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Each language adds four bytes per piece to the model, which is shipped to every task.
MAX_LANGUAGES = 500

_SMOOTHING = 0.01
_MAX_WORD_LETTERS = 64
_BATCH_BYTES = 2 << 20
_CACHE_BYTES = 8 << 20
_WORDS_PER_LATTICE = 10_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `log_probabilities` has shape (pieces, languages)."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, text: Column) -> Column:
        """Predict the language of the full text, returning a struct of `lang_pred` and `score`.

        The score is the predicted language's posterior probability. Ties go to the first language
        in code point order. The posterior includes an unknown-language class, so text in a script
        not seen in training scores close to 0. Returns `und` with a score of 0 if the text is null
        or has no letters, or if the model has no languages.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Scorer(self).likeliest, batches)

        return predict_language(_valid_utf8_bytes(text))


class _Scorer:
    """Scores texts within a task, caching word likelihoods until the cache is full.

    An unknown-language class is appended as the last column. Its prior equals one document, and it
    gives every piece twice the probability that the trained languages give an unseen piece.
    """

    def __init__(self, model: LanguageModel) -> None:
        unknown_probs = np.full(
            model.vocabulary.size, 2 * _SMOOTHING / model.vocabulary.size, np.float32
        )
        self._model = model
        self._log_probabilities = np.column_stack(
            [model.log_probabilities, np.log(unknown_probs)]
        )
        self._known_words, self._known = (
            pa.array([], pa.string()),
            self._log_probabilities[:0],
        )

    def likeliest(self, texts: pa.Array) -> pa.Array:
        best_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if self._model.languages:
            log_joint, has_words = self.log_joint(texts)
            known_log_joint = log_joint[:, :-1]
            best_indices = has_words * (known_log_joint.argmax(1) + 1)
            scores = has_words * np.exp(
                known_log_joint.max(1) - np.logaddexp.reduce(log_joint, 1)
            )
        predictions = pa.array([UNDETERMINED, *self._model.languages]).take(
            best_indices
        )
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    def log_joint(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return joint log probabilities per text and language, and a mask of texts with words."""
        log_joint = np.tile([*self._model.log_priors, 0.0], (len(texts), 1))
        has_words = np.zeros(len(texts), bool)
        for row_indices, words in _tokenize(texts):
            has_words[row_indices] = True
            word_ids = words.indices.to_numpy().astype(np.intp)
            for total, log_likelihoods in zip(
                log_joint.T, self._log_likelihoods(words.dictionary).T
            ):
                total += np.bincount(row_indices, log_likelihoods[word_ids], len(texts))
        return log_joint, has_words

    def _log_likelihoods(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(new_words))
        lattices = (
            lattice for _, lattice in _build_lattices(self._model.vocabulary, new_words)
        )
        new_log_likelihoods = (
            lattice.log_likelihoods(self._log_probabilities) for lattice in lattices
        )
        log_likelihoods = np.vstack([self._known, *new_log_likelihoods])
        if self._known.nbytes + self._known_words.nbytes < _CACHE_BYTES:
            self._known_words, self._known = (
                pa.concat_arrays([self._known_words, new_words]),
                log_likelihoods,
            )
        return log_likelihoods[indices]


def train_language_model(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    documents_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities for each `lang` using expectation-maximization.

    Trains on the full text of up to `documents_per_language` documents per language. Rows with a
    null ID or a null or undetermined language are excluded. The vocabulary is a `.tiktoken` file on
    the driver, read from TOKENIZER_DIR by default.
    """
    vocabulary = Vocabulary.read(vocabulary_path or _default_vocabulary())
    labelled = documents.selectExpr("doc_id", "text", "string(lang) AS lang")
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    sample, sample_count = materialize_and_count(
        sample_per_class(labelled, "lang", documents_per_language), "language-sample"
    )
    class_sizes = dict(
        sorted(sample.select("lang", "class_size").distinct().take(MAX_LANGUAGES + 1))
    )
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

    training_docs = labelled.join(
        broadcast_if_small(sample, sample_count), ["doc_id", "lang"], "left_semi"
    )
    language_id = (
        F.array_position(F.lit(list(class_sizes)).cast("array<string>"), F.col("lang"))
        - 1
    )
    word_counts = materialize(
        training_docs.select(
            language_id.alias("language"),
            _valid_utf8_bytes(F.col("text")).alias("text"),
        )
        .mapInArrow(_count_words, "language long, word string, count long")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count")),
        "language-words",
    )
    piece_counts = np.zeros((vocabulary.size, len(class_sizes)))
    model = LanguageModel(
        vocabulary,
        tuple(class_sizes),
        np.log(list(class_sizes.values())),
        _smoothed_log_probabilities(piece_counts),
    )
    for _ in range(iterations):
        expected_counts = (
            word_counts.mapInArrow(
                partial(_expected_piece_counts, model=model),
                "piece long, language long, uses double",
            )
            .groupBy("piece", "language")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        piece_ids, language_ids, totals = (
            column.to_numpy() for column in expected_counts.columns
        )
        piece_counts = np.zeros_like(piece_counts)
        piece_counts[piece_ids, language_ids] = totals
        model = replace(
            model, log_probabilities=_smoothed_log_probabilities(piece_counts)
        )
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, predicted from `text` only.

    See `LanguageModel.identify` for ties and texts without letters. Duplicate rows and null IDs are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    predictions = documents.select(
        "doc_id", model.identify(F.col("text")).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows identified as a trained language with a score of at least `min_score`.

    Rows are returned unchanged. If the model has no languages, only texts without letters are
    dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.identify(F.col("text"))
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _default_vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary, or set TOKENIZER_DIR to where {VOCABULARY_FILE} is"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _valid_utf8_bytes(text: Column) -> Column:
    return utf8_bytes(F.make_valid_utf8(text.cast("string")))


def _smoothed_log_probabilities(piece_counts: np.ndarray) -> np.ndarray:
    """Return log probabilities, smoothed so an unseen piece is equally likely in every language."""
    piece_counts = piece_counts + 1e-9
    probabilities = (1 - _SMOOTHING) * piece_counts / piece_counts.sum(
        0
    ) + _SMOOTHING / len(piece_counts)
    return np.log(probabilities).astype(np.float32)


def _iter_passage_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (row indices, passages) for all texts, in batches of bounded size."""
    row_indices, passages, batch_bytes = [], [], 0
    for row_index, text in enumerate(texts):
        for passage in split_passages(text.as_py()):
            if batch_bytes >= _BATCH_BYTES:
                yield np.array(row_indices), pa.array(passages, pa.binary()).view(
                    pa.string()
                )
                row_indices, passages, batch_bytes = [], [], 0
            row_indices.append(row_index)
            passages.append(passage)
            batch_bytes += len(passage)
    if row_indices:
        yield np.array(row_indices), pa.array(passages, pa.binary()).view(pa.string())


def _tokenize(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """Yield batches of (row indices, words). Expensive steps run once per distinct token."""
    for row_indices, passages in _iter_passage_batches(texts):
        tokens = pc.ascii_split_whitespace(passages)
        row_indices = np.repeat(row_indices, tokens.value_lengths())
        tokens = tokens.flatten().dictionary_encode()

        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), r"^\p{M}+|[^\p{L}\p{M}]\P{L}*", " "
        )
        is_long = pc.greater(pc.utf8_length(normalized), _MAX_WORD_LETTERS)
        split_tokens = [
            _split_long_words(token) for token in normalized.filter(is_long).to_pylist()
        ]
        normalized = pc.replace_with_mask(
            normalized, is_long, pa.array(split_tokens, pa.string())
        )
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
        words = word_lists.flatten()
        words = pc.if_else(
            pc.equal(words, ""), None, pc.binary_join_element_wise("", words, " ")
        )
        words = words.dictionary_encode()

        ids_per_token = pa.ListArray.from_arrays(
            word_lists.offsets, words.indices
        ).take(tokens.indices)
        word_ids = ids_per_token.flatten()
        row_indices = np.repeat(row_indices, ids_per_token.value_lengths())[
            np.asarray(word_ids.is_valid())
        ]
        if len(row_indices):
            yield row_indices, pa.DictionaryArray.from_arrays(
                word_ids.drop_null(), words.dictionary
            )
    # Python workers are reused across tasks and would otherwise hold this memory in later stages.
    pa.default_memory_pool().release_unused()


def _split_long_words(token: str) -> str:
    return " ".join(
        "".join(chunk)
        for word in token.split()
        for chunk in batched(word, _MAX_WORD_LETTERS)
    )


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    for start in range(0, len(words), _WORDS_PER_LATTICE):
        word_slice = slice(start, start + _WORDS_PER_LATTICE)
        yield word_slice, Lattice(vocabulary, words[word_slice])


def _count_words(documents: Batches) -> Batches:
    for batch in documents:
        for row_indices, words in _tokenize(batch["text"]):
            dictionary_size = len(words.dictionary)
            pair_keys = (
                batch["language"].to_numpy()[row_indices] * dictionary_size
                + words.indices.to_numpy()
            )
            pair_keys, counts = pc.value_counts(pair_keys).flatten()
            language_ids, word_ids = np.divmod(pair_keys.to_numpy(), dictionary_size)
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "word": words.dictionary.take(word_ids),
                    "count": counts,
                }
            )


def _expected_piece_counts(word_counts: Batches, model: LanguageModel) -> Batches:
    piece_counts = np.zeros(model.log_probabilities.shape)
    for batch in word_counts:
        for language_id in pc.unique(batch["language"]).to_pylist():
            language_batch = batch.filter(pc.equal(batch["language"], language_id))
            log_probabilities = model.log_probabilities[:, language_id].astype(
                np.float64
            )
            for word_slice, lattice in _build_lattices(
                model.vocabulary, language_batch["word"]
            ):
                counts = language_batch["count"][word_slice].to_numpy()
                piece_counts[:, language_id] += lattice.expected_pieces(
                    log_probabilities, counts
                )
    piece_ids, language_ids = np.nonzero(piece_counts)
    yield pa.record_batch(
        {
            "piece": piece_ids,
            "language": language_ids,
            "uses": piece_counts[piece_ids, language_ids],
        }
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict every document's language, excluding the 25% marked `held_out` from training."""
    documents = read_corpus(spark, corpus, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_holdout()))
    )
    return predictions.select("doc_id", is_holdout(), "lang_pred", "score")
