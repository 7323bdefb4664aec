"""Marginalize over all subword segmentations under a fixed vocabulary with dynamic programming.

Each step is vectorized across words, so the Python loops run once per position in a word.
"""

import base64
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Words are a space followed by lowercase letters, so no other vocabulary piece can match.
_USABLE_PIECE = re.compile(rb" ?[a-z\x80-\xff]*")


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie. The transition `256 * node + byte` at index i of `steps` leads to node i + 1."""

    size: int
    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> "Vocabulary":
        """Build a vocabulary from the distinct `pieces` in order, appending missing single bytes."""
        all_pieces = dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(all_pieces)}
        unique_prefixes = {
            piece[:end] for piece in all_pieces for end in range(1, len(piece) + 1)
        }
        prefixes = sorted(unique_prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        transitions = [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        piece_at = [piece_ids.get(prefix, -1) for prefix in prefixes]
        return cls(
            len(piece_ids),
            np.array(transitions, np.int32),
            np.array(piece_at, np.int32),
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a `.tiktoken` rank file, where each line starts with a base64-encoded piece."""
        with open(path, "rb") as lines:
            pieces = [
                base64.b64decode(line.split()[0]) for line in lines if line.strip()
            ]
        return cls.of(
            [piece for piece in pieces if piece and _USABLE_PIECE.fullmatch(piece)]
        )


class Lattice:
    """A segmentation lattice with a state per position in each word and an edge per piece match."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(
            words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset
        )
        data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

        start, length, piece_ids = _find_piece_matches(
            vocabulary, data, offsets[1:][word_ids]
        )
        # Batch edges by length and end offset within the word, as such edges never share a state.
        batch_keys = (start + length - offsets[word_ids[start]]) * (
            length.max() + 1
        ) + length
        order = np.argsort(
            batch_keys.astype(np.min_scalar_type(batch_keys.max())), kind="stable"
        )
        start = start[order]
        self._piece = piece_ids[order]
        self._word = word_ids[start]
        self._tail = start + self._word
        self._head = self._tail + length[order]
        boundaries = [0, *(np.flatnonzero(np.diff(batch_keys[order])) + 1), len(order)]
        self._turns = [slice(*bounds) for bounds in pairwise(boundaries)]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of `log_probabilities`."""
        return self._sums(log_probabilities, backwards=False)[self._last]

    def expected_pieces(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting words by `word_counts`."""
        log_alpha, log_beta = (
            self._sums(log_probabilities, backwards) for backwards in (False, True)
        )
        edge_log_probs = (
            log_alpha[self._tail]
            + log_probabilities[self._piece]
            + log_beta[self._head]
        )
        edge_counts = (
            np.exp(edge_log_probs - log_alpha[self._last][self._word])
            * word_counts[self._word]
        )
        return np.bincount(self._piece, edge_counts, len(log_probabilities))

    def _sums(self, log_probabilities: np.ndarray, backwards: bool) -> np.ndarray:
        """Run the forward or backward pass, summing all paths to each state in log space."""
        shape = (self._last[-1] + 1, *log_probabilities.shape[1:])
        log_sums = np.full(shape, -np.inf, log_probabilities.dtype)
        log_sums[self._last if backwards else self._first] = 0
        sources, targets = (
            (self._head, self._tail) if backwards else (self._tail, self._head)
        )
        for batch in reversed(self._turns) if backwards else self._turns:
            path_log_probs = log_sums.take(sources[batch], 0) + log_probabilities.take(
                self._piece[batch], 0
            )
            log_sums[targets[batch]] = np.logaddexp(
                log_sums.take(targets[batch], 0), path_log_probs
            )
        return log_sums


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, word_ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start offset, length and id of every piece matched within a word of `data`."""
    matches = []
    start = np.arange(len(data))
    node = np.zeros(len(data), np.int32)
    while len(start):
        length = len(matches) + 1
        transition = 256 * node + data[start + length - 1]
        index = vocabulary.steps.searchsorted(transition).clip(
            max=len(vocabulary.steps) - 1
        )
        has_transition = vocabulary.steps[index] == transition
        start = start[has_transition]
        index = index[has_transition]
        piece_ids = vocabulary.piece_at[index]
        is_piece = piece_ids >= 0
        matches.append(
            (start[is_piece], np.full(is_piece.sum(), length), piece_ids[is_piece])
        )
        has_next_byte = start + length < word_ends[start]
        start = start[has_next_byte]
        node = (index[has_next_byte] + 1).astype(np.int32)
    return tuple(map(np.concatenate, zip(*matches)))
