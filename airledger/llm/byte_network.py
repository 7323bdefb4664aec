"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks so that every convolution window fits within one chunk.
The network embeds the bytes, applies a 1D convolution and max-pools each filter per chunk. The
pooled features are averaged over all chunks and passed to a logistic output. Averaging normalizes
for text length and allows long texts to be scored incrementally.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

FILTERS = 16
FILTER_BYTES = 8
CHUNK_STRIDE = 64
CHUNK_BYTES = CHUNK_STRIDE + FILTER_BYTES - 1

# A symbol is a byte value, plus 256 if the previous word has the same byte at the same offset.
# Without this flag, a filter would have to span more than two words to detect a repeated word.
_ECHO, _PADDING = 256, 512
_LOOK_BACK = 256
_CHUNKS_PER_BATCH = 512
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 12


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Iterable[bytes], num_texts: int) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        totals = np.zeros(num_texts)
        lengths = np.zeros(num_texts)
        for text_indices, chunks in _iter_chunk_batches(texts):
            max_responses = reduce(np.maximum, self._responses(self._embedded(chunks)))
            scores = self.weights @ np.maximum(
                max_responses + self.filter_bias[:, None], 0
            )
            np.add.at(
                totals,
                text_indices,
                scores * (chunk_lengths := _unpadded_lengths(chunks)),
            )
            np.add.at(lengths, text_indices, chunk_lengths)
        return _sigmoid(self.bias + totals / lengths)

    def gradient(
        self, chunks: np.ndarray, text_indices: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Return the gradient of the mean log loss. `text_indices` maps each chunk to its text."""
        embedded = self._embedded(chunks)
        responses = np.stack(list(self._responses(embedded)), -1)
        max_positions = responses.argmax(-1)[..., None]
        max_responses = np.take_along_axis(responses, max_positions, -1)[..., 0]
        pooled = np.maximum(max_responses + self.filter_bias[:, None], 0)
        chunk_weights = (
            _unpadded_lengths(chunks)
            / np.bincount(text_indices, _unpadded_lengths(chunks))[text_indices]
        )
        logits = self.bias + np.bincount(
            text_indices, self.weights @ pooled * chunk_weights
        )

        logit_grad = (_sigmoid(logits) - labels) / len(labels)
        chunk_grad = (logit_grad[text_indices] * chunk_weights).astype(embedded.dtype)
        response_grad = self.weights[:, None] * chunk_grad * (pooled > 0)
        # Max pooling backpropagates only to the argmax window. Sum by filter, offset and symbol.
        symbols = chunks[
            np.arange(len(chunks))[:, None], max_positions + np.arange(FILTER_BYTES)
        ]
        taps = np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, 1, FILTER_BYTES)
        symbol_grad = np.bincount(
            (taps * (_PADDING + 1) + symbols).ravel(),
            np.repeat(response_grad, FILTER_BYTES),
            taps.size * (_PADDING + 1),
        ).reshape(taps.size, -1)
        return Network(
            embedding=self.filters.reshape(taps.size, -1).T @ symbol_grad,
            filters=(symbol_grad @ self.embedding.T).reshape(self.filters.shape),
            filter_bias=response_grad.sum(1),
            weights=pooled @ chunk_grad,
            bias=logit_grad.sum(keepdims=True),
        )

    def _embedded(self, chunks: np.ndarray) -> np.ndarray:
        """Embed chunks with shape (position, channel, chunk), so each window is a single matrix."""
        return np.stack(
            [self.embedding.take(symbols, 1) for symbols in chunks.T.astype(np.intp)]
        )

    def _responses(self, embedded: np.ndarray) -> Iterator[np.ndarray]:
        for position in range(CHUNK_STRIDE):
            window = embedded[position : position + FILTER_BYTES]
            yield self.filters @ window.reshape(-1, embedded.shape[-1])


def init_network(rng: np.random.Generator) -> Network:
    """Initialize a network that predicts 0.5.

    Embeddings start as character class indicators, so training needs few examples.
    """
    byte = np.tile(np.arange(256), 2)
    char_classes = [
        (byte >= ord("a")) & (byte <= ord("z")) | (byte >= 128),
        (byte >= ord("A")) & (byte <= ord("Z")),
        (byte >= ord("0")) & (byte <= ord("9")),
        byte == ord(" "),
        byte < ord(" "),
        np.isin(byte, list(b".,")),
    ]
    channels = np.array(
        [*char_classes, ~np.any(char_classes, 0), np.arange(_PADDING) >= _ECHO],
        np.float32,
    )
    return Network(
        embedding=np.pad(channels, ((0, 0), (0, 1))),
        filters=rng.normal(0, 0.1, (FILTERS, FILTER_BYTES * len(channels))).astype(
            np.float32
        ),
        filter_bias=np.zeros(FILTERS, np.float32),
        weights=np.zeros(FILTERS, np.float32),
        bias=np.zeros(1, np.float32),
    )


def fit(
    negatives: Sequence[bytes], positives: Sequence[bytes], steps: int, seed: int
) -> Network:
    """Train with Adam on class-balanced batches. Return an untrained network if a class is empty.

    Each step samples a few chunks per text, which gives an unbiased estimate of the chunk mean.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not negatives or not positives:
        return network
    texts_by_label = [
        [np.vstack(list(iter_chunks(text))) for text in examples]
        for examples in (negatives, positives)
    ]
    labels = np.arange(_TEXTS_PER_STEP) % 2
    learning_rates = Network(
        embedding=0.002, filters=0.02, filter_bias=0.02, weights=0.03, bias=0.05
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        texts = [
            texts_by_label[label][rng.integers(len(texts_by_label[label]))]
            for label in labels
        ]
        sampled = [
            rng.choice(x, min(len(x), _CHUNKS_PER_TEXT), replace=False) for x in texts
        ]
        text_indices = np.repeat(
            np.arange(len(sampled)), [len(chunks) for chunks in sampled]
        )
        gradient = network.gradient(np.vstack(sampled), text_indices, labels)
        lr_scale = (
            min(1, 2 * (1 - step / (steps + 1)))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, lr, m, v in zip(
            network, gradient, learning_rates, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr_scale * lr * m / (np.sqrt(v) + 1e-6)
    return network


def iter_chunks(text: bytes) -> Iterator[np.ndarray]:
    """Yield a text's symbol chunks in batches of bounded size. An empty text yields one chunk."""
    text = b"\n" + text + b"\n"
    batch_bytes = _CHUNKS_PER_BATCH * CHUNK_STRIDE
    for start in range(0, len(text), batch_bytes):
        context = min(start, _LOOK_BACK)
        symbols = _encode_symbols(
            text[start - context : start + batch_bytes + FILTER_BYTES - 1]
        )[context:]
        num_chunks = min(-(-len(symbols) // CHUNK_STRIDE), _CHUNKS_PER_BATCH)
        padded = np.full(
            num_chunks * CHUNK_STRIDE + FILTER_BYTES - 1, _PADDING, np.uint16
        )
        padded[: len(symbols)] = symbols
        yield np.ndarray(
            (num_chunks, CHUNK_BYTES), np.uint16, padded, strides=(2 * CHUNK_STRIDE, 2)
        )


def _encode_symbols(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    boundaries = np.concatenate(
        [[0], np.flatnonzero(data <= ord(" ")) + 1, [len(data)]]
    )
    lengths = boundaries[1:] - boundaries[:-1]
    symbols = data.astype(np.uint16)
    second_word_start = lengths[0]
    prev_word_indices = np.arange(second_word_start, len(data)) - lengths[:-1].repeat(
        lengths[1:]
    )
    symbols[second_word_start:] += (
        data[second_word_start:] == data[prev_word_indices]
    ) * np.uint16(_ECHO)
    return symbols


def _iter_chunk_batches(
    texts: Iterable[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, chunks) for all texts, in batches sized to fit the CPU cache."""
    text_indices, batch = [], []
    for text_index, text in enumerate(texts):
        for chunks in iter_chunks(text):
            if len(text_indices) >= _CHUNKS_PER_BATCH:
                yield np.array(text_indices), np.concatenate(batch)
                text_indices, batch = [], []
            text_indices += [text_index] * len(chunks)
            batch.append(chunks)
    if text_indices:
        yield np.array(text_indices), np.concatenate(batch)


def _unpadded_lengths(chunks: np.ndarray) -> np.ndarray:
    return np.count_nonzero(chunks[:, :CHUNK_STRIDE] != _PADDING, 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
