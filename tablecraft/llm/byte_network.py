"""A small byte-level convolutional network, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk goes through a convolution, max pooling and
a hidden layer to produce a logit. The text's probability is the sigmoid of its mean chunk logit.

The input channels at each position encode the byte, its character class, and whether the last few
bytes repeat a recent n-gram. The repeat flag lets narrow filters detect repetition.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

from tablecraft.llm.ragged import RaggedArray, concat_ranges

CHUNK_BYTES = 64
CHUNK_STRIDE = 56
FILTER_WIDTH = 5
FILTERS = 24
HIDDEN_UNITS = 16

# Pads texts shorter than a chunk. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_REPEAT_BYTES = 4
_REPEAT_DISTANCE = 24
_CHUNK_BATCH_SIZE = 192
_POSITIONS = CHUNK_BYTES - FILTER_WIDTH + 1

_TEXT_BATCH_SIZE = 32
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def _build_input_channels() -> np.ndarray:
    """Return the input channels of each symbol (a byte value, plus 256 if flagged as a repeat)."""
    byte = np.arange(512) % 256
    charsets = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
    )
    shared = [np.isin(byte, list(chars.encode())) for chars in charsets] + [
        np.arange(512) >= 256
    ]
    # Scale up the channels shared by many bytes so that they are learned first.
    return np.column_stack([np.eye(256)[byte], 3.0 * np.array(shared).T]).astype(
        np.float32
    )


def iter_chunk_batches(texts: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(text indices, chunks)``, with one chunk per row.

    Every text has at least one chunk, and its last chunk extends to the end of the text.
    """
    excess = np.maximum(texts.lengths - CHUNK_BYTES, 0)
    counts = 1 - -excess // CHUNK_STRIDE
    rows = np.repeat(np.arange(len(texts)), counts)
    starts = (
        texts.starts[rows]
        + concat_ranges(0, counts) * excess[rows] // np.maximum(counts - 1, 1)[rows]
    )
    lengths = texts.lengths[rows, None]
    padded = np.append(texts.values, np.zeros(CHUNK_BYTES, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)
    for offset in range(0, len(rows), _CHUNK_BATCH_SIZE):
        batch = slice(offset, offset + _CHUNK_BATCH_SIZE)
        is_text = np.arange(CHUNK_BYTES) < lengths[batch]
        yield rows[batch], np.where(is_text, windows[starts[batch]], _PADDING)


def _encode_symbols(chunks: np.ndarray) -> np.ndarray:
    """Encode chunks as symbols, with one chunk per column."""
    data = np.ascontiguousarray(chunks.T, np.uint32)
    ngrams = sum(
        data[i : len(data) + i + 1 - _REPEAT_BYTES] << 8 * i
        for i in range(_REPEAT_BYTES)
    )
    is_repeat = np.zeros(data.shape, bool)
    for lag in range(1, _REPEAT_DISTANCE + 1):
        is_repeat[_REPEAT_BYTES - 1 + lag :] |= ngrams[lag:] == ngrams[:-lag]
    return data + 256 * (is_repeat & (data != _PADDING))


def _convolve(tables: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Compute filter activations per position and chunk by summing lookup table rows."""
    activations = tables[0].take(symbols[:_POSITIONS], axis=0)
    for tap in range(1, FILTER_WIDTH):
        activations += tables[tap].take(symbols[tap : tap + _POSITIONS], axis=0)
    return activations


def _max_pool(
    tables: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunks' symbols, each filter's first argmax position, and its max activation."""
    symbols = _encode_symbols(chunks)
    activations = _convolve(tables, symbols)
    pooled = activations.max(axis=0)
    # Equivalent to np.argmax, which is slow along the first axis.
    reverse_index = np.arange(_POSITIONS, 0, -1, dtype=np.uint8)[:, None, None]
    argmax = _POSITIONS - ((activations == pooled) * reverse_index).max(axis=0)
    return symbols.astype(np.uint16), argmax, pooled


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class ByteNetwork(NamedTuple):
    """Weights of the convolutional, hidden and output layers."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, logit: float, rng: np.random.Generator) -> ByteNetwork:
        """Return a randomly initialized network that outputs ``logit`` for every text."""
        weights = (
            rng.normal(
                0, 0.05, (FILTER_WIDTH, _build_input_channels().shape[1], FILTERS)
            ),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.array([logit]),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the predicted probability for each text, using all of its chunks."""
        tables = _build_input_channels() @ self.filters
        logit_sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for rows, chunks in iter_chunk_batches(texts):
            pooled = _convolve(tables, _encode_symbols(chunks)).max(axis=0)
            np.add.at(logit_sums, rows, self._head(pooled.astype(np.float64))[1])
            np.add.at(counts, rows, 1.0)
        return _sigmoid(logit_sums / counts)

    def gradient(
        self, chunks: RaggedArray, labels: np.ndarray, weights: np.ndarray
    ) -> ByteNetwork:
        """Return the gradient of the weighted log loss, given chunks grouped by text.

        Chunks are convolved in batches because activations use far more memory than the input.
        """
        channels = _build_input_channels()
        tables = channels @ self.filters
        splits = range(_CHUNK_BATCH_SIZE, len(chunks.values), _CHUNK_BATCH_SIZE)
        blocks = [_max_pool(tables, batch) for batch in np.split(chunks.values, splits)]
        logits = np.concatenate([self._head(pooled)[1] for _, _, pooled in blocks])
        errors = (
            _sigmoid(np.add.reduceat(logits, chunks.starts) / chunks.lengths) - labels
        )
        d_logits = np.split(
            np.repeat(weights * errors / chunks.lengths, chunks.lengths), splits
        )
        grads = (
            self._backward(channels, *block, d_out)
            for block, d_out in zip(blocks, d_logits)
        )
        return ByteNetwork(
            *reduce(lambda acc, grad: tuple(map(np.add, acc, grad)), grads)
        )

    def _backward(
        self,
        channels: np.ndarray,
        symbols: np.ndarray,
        argmax: np.ndarray,
        pooled: np.ndarray,
        d_logits: np.ndarray,
    ) -> ByteNetwork:
        hidden_out, _ = self._head(pooled)
        d_hidden = np.outer(d_logits, self.output) * (1 - hidden_out**2)
        d_pooled = (d_hidden @ self.hidden.T).ravel()
        columns, filters = np.indices(argmax.shape)
        bins = (
            symbols[argmax + tap, columns] * FILTERS + filters
            for tap in range(FILTER_WIDTH)
        )
        d_tables = [
            np.bincount(idx.ravel(), d_pooled, len(channels) * FILTERS) for idx in bins
        ]
        return ByteNetwork(
            filters=channels.T
            @ np.array(d_tables, np.float32).reshape(FILTER_WIDTH, -1, FILTERS),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logits @ hidden_out,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_out = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return hidden_out, hidden_out @ self.output + self.output_bias


def train(
    chunks: RaggedArray, labels: np.ndarray, prior: float, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with AdamW, given chunks grouped by text and a 0/1 label per text.

    Batches are class-balanced, then reweighted so the positive class has total weight ``prior``.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(np.log(prior / (1 - prior)), rng)
    rows_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    sample_weights = np.repeat([1 - prior, prior], _TEXT_BATCH_SIZE // 2) / (
        _TEXT_BATCH_SIZE // 2
    )
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(rows, _TEXT_BATCH_SIZE // 2) for rows in rows_by_class]
        )
        gradient = network.gradient(chunks.take(batch), labels[batch], sample_weights)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
        for weights, grad, m, v in zip(
            network, gradient, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network
