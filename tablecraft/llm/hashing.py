"""Vectorised 64-bit hashing of words and n-grams, deterministic across machines."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablecraft.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Odd multipliers with well-distributed bits: the golden ratio constant and a SplitMix64 constant.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed += right
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset from 0 to ``len(data)`` inclusive."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def sliding_reduce(
    values: np.ndarray, width: int, combine=_combine_hashes
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values (to a hash by default) in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_ngrams(hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each row's n-grams of length ``width``. Rows shorter than ``width`` yield no n-grams."""
    counts = np.maximum(hashes.lengths - width + 1, 0)
    return RaggedArray.cut(
        sliding_reduce(hashes.values, width).view(np.int64), hashes.starts, counts
    )


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts: word ``hashes`` per text, and word byte offsets into ``lowered``."""

    hashes: RaggedArray
    lowered: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: RaggedArray, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text into words on the given ASCII separators."""
    lowered = _LOWERCASE_TABLE.take(texts.values)
    in_word = np.isin(np.arange(256), list(separators), invert=True).take(lowered)
    continues_word = np.zeros(len(lowered) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = RaggedArray(
        _hash_spans(lowered, starts, ends), np.searchsorted(starts, texts.offsets)
    )
    return TokenizedTexts(hashes, lowered, starts, ends)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans of any length in 8-byte chunks."""
    chunk_counts = (ends - starts + 7) // 8
    positions = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = np.repeat(ends, chunk_counts) - positions
    chunks = (
        read_uint64_windows(data)[positions]
        & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    salt = remaining_bytes.astype(np.uint64)
    return np.add.reduceat(
        _combine_hashes(_combine_hashes(salt, chunks), salt),
        lengths_to_offsets(chunk_counts)[:-1],
    )
