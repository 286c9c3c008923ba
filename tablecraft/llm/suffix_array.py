"""Build suffix arrays by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

The algorithms are from Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array
Construction" (2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array"
(2009). They run inside a single task, on one shard.
"""

from __future__ import annotations

import numpy as np

from tablecraft.llm.hashing import read_uint64_windows
from tablecraft.llm.ragged import changes, lengths_to_offsets, concat_ranges

_UNFILLED = -1
_NO_SYMBOL = -1

# For batches with fewer suffixes than this, a plain loop is faster than vectorized operations.
_SMALL_BATCH_SIZE = 96


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of a byte array, in lexicographic suffix order."""
    if not len(data):
        return np.zeros(0, np.intp)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its suffix array predecessor.

    Most values are one less than at the previous position. Only the remaining (irreducible)
    positions are compared directly.
    """
    size = len(data)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessor) == 1) & (
        data[:-1] == data.take(predecessor[:-1], mode="clip")
    )
    match_ends = np.zeros(size, np.intp)
    starts = np.flatnonzero(~is_reducible)
    pos = starts
    pred_pos = predecessor[starts]
    words = read_uint64_windows(data)
    while len(starts):
        difference = words[pos] ^ words[pred_pos]
        equal_bytes = np.bitwise_count((difference - 1) & ~difference) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(pos, pred_pos))
        match_ends[starts] = pos + step
        active = np.flatnonzero(step == 8)
        starts = starts[active]
        pos = pos[active] + 8
        pred_pos = pred_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends in a unique 0 sentinel."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_ascending = np.repeat(
        text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)
    )
    is_s_type = np.append(is_ascending, True)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    suffix_array = buckets.induce(lms_positions)
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        suffix_array[is_lms[suffix_array]]
    ]
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = _sort_suffixes(names)
    return buckets.induce(lms_positions[lms_order])


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    is_new = changes(lengths)
    same_length = np.flatnonzero(~is_new)
    pos = concat_ranges(starts[same_length], lengths[same_length])
    pred_pos = pos + np.repeat(
        starts[same_length - 1] - starts[same_length], lengths[same_length]
    )
    differs = text[pos] != text[pred_pos]
    is_new[same_length] = np.logical_or.reduceat(
        differs, lengths_to_offsets(lengths[same_length])[:-1]
    )
    names = np.empty(len(lms_order), np.min_scalar_type(-1 - np.count_nonzero(is_new)))
    names[lms_order] = np.cumsum(is_new) - 1
    return names


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self.text = text
        alphabet_size = int(text.max()) + 1
        type_counts = np.bincount(
            2 * text.astype(np.intp) + is_s_type, minlength=2 * alphabet_size
        )
        self.bounds = lengths_to_offsets(type_counts)
        self.is_smaller_slot = np.repeat(
            np.arange(len(type_counts)) % 2 == 1, type_counts
        )
        self.larger_before = np.roll(np.where(is_s_type, _NO_SYMBOL, text), 1)
        self.smaller_before = np.roll(np.where(is_s_type, text, _NO_SYMBOL), 1)
        self.smaller_before[0] = _NO_SYMBOL

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        # Position 0 has no predecessor, so it is a safe placeholder for unseeded S-type slots.
        suffix_array = np.where(self.is_smaller_slot, 0, _UNFILLED)
        _append_to_buckets(
            suffix_array,
            self.bounds[1::2].copy(),
            lms_suffixes,
            self.text[lms_suffixes],
        )
        _induce_sort(suffix_array, self.bounds[:-1:2].copy(), self.larger_before)
        reversed_array = np.where(
            self.is_smaller_slot[::-1], _UNFILLED, suffix_array[::-1]
        )
        reversed_array[-1] = suffix_array[0]
        _induce_sort(
            reversed_array, len(suffix_array) - self.bounds[2::2], self.smaller_before
        )
        return reversed_array[::-1]


def _induce_sort(
    suffix_array: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan the slots, appending each suffix's preceding suffix to its bucket if it has a symbol.

    All slots before the first unfilled one are final, so they can be processed as one batch.
    """
    slots = memoryview(suffix_array)
    next_free = memoryview(heads)
    prev_view = memoryview(prev_symbols)
    offset, batch_size = 0, _SMALL_BATCH_SIZE
    while offset < len(suffix_array):
        lookahead = suffix_array[offset : offset + 4 * batch_size]
        min_index = int(lookahead.argmin())
        batch_size = (
            min_index if slots[offset + min_index] == _UNFILLED else len(lookahead)
        )
        if batch_size >= _SMALL_BATCH_SIZE:
            symbols = prev_symbols[lookahead[:batch_size]]
            inducing = np.flatnonzero(symbols != _NO_SYMBOL)
            _append_to_buckets(
                suffix_array, heads, lookahead[inducing] - 1, symbols[inducing]
            )
        else:
            batch_size = _SMALL_BATCH_SIZE
            for suffix in slots[offset : offset + batch_size]:
                if (symbol := prev_view[suffix]) != _NO_SYMBOL:
                    slots[next_free[symbol]] = suffix - 1
                    next_free[symbol] += 1
        offset += batch_size


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    suffixes: np.ndarray,
    symbols: np.ndarray,
) -> None:
    """Write suffixes at the heads of their symbols' buckets, preserving order within each."""
    symbol_order = symbols.argsort(kind="stable")
    symbols = symbols[symbol_order]
    run_starts = np.flatnonzero(changes(symbols))
    bucket_ids = symbols[run_starts]
    counts = np.append(run_starts[1:], len(symbols)) - run_starts
    suffix_array[
        np.repeat(heads[bucket_ids] - run_starts, counts) + np.arange(len(symbols))
    ] = suffixes[symbol_order]
    heads[bucket_ids] += counts
