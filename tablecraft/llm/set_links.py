"""Find spanning edges between the similar sets of a tile, comparing only sets sharing a rare token.

With tokens sorted globally by ascending frequency, two similar sets must share a prefix token, and
its position bounds their overlap. These are the prefix and positional filters of Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008). They produce no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tablecraft.llm.ragged import RaggedArray, concat_ranges


class PrefixEntries(NamedTuple):
    """Prefix ``tokens`` of the sets in ``rows``: each may be the first shared with a similar set.

    ``needs`` is a set's contribution to the required overlap, and ``rooms`` is its remaining slack
    at the token's position. Two sets pass the positional filter at a token only if each one's
    ``needs`` is at most the other's ``rooms``.
    """

    rows: np.ndarray
    tokens: np.ndarray
    needs: np.ndarray
    rooms: np.ndarray

    @classmethod
    def of(
        cls, sets: RaggedArray, token_counts: np.ndarray, min_percent: int
    ) -> PrefixEntries:
        """Build the prefix entries of sets whose tokens are indices into ``token_counts``."""
        frequency_order = np.argsort(token_counts, kind="stable")
        sizes = sets.lengths
        ranks = np.argsort(frequency_order)[sets.values]
        sorted_keys = np.sort(
            np.repeat(np.arange(len(sets)), sizes) * len(token_counts) + ranks
        )
        prefix_lengths = np.minimum(sizes * (100 - min_percent) // 100 + 1, sizes)
        rows = np.repeat(np.arange(len(sets)), prefix_lengths)
        tokens = frequency_order[
            sorted_keys[concat_ranges(sets.starts, prefix_lengths)] % len(token_counts)
        ]
        required = min_percent * sizes[rows]
        slack = (100 + min_percent) * (
            sizes[rows] - concat_ranges(0, prefix_lengths)
        ) - required
        return cls(rows, tokens, required, slack).take(token_counts[tokens] > 1)

    def take(self, indexer: np.ndarray | slice) -> PrefixEntries:
        """Select entries by index array, boolean mask or slice."""
        return PrefixEntries(*(column[indexer] for column in self))

    def hopeful(self) -> PrefixEntries:
        """Prune entries that fail the positional filter even against their token's best bounds."""
        tokens, inverse = np.unique(self.tokens, return_inverse=True)
        min_required = np.full(len(tokens), np.iinfo(np.int64).max)
        max_slack = np.zeros(len(tokens), np.int64)
        np.minimum.at(min_required, inverse, self.needs)
        np.maximum.at(max_slack, inverse, self.rooms)
        return self.take(
            (min_required[inverse] <= self.rooms) & (self.needs <= max_slack[inverse])
        )

    def met_by(self, probe: PrefixEntries) -> np.ndarray:
        """Return one set's candidate rows, with duplicates. ``self.tokens`` must be sorted."""
        starts = self.tokens.searchsorted(probe.tokens)
        counts = self.tokens.searchsorted(probe.tokens, side="right") - starts
        matches = self.take(concat_ranges(starts, counts))
        mask = (matches.needs <= probe.rooms.repeat(counts)) & (
            probe.needs.repeat(counts) <= matches.rooms
        )
        return matches.rows[mask]


def find_spanning_edges(
    labels: np.ndarray, sets: RaggedArray, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Link each label to the minimum label in its connected component of similar, non-empty sets.

    Overlapping tiles therefore produce mostly the same edges. Sets with the same label are treated
    as already connected. A tile of near-duplicates needs only a single pass.
    """
    _, codes, token_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    encoded = RaggedArray(codes, sets.offsets)
    sizes = sets.lengths
    token_mask = np.zeros(len(token_counts), bool)

    def are_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
        other_sets = RaggedArray.cut(
            codes, encoded.starts[other_rows], sizes[other_rows]
        )
        token_mask[encoded[row]] = True
        overlap = np.add.reduceat(
            token_mask[other_sets.values], other_sets.starts, dtype=np.int64
        )
        token_mask[encoded[row]] = False
        return 100 * overlap >= min_percent * (sizes[row] + sizes[other_rows] - overlap)

    if are_similar(0, np.arange(1, len(sets))).all():
        components = [np.unique(labels).tolist()]
    else:
        entries = PrefixEntries.of(encoded, token_counts, min_percent).hopeful()
        components = _iter_components(labels, entries, are_similar)
    return (
        (min_label, label)
        for min_label, *others in map(sorted, components)
        for label in others
    )


def _iter_components(
    labels: np.ndarray,
    entries: PrefixEntries,
    are_similar: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[list[int]]:
    """Yield the labels of each connected component, comparing a set only with unvisited sets."""
    row_offsets = entries.rows.searchsorted(np.arange(len(labels) + 1))
    unvisited = np.diff(row_offsets) > 0
    rows_by_label: dict[int, list[int]] = defaultdict(list)
    for row, label in zip(
        np.flatnonzero(unvisited).tolist(), labels[unvisited].tolist()
    ):
        rows_by_label[label].append(row)
    index = entries.take(np.argsort(entries.tokens))
    n_unvisited = n_indexed = np.count_nonzero(unvisited)

    def mark_visited(rows: list[int]) -> list[int]:
        nonlocal n_unvisited
        unvisited[rows] = False
        n_unvisited -= len(rows)
        return rows

    while rows_by_label:
        root, rows = rows_by_label.popitem()
        component, frontier = [root], mark_visited(rows)
        while frontier and n_unvisited:
            if 2 * n_unvisited < n_indexed:
                index, n_indexed = index.take(unvisited[index.rows]), n_unvisited
            row = frontier.pop()
            matches = index.met_by(
                entries.take(slice(row_offsets[row], row_offsets[row + 1]))
            )
            if len(candidates := np.unique(matches[unvisited[matches]])):
                for label in np.unique(
                    labels[candidates[are_similar(row, candidates)]]
                ).tolist():
                    component.append(label)
                    frontier += mark_visited(rows_by_label.pop(label))
        yield component
