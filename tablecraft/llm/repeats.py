"""Exact substring deduplication of a corpus using sharded suffix arrays.

A window is a substring of length ``window_bytes``. Its anchor (minimizer) is the hash of its
lowest-hashing substring, so identical windows share an anchor and can be routed to the same shard.

1. Group consecutive windows with the same anchor into runs. A run whose anchor occurs only once
   contains only first occurrences, so its bytes do not need to be shuffled.
2. Extract the bytes of the remaining runs as passages. Keep the earliest copy of each passage,
   deduplicating map-side first, and partition the distinct passages into shards by anchor.
3. Build a suffix array per shard to group identical windows and find each one's first occurrence.
4. Treat every other window as a repeat and remove its bytes.

Passages whose anchor is too frequent for one shard are processed recursively with a longer anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from tablecraft.llm.frames import (
    DOCUMENT_KEY,
    append_columns,
    join_documents,
    map_groups,
    map_texts,
    uses_columns,
)
from tablecraft.llm.hashing import sliding_reduce
from tablecraft.llm.ragged import RaggedArray, changes, concat_ranges
from tablecraft.llm.suffix_array import permuted_lcp, build_suffix_array
from tablecraft.operators.joins import join_lookup
from tablecraft.scratch import Materializer, materialize, workspace

# The largest shuffles pack two 32-bit values into one long. ``place`` packs a text hash (the
# tiebreaker for texts that share an id) and a byte offset. ``span`` packs the start and exclusive
# end of a range of window offsets.
_HALF_BITS = 32
_LOW_BITS_MASK = 2**_HALF_BITS - 1

# Anchors whose total passage length is at most this many windows are sharded by the 4 KiB segment
# in which they first occur. Together, the two limits keep a segment from overflowing a shard.
_RARE_LOAD_WINDOWS = 16
_SEGMENT_BITS = 12


@dataclass(frozen=True)
class RepeatConfig:
    """Substring deduplication settings. ``window_bytes`` is the minimum length of a repeat.

    The other settings only affect performance. A task needs about 100 times ``shard_bytes`` of
    memory.
    """

    window_bytes: int = 100
    anchor_bytes: int = 32
    shard_bytes: int = 2**21

    def __post_init__(self) -> None:
        if not 2 <= self.anchor_bytes <= self.window_bytes <= self.shard_bytes // 8:
            raise ValueError(f"Impossible settings: {self}")


@uses_columns("doc_id", "text")
def cut_repeats(docs: DataFrame, repeats: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Remove every byte covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by integer ``doc_id``, then by offset. Matches may overlap but never
    cross documents. Adds ``removed_spans`` (maximal byte ranges), ``kept_bytes`` and ``kept_text``,
    which also omits any multi-byte character split by a span boundary.

    Null texts are treated as empty, and texts are never truncated. Rows with a null id cannot be
    ordered, so they are left unchanged and never match. Duplicate rows get the same result.
    Different texts that share an id are ordered by hash.
    """

    def remove_spans(
        texts: pa.Array, doc_ids: pa.Array, first_spans: pa.Array
    ) -> Iterator[tuple]:
        rows = zip(
            RaggedArray.of_bytes(texts),
            doc_ids.to_pylist(),
            RaggedArray.of_lists(first_spans),
        )
        for text, doc_id, spans in rows:
            bounds = (
                []
                if doc_id is None
                else _find_removal_boundaries(len(text), spans, repeats.window_bytes)
            )
            kept_parts = [
                text[a:b].tobytes()
                for a, b in zip([0, *bounds[1::2]], [*bounds[::2], None])
            ]
            kept_text = "".join(part.decode(errors="ignore") for part in kept_parts)
            yield list(zip(bounds[::2], bounds[1::2])), b"".join(kept_parts), kept_text

    with workspace(docs.sparkSession) as store:
        spans = _find_first_occurrences(
            _split_into_chunks(docs, repeats), repeats, store
        )
        first_spans = materialize(
            spans.withColumn("text_hash", shiftright("place", _HALF_BITS))
            .groupBy(DOCUMENT_KEY)
            .agg(flatten(collect_list("spans")).alias("firsts"))
        )
    return append_columns(
        join_documents(docs.withColumn("text_hash", _short_text_hash()), first_spans),
        ["text", "doc_id", "firsts"],
        lambda *columns: zip(*remove_spans(*columns)),
        "removed_spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string",
    ).drop("text_hash", "firsts")


@uses_columns("doc_id", "text")
def drop_repeats(docs: DataFrame, repeats: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Replace each text with its :func:`cut_repeats` output and drop rows that become blank."""
    is_unchanged = size("removed_spans") == 0
    remaining = cut_repeats(docs, repeats).filter(
        is_unchanged | col("kept_text").rlike(r"\S")
    )
    text = when(is_unchanged, col("text")).otherwise(col("kept_text"))
    return remaining.withColumn("text", text).select(docs.columns)


def _short_text_hash() -> Column:
    return shiftrightunsigned(xxhash64("text"), _HALF_BITS + 1)


def _split_into_chunks(docs: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Split texts into overlapping ``bytes`` chunks so that each window is in exactly one chunk."""
    stride = repeats.shard_bytes // 8
    text = col("text").cast("binary")
    offset = col("offset")
    last_start = length(text) - repeats.window_bytes
    exploded = docs.filter(col("doc_id").isNotNull() & (last_start >= 0)).select(
        text.alias("bytes"),
        col("doc_id").cast("long"),
        shiftleft(_short_text_hash(), _HALF_BITS).alias("place"),
        explode(sequence(lit(0), last_start, lit(stride))).alias("offset"),
    )
    chunk = substring("bytes", offset + 1, stride + repeats.window_bytes - 1)
    return exploded.withColumns({"bytes": chunk, "place": col("place") + offset}).drop(
        "offset"
    )


def _find_first_occurrences(
    chunks: DataFrame, repeats: RepeatConfig, store: Materializer
) -> DataFrame:
    """Return ``spans`` covering the first occurrence of each distinct window in the chunks."""
    kernels = _RepeatKernels(repeats.window_bytes, repeats.anchor_bytes)
    runs = map_texts(
        chunks,
        kernels.list_runs,
        "anchor long, sightings long, doc_id long, place long, span long",
    )
    unique_spans = store(
        runs.groupBy("anchor")
        .agg(
            F.sum("sightings").alias("seen"),
            *(F.min(c).alias(c) for c in runs.columns[2:]),
        )
        .filter("seen = 1")
        .repartition("doc_id", "place")
        .groupBy("doc_id", "place")
        .agg(collect_list("span").alias("spans"))
    )
    with_spans = chunks.join(unique_spans, ["doc_id", "place"], "left").select(
        *chunks.columns, "spans"
    )
    schema = "anchor long, bytes binary, doc_id long, place long"
    passages = store(
        map_texts(
            with_spans, kernels.cut_passages, schema, combine=_deduplicate_passages
        )
        .groupBy("anchor", "bytes")
        .agg(F.min(struct("doc_id", "place")).alias("earliest"))
        .select("anchor", "bytes", "earliest.*")
    )
    segment = xxhash64("doc_id", shiftright("place", _SEGMENT_BITS))
    anchor_stats = store(
        passages.groupBy("anchor").agg(
            F.sum(length("bytes")).alias("load"),
            min_by(segment, "doc_id").alias("home"),
        )
    )
    is_hot = col("load") > repeats.shard_bytes // 2
    non_hot_bytes = F.sum(when(~is_hot, col("load")))
    hot_count, total_bytes = anchor_stats.agg(count_if(is_hot), non_hot_bytes).first()
    first_spans = unique_spans
    if hot_count:
        hot_anchors = store(anchor_stats.filter(is_hot))
        skewed = store(
            join_lookup(passages, hot_anchors, ["anchor"], "left_semi").select(
                chunks.columns
            )
        )
        # The recursion terminates because a window-length anchor has only one distinct passage.
        next_config = replace(
            repeats, anchor_bytes=min(2 * repeats.anchor_bytes, repeats.window_bytes)
        )
        first_spans = first_spans.unionByName(
            _find_first_occurrences(skewed, next_config, store)
        )
        passages = join_lookup(passages, hot_anchors, ["anchor"], "left_anti")
    # Co-locate rare anchors by the segment they first occur in, so overlapping passages can merge.
    is_rare = col("load") <= _RARE_LOAD_WINDOWS * repeats.window_bytes
    shard_key = when(is_rare, col("home")).otherwise(col("anchor"))
    shard = pmod(shard_key, math.ceil((total_bytes or 1) / repeats.shard_bytes)).alias(
        "shard"
    )
    shards = passages.join(anchor_stats, "anchor").select(shard, *chunks.columns)
    shard_spans = map_groups(
        shards, ["shard"], kernels.search, "doc_id long, place long, span long"
    )
    return first_spans.unionByName(
        shard_spans.select("doc_id", "place", array("span").alias("spans"))
    )


def _deduplicate_passages(passages: pa.Table) -> pa.Table:
    """Keep the earliest copy of each passage, so a task shuffles a common passage only once."""
    codes = passages["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort(
        [passages["place"].to_numpy(), passages["doc_id"].to_numpy(), codes]
    )
    return passages.take(order[changes(codes[order])])


def _pack_spans(positions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    offsets = positions & _LOW_BITS_MASK
    return offsets << _HALF_BITS | offsets + counts


def _find_gaps(
    spans: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the gaps between disjoint spans within ``[start, end)``."""
    spans = np.sort(spans)
    starts = np.concatenate([[start], spans & _LOW_BITS_MASK])
    ends = np.concatenate([spans >> _HALF_BITS, [end]])
    non_empty = starts < ends
    return starts[non_empty], ends[non_empty]


def _find_removal_boundaries(
    text_size: int, first_spans: np.ndarray, window_bytes: int
) -> list[int]:
    """Return alternating start and end offsets of the maximal byte ranges covered by repeats."""
    starts, ends = _find_gaps(first_spans, 0, text_size - window_bytes + 1)
    bounds: list[int] = []
    for start, end in zip(starts.tolist(), (ends + window_bytes - 1).tolist()):
        if bounds and start <= bounds[-1]:
            bounds[-1] = end
        else:
            bounds += [start, end]
    return bounds


@dataclass(frozen=True)
class _RepeatKernels:
    """Executor-side kernels. Each takes the ``bytes``, ``doc_id`` and ``place`` columns first."""

    window: int
    anchor: int

    def list_runs(
        self, texts: pa.Array, doc_ids: pa.Array, positions: pa.Array
    ) -> tuple:
        """Return each run with the number of positions at which its anchor occurs in it."""
        rows, offsets, counts, anchors, occurrences = self._runs(
            RaggedArray.of_bytes(texts)
        )
        bases = positions.to_numpy()[rows]
        return (
            anchors,
            occurrences,
            doc_ids.take(rows),
            bases,
            _pack_spans(bases + offsets, counts),
        )

    def cut_passages(
        self,
        texts: pa.Array,
        doc_ids: pa.Array,
        positions: pa.Array,
        unique_spans: pa.Array,
    ) -> tuple:
        """Extract the bytes of the runs not covered by ``unique_spans``."""
        chunks = RaggedArray.of_bytes(texts)
        bases = positions.to_numpy() & _LOW_BITS_MASK
        limits = bases + chunks.lengths - self.window + 1
        starts, ends = zip(
            *map(_find_gaps, RaggedArray.of_lists(unique_spans), bases, limits)
        )
        chunk_idx = np.repeat(np.arange(len(chunks)), [*map(len, starts)])
        starts = np.concatenate(starts) - bases[chunk_idx]
        ends = np.concatenate(ends) - bases[chunk_idx]
        tail = self.window - 1
        candidates = RaggedArray.cut(
            chunks.values, chunks.starts[chunk_idx] + starts, ends - starts + tail
        )
        rows, offsets, counts, anchors, _ = self._runs(candidates)
        passages = RaggedArray.cut(
            candidates.values, candidates.starts[rows] + offsets, counts + tail
        )
        passage_positions = (
            positions.to_numpy()[chunk_idx[rows]] + starts[rows] + offsets
        )
        return (
            anchors,
            passages.to_binary(),
            doc_ids.take(chunk_idx[rows]),
            passage_positions,
        )

    def search(self, texts: pa.Array, doc_ids: pa.Array, positions: pa.Array) -> tuple:
        """Find the spans of first occurrences in one shard."""
        corpus_order = np.lexsort([positions.to_numpy(), doc_ids.to_numpy()])
        shard, ids, bases = self._merged(
            *(arr.take(corpus_order) for arr in (texts, doc_ids, positions))
        )
        suffix_array = build_suffix_array(shard.values)
        group_ids = np.cumsum(
            permuted_lcp(shard.values, suffix_array)[suffix_array] < self.window
        )
        is_window_start = np.zeros(len(suffix_array), bool)
        is_window_start[self._window_starts(shard)] = True
        valid = is_window_start[suffix_array]
        first_offsets = np.sort(
            np.minimum.reduceat(
                suffix_array[valid], np.flatnonzero(changes(group_ids[valid]))
            )
        )
        span_starts = np.flatnonzero(
            changes(first_offsets - np.arange(len(first_offsets)))
        )
        rows = shard.rows_at(first_offsets[span_starts])
        span_positions = bases[rows] + first_offsets[span_starts] - shard.starts[rows]
        return (
            ids[rows],
            span_positions,
            _pack_spans(
                span_positions, np.diff(span_starts, append=len(first_offsets))
            ),
        )

    def _merged(self, texts: pa.Array, doc_ids: pa.Array, positions: pa.Array) -> tuple:
        """Merge each passage into the previous one when their windows are contiguous."""
        passages = RaggedArray.of_bytes(texts)
        ids = doc_ids.to_numpy()
        bases = positions.to_numpy()
        tail = self.window - 1
        is_head = changes(ids) | (bases != np.roll(bases + passages.lengths - tail, 1))
        overlap = np.where(is_head, 0, tail)
        trimmed = RaggedArray.cut(
            passages.values, passages.starts + overlap, passages.lengths - overlap
        )
        offsets = trimmed.offsets[np.append(is_head, True)]
        return RaggedArray(trimmed.values, offsets), ids[is_head], bases[is_head]

    def _window_starts(self, texts: RaggedArray) -> np.ndarray:
        return concat_ranges(texts.starts, texts.lengths - self.window + 1)

    def _runs(self, texts: RaggedArray) -> tuple[np.ndarray, ...]:
        """Return each run's row index, offset, window count, anchor and anchor occurrence count."""
        hashes = sliding_reduce(texts.values.astype(np.uint64), self.anchor).view(
            np.int64
        )
        sort_keys = hashes & ~_LOW_BITS_MASK | np.arange(len(hashes))
        starts = self._window_starts(texts)
        minimizers = sliding_reduce(
            sort_keys, self.window - self.anchor + 1, np.minimum
        )[starts]
        change_points = np.flatnonzero(changes(minimizers))
        anchors = hashes[minimizers[change_points] & _LOW_BITS_MASK]
        rows = texts.rows_at(starts[change_points])
        run_starts = np.flatnonzero(changes(anchors) | changes(rows))
        first_windows = change_points[run_starts]
        rows = rows[run_starts]
        return (
            rows,
            starts[first_windows] - texts.starts[rows],
            np.diff(first_windows, append=len(starts)),
            anchors[run_starts],
            np.diff(run_starts, append=len(change_points)),
        )
