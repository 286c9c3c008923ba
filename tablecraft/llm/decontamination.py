"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document can only meet the overlap threshold if it contains one of the rarest few (the window's
prefix), so only those are used as join keys. Length and position filters then prune candidates
where the window cannot fit, and the rest are verified against the actual words.

Neither side is collected, and the corpus is scanned twice but never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    when,
)

from tablecraft.llm.bloom import broadcast_bloom_filter, may_contain
from tablecraft.llm.frames import (
    DOCUMENT_KEY,
    join_documents,
    map_texts,
    text_hash,
    uses_columns,
)
from tablecraft.llm.hashing import TokenizedTexts, hash_ngrams, split_words
from tablecraft.llm.ragged import RaggedArray, concat_ranges
from tablecraft.operators.joins import join_lookup
from tablecraft.scratch import Materializer, materialize, workspace

# Matches a word in lowercased text: a run of anything but ASCII punctuation, spaces and controls.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = re.sub(_WORD.encode(), b"", bytes(range(128)))

_CANDIDATE_SCHEMA = "text_hash long, n_words long, shingle long, position long, lead long, context binary"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching a benchmark passage in a document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of the same length if at least ``min_percent`` of its shingles appear
    at the same offsets. 100 requires an exact word match; lower values also detect edited passages.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.min_percent <= 100
        ):
            raise ValueError(f"Impossible settings: {self}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report, for each row of ``docs``, the words covered by a matching ``benchmark`` window.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``hit_words`` (sorted zero-based positions),
    the sorted ``item_ids`` with a matching window, and ``contaminated``.

    Null and empty texts have no words, on either side. An item with a null id contributes to
    ``hit_words`` but not to ``item_ids``. Rows with a null or duplicate ``doc_id`` are each evaluated
    on their own text, and duplicate items count once. Texts are never truncated.
    """
    with workspace(docs.sparkSession) as materializer:
        item_windows = materializer(_build_benchmark_windows(benchmark, overlap))
        windows = item_windows.select("window", "width", "shingles").distinct()
        widths = [
            row.width for row in item_windows.select("width").distinct().collect()
        ]
        prefixes = materializer(_prefixes(windows, docs, widths, overlap, materializer))
        candidates = materializer(
            _find_candidate_matches(docs, prefixes, widths, overlap)
        )
        matches = materializer(_verify_matches(candidates, prefixes))

        positions = sequence("start", col("start") + F.size("window") - 1)
        word_hits = matches.select(*DOCUMENT_KEY, explode(positions).alias("place"))
        item_hits = join_lookup(
            matches.drop("start").distinct(), item_windows, ["window"], "inner"
        )
        all_hits = word_hits.unionByName(
            item_hits.select(*DOCUMENT_KEY, "item_id"), True
        )
        hits_by_doc = all_hits.groupBy(DOCUMENT_KEY).agg(
            sort_array(collect_set("place")).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        report = join_documents(
            candidates.filter(col("shingle").isNull()), hits_by_doc
        ).select(
            *DOCUMENT_KEY,
            "n_words",
            coalesce("hit_words", array()).alias("hit_words"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("hit_words").isNotNull().alias("contaminated"),
        )
        return materialize(report)


@uses_columns("doc_id", "text")
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated."""
    contaminated_keys = materialize(
        find_contamination(docs, benchmark, overlap)
        .filter("contaminated")
        .select(DOCUMENT_KEY)
    )
    return join_documents(
        docs.select("*", text_hash()), contaminated_keys, "left_anti"
    ).drop("text_hash")


def _extract_words(lowercase_col: str) -> Column:
    return regexp_extract_all(col(lowercase_col).cast("string"), lit(_WORD), 0)


def _extract_word_spans(
    words: TokenizedTexts, first_idx: np.ndarray, last_idx: np.ndarray
) -> pa.Array:
    """Return the lowercased text of each span from word ``first_idx`` to ``last_idx``, inclusive."""
    starts = words.starts[first_idx]
    return RaggedArray.cut(
        words.lowered, starts, words.ends[last_idx] - starts
    ).to_binary()


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per item window, with its words, shingle ``width`` and shingle hashes."""

    def build_windows(texts: pa.Array, item_ids: pa.Array) -> tuple:
        words = split_words(RaggedArray.of_bytes(texts), _SEPARATORS)
        sizes = np.minimum(words.hashes.lengths, overlap.window_words)
        counts = np.where(sizes > 0, words.hashes.lengths - sizes + 1, 0)
        item_idx = np.repeat(np.arange(len(texts)), counts)
        start = concat_ranges(words.hashes.starts, counts)
        size = sizes[item_idx]
        width = np.minimum(size, overlap.shingle_words)
        windows = RaggedArray.cut(words.hashes.values, start, size)
        shingles_by_width = {n: hash_ngrams(windows, n) for n in set(width.tolist())}
        shingles = [shingles_by_width[n][row] for row, n in enumerate(width.tolist())]
        return (
            item_ids.take(item_idx),
            _extract_word_spans(words, start, start + size - 1),
            width,
            shingles,
        )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    output_schema = f"item_id {id_type}, window binary, width int, shingles array<long>"
    windows = map_texts(
        benchmark.select("text", "item_id"), build_windows, output_schema
    )
    return windows.withColumn("window", _extract_words("window"))


def _count_shingles(bloom: Broadcast, widths: Sequence[int], texts: pa.Array) -> tuple:
    hashes = split_words(RaggedArray.of_bytes(texts), _SEPARATORS).hashes
    shingles = np.concatenate(
        [hash_ngrams(hashes, width).values for width in widths or [1]]
    )
    return np.unique(shingles[may_contain(bloom, shingles)], return_counts=True)


def _prefixes(
    windows: DataFrame,
    docs: DataFrame,
    widths: Sequence[int],
    overlap: OverlapConfig,
    materializer: Materializer,
) -> DataFrame:
    """Select each window's prefix: its k + 1 rarest shingles, where k mismatches are allowed."""
    num_shingles = F.size("shingles")
    max_mismatches = num_shingles - ceil(num_shingles * overlap.min_percent / 100)
    shingles = materializer(
        windows.select(
            "window",
            "width",
            max_mismatches.alias("spare"),
            posexplode("shingles").alias("offset", "shingle"),
        )
    )
    count_kernel = partial(
        _count_shingles, broadcast_bloom_filter(shingles, "shingle"), widths
    )
    partial_counts = map_texts(
        docs.select("text"), count_kernel, "shingle long, seen long"
    )
    frequencies = materializer(
        partial_counts.groupBy("shingle").agg(F.sum("seen").alias("seen"))
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("seen"), "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(rarest_first)
    )
    return ranked.filter((col("rank") <= col("spare") + 1) & col("seen").isNotNull())


def _find_candidate_matches(
    docs: DataFrame, prefixes: DataFrame, widths: Sequence[int], overlap: OverlapConfig
) -> DataFrame:
    """Return candidate positions of prefix shingles, plus one null-shingle row per document.

    ``context`` is the text a matching window could span, starting ``lead`` words before the shingle.
    """
    bloom = broadcast_bloom_filter(prefixes, "shingle")

    def find_candidates(texts: pa.Array, *key_columns: pa.Array) -> list:
        words = split_words(RaggedArray.of_bytes(texts), _SEPARATORS)
        n_words = words.hashes.lengths
        null_columns = [
            pa.nulls(len(texts), dtype)
            for dtype in [pa.int64()] * 3 + [pa.large_binary()]
        ]
        chunks = [[np.arange(len(texts)), *null_columns]]
        for width in widths:
            shingles = hash_ngrams(words.hashes, width)
            hit_idx = np.flatnonzero(may_contain(bloom, shingles.values))
            rows = shingles.rows_at(hit_idx)
            position = hit_idx - shingles.starts[rows]
            max_offset = (
                overlap.window_words - width if width == overlap.shingle_words else 0
            )
            lead = np.minimum(position, max_offset)
            lookahead = np.minimum(n_words[rows] - position, width + max_offset)
            word_idx = words.hashes.starts[rows] + position
            context = _extract_word_spans(
                words, word_idx - lead, word_idx + lookahead - 1
            )
            chunks.append([rows, shingles.values[hit_idx], position, lead, context])
        rows, *match_columns = (
            pa.concat_arrays([*map(pa.array, column)]) for column in zip(*chunks)
        )
        return [
            *(column.take(rows) for column in (*key_columns, pa.array(n_words))),
            *match_columns,
        ]

    output_schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_CANDIDATE_SCHEMA}"
    )
    return map_texts(
        docs.select("text", "doc_id", text_hash()), find_candidates, output_schema
    )


def _verify_matches(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join candidates to prefixes on shingle and return the ``start`` of each verified ``window``."""
    size, width = F.size("window"), col("width")
    start = col("position") - col("offset")
    long_enough = col("n_words") >= size
    in_bounds = (start >= 0) & (start + size <= col("n_words"))
    aligned_words = F.slice(
        _extract_words("context"), col("lead") - col("offset") + 1, size
    )
    joined = join_lookup(
        candidates.filter(col("shingle").isNotNull()), prefixes, ["shingle"], "inner"
    )
    filtered = joined.filter(long_enough & in_bounds)

    def matches_window(words: Column) -> Column:
        mismatches = F.filter(
            sequence(lit(1), size - width + 1),
            lambda pos: F.slice(words, pos, width) != F.slice("window", pos, width),
        )
        return F.size(mismatches) <= col("spare")

    verified = filtered.filter(
        when(in_bounds, exists(array(aligned_words), matches_window))
    )
    return verified.select(*DOCUMENT_KEY, "window", start.alias("start")).distinct()
