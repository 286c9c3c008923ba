"""Rule-based quality filtering using text statistics and per-host boilerplate line removal.

Implemented entirely with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tablecraft.llm.frames import DOCUMENT_KEY, join_documents, text_hash, uses_columns
from tablecraft.operators.joins import enrich, join_lookup
from tablecraft.scratch import materialize, workspace

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
# Any run of whitespace within a line, other than a single space.
_IRREGULAR_WHITESPACE = r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the filtering rules.

    A line is boilerplate if it appears in more than ``max_line_documents`` of its host's
    documents, regardless of the host's size. A document is flagged as ``depleted`` if less than
    ``min_kept_percent`` of its characters remain after those lines are removed.

    If ``max_line_percent`` is set, a line is exempt when it appears in at most that percentage of
    its host's documents and in at most ``max_rare_line_documents`` of them.
    """

    max_line_documents: int = 2
    max_line_percent: float = 0.0
    min_kept_percent: int = 30
    min_words: int = 10
    repeat_window_words: int = 5
    max_repeat_percent: int = 20
    max_rare_line_documents: int = 3


@uses_columns("doc_id", "text", "source")
def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove each host's boilerplate lines and flag the documents that pass as ``kept``.

    The host is the ``source`` column. Line comparison ignores case, spacing and numeric values.
    Adds the columns from :func:`with_text_statistics`, plus ``n_removed_lines``, ``clean_text``
    and ``depleted``.

    Null text is treated as empty and fails the minimum word count. Blank lines are never removed.
    Rows with a null source are grouped as one host. Duplicate rows count as one document and get
    the same result; rows with a shared or null ID are distinguished by their text. Texts are not
    truncated.
    """
    stats_df = with_text_statistics(docs, rules).select("*", text_hash())
    # Use a sort-merge join: the removal table grows with the corpus and must not be broadcast.
    joined_df = join_documents(
        stats_df, _find_boilerplate_lines(docs, rules).hint("merge")
    )
    text = coalesce("text", lit(""))

    def remove_boilerplate(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    clean_text = _evaluate_once(split(text, "\n"), remove_boilerplate)
    is_depleted = length("clean_text") * 100.0 < length(text) * float(
        rules.min_kept_percent
    )
    return (
        joined_df.withColumn("n_removed_lines", coalesce(array_size("removed"), lit(0)))
        .withColumn(
            "clean_text", when(col("removed").isNull(), text).otherwise(clean_text)
        )
        .withColumn("depleted", is_depleted)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
        .drop("text_hash", "removed")
    )


@uses_columns("text")
def with_text_statistics(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add per-document text statistics.

    The columns are ``n_words``, ``word_chars`` (total characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines that duplicate an earlier line), ``n_repeat_words`` (words covered by
    repeated n-grams) and ``base_failed`` (whether the text is too short or too repetitive).
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    words = col("words")
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": _evaluate_once(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window_words),
    }
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        docs.withColumn("words", regexp_extract_all(text, lit(_WORD), 0))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .drop("words")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    An expression inlined in a lambda would be re-evaluated for every array element.
    """
    return transform(array(value), func)[0]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by any ``n``-gram that occurs more than once."""

    def count_covered(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            previous = get(entries, index - 1)
            following = get(entries, index + 1)
            return (entry["window"] == previous["window"]) | (
                entry["window"] == following["window"]
            )

        starts = F.filter(entries, is_duplicate)["start"]
        positions = transform(starts, lambda start: sequence(start, start + n - 1))
        return size(array_distinct(flatten(positions)))

    def count_repeats(ngrams: Column) -> Column:
        def to_entry(ngram: Column, start: Column) -> Column:
            return struct(ngram.alias("window"), start.alias("start"))

        entries = sort_array(transform(ngrams, to_entry))
        return when(
            _count_duplicates(ngrams) > 0, _evaluate_once(entries, count_covered)
        ).otherwise(0)

    ngrams = transform(
        sequence(lit(0), size(words) - n),
        lambda start: concat_ws(" ", *(words[start + offset] for offset in range(n))),
    )
    return when(size(words) > n, _evaluate_once(ngrams, count_repeats)).otherwise(0)


def _find_boilerplate_lines(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Return the boilerplate line indices, as ``removed``, for each document that has any."""
    collapsed_text = regexp_replace(lower("text"), _IRREGULAR_WHITESPACE, " ")
    normalized_text = regexp_replace(collapsed_text, "[0-9]+", "0")
    exploded_df = docs.select(
        "doc_id",
        text_hash(),
        "source",
        posexplode(split(normalized_text, "\n")).alias("number", "line"),
    )
    line = trim("line")
    doc_count = count_distinct(xxhash64(*DOCUMENT_KEY))
    is_frequent = col("documents") > rules.max_line_documents
    exceeds_percent = 100 * col("documents") > rules.max_line_percent * col(
        "host_documents"
    )
    exceeds_rare_limit = col("documents") > rules.max_rare_line_documents
    with workspace(docs.sparkSession) as store:
        lines_df = store(
            exploded_df.filter(line != "").withColumn("line", xxhash64(line))
        )
        line_counts_df = lines_df.groupBy("source", "line").agg(
            doc_count.alias("documents")
        )
        frequent_df = store(line_counts_df.filter(is_frequent))
        if rules.max_line_percent:
            host_counts_df = lines_df.groupBy("source").agg(
                doc_count.alias("host_documents")
            )
            enriched_df = enrich(
                frequent_df, host_counts_df, ["source"], null_safe=True
            )
            frequent_df = store(
                enriched_df.filter(exceeds_percent | exceeds_rare_limit)
            )
        boilerplate_df = join_lookup(
            lines_df, frequent_df, ["source", "line"], "left_semi", null_safe=True
        )
        removed_indices = collect_set("number").alias("removed")
        return materialize(boilerplate_df.groupBy(DOCUMENT_KEY).agg(removed_indices))
