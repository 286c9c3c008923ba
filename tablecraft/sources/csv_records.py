"""Detect CSV record boundaries while keeping each file splittable across tasks.

A line with an odd number of quotes starts or ends a multiline record. A running count of such
lines therefore determines whether a line is part of a multiline record, and of which one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from tablecraft.functions.text import full_match
from tablecraft.operators.series import Series
from tablecraft.operators.windows import running_sums
from tablecraft.scratch import materialize, workspace

FILE_PATH_COLUMN = "_metadata.file_path"

# Matches a line that is a complete record, with all quoted fields closed. Whitespace-only lines
# are excluded because Spark drops them when reading in single-line mode.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",][^,]*+)?+'
_COMPLETE_RECORD_PATTERN = rf"(?![\x00- ]++\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Matches a record with no quotes inside unquoted fields, so its quote parity is reliable.
_STRICT_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_STRICT_RECORD_PATTERN = (
    rf"(?![\x00- ]++\z){_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN})*+"
)


def group_files_by_multiline(
    spark: SparkSession, source_paths: Sequence[str]
) -> dict[bool, list[str]]:
    """Group files by whether they may be multiline, i.e. any line is not a complete record."""
    lines_by_file = spark.read.text(list(source_paths)).groupBy(FILE_PATH_COLUMN)
    files_by_multiline: dict[bool, list[str]] = {}
    for file, is_multiline in lines_by_file.agg(
        bool_or(~full_match("value", _COMPLETE_RECORD_PATTERN))
    ).collect():
        files_by_multiline.setdefault(is_multiline, []).append(file)
    return files_by_multiline


def reassemble_records(
    spark: SparkSession,
    source_paths: Sequence[str],
    files: Sequence[str],
    header: Sequence[str],
) -> DataFrame | None:
    """Return the raw text of each non-header ``record`` in the given ``files`` of the sources.

    Returns ``None`` unless every file passes validation: each line is well-formed given its quote
    state, line endings are consistent, the first line matches ``header`` and the last line ends a
    record. This stops a stray quote from absorbing subsequent lines. Record order is not preserved.
    """
    lines = _index_lines(spark, source_paths, files)
    text = col("text")
    is_first_line = col("line") == 1
    ends_in_quotes = col("turns") % 2 == 1
    starts_in_quotes = ends_in_quotes != col("is_turn")

    opening_quote, closing_quote = (
        when(in_quotes, '"').otherwise("")
        for in_quotes in (starts_in_quotes, ends_in_quotes)
    )
    is_well_formed = full_match(
        concat(opening_quote, text, closing_quote), _STRICT_RECORD_PATTERN
    )
    is_header = ~ends_in_quotes & (replace(text, lit('"')) == ",".join(header))
    is_valid_file = (
        bool_and(is_well_formed & ~text.contains("\r") & (~is_first_line | is_header))
        & (bool_and("has_return") == bool_or("has_return"))
        & (F.max("turns") % 2 == 0)
    )
    if (
        not lines.groupBy("file")
        .agg(is_valid_file.alias("proven"))
        .filter("NOT proven")
        .isEmpty()
    ):
        return None

    sorted_lines = sort_array(collect_list(struct("line", "text")))["text"]
    lines_by_record = lines.filter(starts_in_quotes | ends_in_quotes).groupBy(
        "file", expr("(turns + 1) div 2")
    )
    multiline_df = lines_by_record.agg(
        array_join(sorted_lines, "\n").alias("record")
    ).select("record")
    single_line_df = lines.filter(
        ~starts_in_quotes & ~ends_in_quotes & ~is_first_line & (text != "")
    )
    return single_line_df.select(text.alias("record")).unionByName(multiline_df)


def _index_lines(
    spark: SparkSession, source_paths: Sequence[str], files: Sequence[str]
) -> DataFrame:
    """Materialize each line's ``text``, number and running count of odd-quote lines (``turns``)."""
    value = col("value")
    quote_count = octet_length(value) - octet_length(replace(value, lit('"')))
    raw_df = spark.read.text(list(source_paths), lineSep="\n").filter(
        col(FILE_PATH_COLUMN).isin(list(files))
    )
    lines = raw_df.select(
        col(FILE_PATH_COLUMN).alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        regexp_replace(value, r"\r\z", "").alias("text"),
        value.endswith("\r").alias("has_return"),
        (quote_count % 2 == 1).alias("is_turn"),
    )
    increments = {"line": lit(1), "turns": col("is_turn").cast("int")}
    with workspace(spark) as materialize_temp:
        file_series = Series(["file"], ["block", "place"], split=True)
        return materialize(
            running_sums(materialize_temp(lines), file_series, increments).drop(
                "block", "place"
            )
        )
