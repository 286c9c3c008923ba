"""Column functions to split, clean and parse strings. Only ``pattern`` arguments are regexes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    greatest,
    initcap,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    trim,
    try_element_at,
    when,
)

from tablecraft.functions.conditions import any_of, case_when
from tablecraft.functions.names import ColumnLike, col, cols

_INTEGER_PART_PATTERN = r"\A-?[0-9]{1,15}(?=(\.[0-9]+)?\z)"


def full_match(column: ColumnLike, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return col(column).rlike(rf"\A(?:{pattern})\z")


def contains_any(column: ColumnLike, substrings: Iterable[str]) -> Column:
    """Return whether the string contains any of the substrings, or null for null input."""
    return any_of(col(column).contains(substring) for substring in substrings)


def pieces(column: ColumnLike, separator: str) -> Column:
    """Split a string on a literal separator, keeping empty parts and surrounding spaces."""
    return split(col(column), re.escape(separator))


def split_first(column: ColumnLike, separator: str) -> tuple[Column, Column]:
    """Return the trimmed parts before and after the first separator.

    If the separator is not found, the first part is the whole string and the second is null.
    """
    parts = split(col(column), re.escape(separator), 2)
    return trim(get(parts, 0)), trim(get(parts, 1))


def split_part_from_right(column: ColumnLike, separator: str, position: int) -> Column:
    """Return the trimmed part at the 1-based ``position`` from the right, or null if absent."""
    return trim(try_element_at(pieces(column, separator), lit(-position)))


def slice_text(column: ColumnLike, start: int = 0, stop: int | None = None) -> Column:
    """Return ``text[start:stop]``; negative positions count from the end, as in Python."""
    text = col(column)

    def offset(position: int) -> Column:
        return (
            lit(position)
            if position >= 0
            else greatest(length(text) + position, lit(0))
        )

    end = length(text) if stop is None else offset(stop)
    return F.substring(text, offset(start) + 1, end - offset(start))


def title_case(column: ColumnLike) -> Column:
    """Capitalise every run of letters: ``O'BRIEN 1ST`` becomes ``O'Brien 1St``."""
    # initcap only starts a word after a space, so insert a temporary one before each run.
    spaced = regexp_replace(col(column), r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def regex_clean(column: ColumnLike, pattern: str, replacement: str) -> Column:
    """Replace every match of a regular expression, then trim leading and trailing spaces."""
    return trim(regexp_replace(col(column), pattern, replacement))


def replace_text(column: ColumnLike, replacements: Mapping[str, str]) -> Column:
    """Replace every occurrence of each substring, in mapping order."""
    text = col(column)
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def bucket_by_substring(
    column: ColumnLike, buckets: Mapping[str, str], default: Column | str
) -> Column:
    """Return the bucket of the first matching substring in mapping order. Nulls are preserved."""
    text = col(column)
    branches = (
        (text.contains(substring), bucket) for substring, bucket in buckets.items()
    )
    return when(text.isNotNull(), case_when(branches, default))


def join_labels(first: ColumnLike, second: ColumnLike, separator: str) -> Column:
    """Concatenate two labels, skipping ``second`` if null. Return null if ``first`` is null."""
    labels = [label.cast("string") for label in cols([first, second])]
    return when(labels[0].isNotNull(), concat_ws(separator, *labels))


def composite_key(columns: Iterable[ColumnLike]) -> Column:
    """Concatenate the digits of several integer columns and parse the result as a long."""
    return concat(*(part.cast("string") for part in cols(columns))).try_cast("long")


def parse_digits(column: ColumnLike, max_digits: int | None = None) -> Column:
    """Parse a string of only ASCII digits as a long. Return null for any other input."""
    quantifier = "+" if max_digits is None else f"{{1,{max_digits}}}"
    return regexp_substr(col(column), lit(rf"\A[0-9]{quantifier}\z")).try_cast("long")


def digits_to_int(column: ColumnLike) -> Column:
    """Strip non-digit characters and parse the rest as a long: ``$27,750`` becomes 27750."""
    return parse_digits(regexp_replace(col(column), "[^0-9]", ""), max_digits=18)


def parse_count(column: ColumnLike) -> Column:
    """Parse a numeric string such as ``-12`` or ``12.0`` as a long, truncating any fraction."""
    return regexp_substr(col(column), lit(_INTEGER_PART_PATTERN)).cast("long")
