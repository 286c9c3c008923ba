"""Validate and parse JSON string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from tablecraft.functions.conditions import lookup
from tablecraft.functions.names import ColumnLike, col

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a string array element that looks like embedded JSON. In valid JSON, a closing quote is
# never followed by an opening bracket or a backslash, so a match cannot start in another string.
_QUOTED_DOCUMENT = r'(?<=[\[,])\s*+"\s*+(?=[{\[\\])(?:[^"\\]++|\\.)*+"(?=\s*+[,\]])'


def json_kind(column: ColumnLike) -> Column:
    """Return ``object``, ``array`` or ``scalar`` for valid JSON, and null otherwise."""
    text = col(column)
    # Spark stops parsing after the first value, so wrap the text in an array with a sentinel. The
    # sentinel is the second of two elements only if the text is one value with nothing trailing.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    after_first = F.slice(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    kind = lookup(
        regexp_extract(text, r"\S", 0), {"{": "object", "[": "array"}, "scalar"
    )
    return when(after_first == array(sentinel), kind)


def parse_object(column: ColumnLike, schema: str) -> Column:
    """Parse a JSON object. Missing fields and fields with a mismatched type are null."""
    return from_json(col(column), schema, _STRICT_JSON_OPTIONS)


def parse_json_entries(entries: Column, entry_schema: str) -> Column:
    """Parse each JSON string in an array separately, so a malformed one doesn't affect the rest."""
    return transform(entries, lambda entry: parse_object(entry, entry_schema))


def parse_array(column: ColumnLike, entry_schema: str) -> Column:
    """Parse a JSON array using :func:`parse_json_entries`.

    Spark strips the quotes from string elements, so a string containing JSON would be mistaken for
    an object. Such elements are replaced with null, including those in nested arrays.
    """
    sanitized = regexp_replace(col(column), _QUOTED_DOCUMENT, "null")
    return parse_json_entries(
        from_json(sanitized, "array<string>", _STRICT_JSON_OPTIONS), entry_schema
    )


def extract_nested_entries(entries: ColumnLike, *array_fields: str) -> Column:
    """Follow ``array_fields`` through nested JSON arrays and return the last as JSON strings.

    Only the first element at each level is parsed. A missing or empty level returns null.
    """
    level = col(entries)
    for field in array_fields:
        level = parse_object(get(level, 0), f"`{field}` array<string>")[field]
    return level
