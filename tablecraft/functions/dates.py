"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    date_format,
    date_part,
    dayofweek,
    floor,
    lit,
    timestamp_add,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
)

from tablecraft.functions.names import ColumnLike, col
from tablecraft.functions.text import full_match

ISO_DATE = "yyyy-M-d"
US_DATE = "M/d/yyyy"

SECONDS_PER_UNIT = {"seconds": 1, "minutes": 60, "hours": 3600, "days": 86400}

# Regex for each supported datetime format field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "a": "[AP]M",
    **dict.fromkeys(["M", "d", "H", "h"], "[0-9]{1,2}"),
    **dict.fromkeys(["MM", "dd", "HH", "hh", "mm", "ss"], "[0-9]{2}"),
}


def _matches_format(text: Column, fmt: str) -> Column:
    """Check the format with a regex, which is stricter and much cheaper than a failed parse."""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", fmt)
    unknown = [
        token for token in tokens if token.isalpha() and token not in _FIELD_PATTERNS
    ]
    if unknown:
        raise ValueError(f"Unsupported fields {unknown} in layout {fmt!r}")
    return full_match(
        text, "".join(_FIELD_PATTERNS.get(t, re.escape(t)) for t in tokens)
    )


def parse_date(
    column: ColumnLike, formats: Sequence[str] = (ISO_DATE, US_DATE)
) -> Column:
    """Parse a date using the first matching format. Malformed or invalid dates return null."""
    text = col(column)
    return coalesce(
        *(when(_matches_format(text, fmt), try_to_date(text, fmt)) for fmt in formats)
    )


def parse_timestamp(column: ColumnLike, formats: Sequence[str]) -> Column:
    """Parse a ``timestamp_ntz`` using the first matching format. Invalid values return null."""
    text = col(column)
    # Parse as UTC to preserve times that fall in a DST gap in the session time zone.
    as_utc = concat(text, lit("Z"))
    instant = coalesce(
        *(
            when(_matches_format(text, fmt), try_to_timestamp(as_utc, lit(fmt + "X")))
            for fmt in formats
        )
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def format_us_date(day: date) -> str:
    """Format a date as month/day/year without zero padding."""
    return f"{day.month}/{day.day}/{day.year}"


def date_parts(
    column: ColumnLike, prefix: str, parts: Sequence[str]
) -> dict[str, Column]:
    """Extract date parts such as year, month, hour and minute as a dict for ``withColumns``."""
    return {prefix + part: date_part(lit(part), col(column)) for part in parts}


def day_of_week(
    column: ColumnLike,
    style: Literal["sunday_one", "monday_zero", "name"] = "sunday_one",
) -> Column:
    """Return the weekday as 1 to 7 from Sunday, 0 to 6 from Monday, or its English name."""
    day = col(column).cast("date")
    styles = {
        "sunday_one": dayofweek(day),
        "monday_zero": weekday(day),
        "name": date_format(day, "EEEE"),
    }
    return styles[style]


def duration(start: ColumnLike, end: ColumnLike, unit: str = "seconds") -> Column:
    """Return the signed, fractional wall-clock duration from ``start`` to ``end`` in ``unit``."""
    seconds = (col(end) - col(start)).cast("decimal(18,6)").cast("double")
    return seconds / SECONDS_PER_UNIT[unit]


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of days between two dates or timestamps, rounded down."""
    start = col(start).cast("timestamp_ntz")
    end = col(end).cast("timestamp_ntz")
    return floor(duration(start, end, "days")).cast("int")


def next_day_cutoff(column: ColumnLike, hour: int = 6) -> Column:
    """Return the given hour on the day after a UTC timestamp, as an ISO-8601 string."""
    next_day = date_add(col(column).cast("date"), 1)
    return concat(next_day.cast("string"), lit(f"T{hour:02d}:00:00Z"))
