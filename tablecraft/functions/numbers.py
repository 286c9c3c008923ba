"""Safe arithmetic that returns null where Spark would raise, overflow or return NaN."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

from tablecraft.functions.conditions import case_when
from tablecraft.functions.names import ColumnLike, col, cols


def nan_to_null(column: ColumnLike) -> Column:
    """Replace NaN with null, since Spark sorts NaN above all other values."""
    return nanvl(col(column), lit(None).cast("double"))


def finite(column: ColumnLike) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = col(column).cast("double")
    return when(F.abs(value) < math.inf, value)


def safe_divide(
    numerator: ColumnLike, denominator: ColumnLike, scale: float = 1.0
) -> Column:
    """Return ``scale * numerator / denominator``, or null for a zero denominator."""
    return try_divide(col(numerator) * float(scale), col(denominator))


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(part, total, scale=100)


def sum_columns(columns: Iterable[ColumnLike]) -> Column:
    """Sum columns row-wise. The result is null if any input is null."""
    return reduce(operator.add, cols(columns))


def integer_divide(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return call_function("div", col(dividend), lit(divisor))


def round_half_even(column: ColumnLike, digits: int) -> Column:
    """Round like NumPy: scale the floating-point value, round half to even and scale back.

    ``round`` and ``bround`` use the decimal representation, so results differ for 0.125 and 1.015.
    """
    scale = 10.0**digits
    return rint(col(column) * scale) / scale


def cut(column: ColumnLike, edges: Sequence[float], labels: Sequence[Any]) -> Column:
    """Bin values into labelled, right-closed intervals. Out-of-range values return null."""
    value = col(column)
    intervals = zip(pairwise(edges), labels, strict=True)
    return case_when(
        ((value > low) & (value <= high), label) for (low, high), label in intervals
    )


def equal_width_bin(
    column: ColumnLike, low: float | None, high: float | None, bins: int
) -> Column:
    """Return the zero-based bin index. The maximum maps to the last bin, a constant column to 0."""
    value = col(column)
    if low == high:
        return when(value.isNotNull(), 0)
    bin_index = floor((bins * (value - low)) / (high - low))
    return when(value.isNotNull(), least(bin_index, lit(bins - 1))).cast("int")
