"""Conditional expressions and constant lookups."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tablecraft.functions.names import ColumnLike, col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate a nullable condition, treating null as false."""
    return coalesce(condition, lit(False))


def case_when(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first branch whose condition is true."""
    expr = None
    for condition, value in branches:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def lookup(
    column: ColumnLike, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up values in a constant mapping by exact match. A ``None`` key matches null."""
    value = col(column)
    return case_when(
        ((value.eqNullSafe(old), new) for old, new in mapping.items()), default
    )


def recode(column: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Replace values found in ``mapping`` and leave all others unchanged."""
    return lookup(column, mapping, default=col(column))
