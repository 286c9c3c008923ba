"""Row filters with explicit null handling."""

from __future__ import annotations

from collections.abc import Collection, Hashable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame

from tablecraft.functions.conditions import any_of, is_true
from tablecraft.functions.dates import format_us_date
from tablecraft.functions.names import col
from tablecraft.operators.columns import is_missing


def has_missing(df: DataFrame, names: Iterable[str] | None = None) -> Column:
    """Return a predicate for rows with a null or NaN in any of the given columns (default: all)."""
    return any_of(
        is_missing(df, name) for name in (df.columns if names is None else names)
    )


def keep_missing(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Keep only the rows with missing values."""
    return df.filter(has_missing(df, names))


def drop_missing(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with missing values. Unlike ``dropna``, null checks push down to the file scan."""
    return df.filter(~has_missing(df, names))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where the condition is true, keeping those where it is null."""
    return df.filter(~is_true(condition))


def filter_like(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Keep the rows that match a case-insensitive LIKE pattern."""
    return df.filter(col(name).ilike(pattern))


def filter_in(
    df: DataFrame, name: str, values: Collection, negate: bool = False
) -> DataFrame:
    """Keep rows whose value is in ``values`` or, with ``negate``, all others including nulls."""
    is_in_values = col(name).isin(list(values))
    return delete_where(df, is_in_values) if negate else df.filter(is_in_values)


def filter_by_date(df: DataFrame, name: str, target_date: date) -> DataFrame:
    """Keep the rows for one date, given a column of unpadded month/day/year strings."""
    return df.filter(col(name) == format_us_date(target_date))


def split_by_value(
    df: DataFrame, name: str, values: Iterable[Hashable]
) -> dict[Hashable, DataFrame]:
    """Return one filtered DataFrame per listed value, such as home and away."""
    return {value: df.filter(col(name).eqNullSafe(value)) for value in values}
