"""Cumulative and rolling window operations on a :class:`~tablecraft.operators.series.Series`.

Each function takes its inputs as a mapping from output column name to expression, so that any
number of columns can be computed with a single sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, when

from tablecraft.functions.names import ColumnLike, col, cols
from tablecraft.functions.numbers import safe_divide
from tablecraft.operators.joins import enrich
from tablecraft.operators.series import (
    NEXT_NON_NULL,
    SUM,
    Series,
    with_lookback_columns,
    prefix_scan,
)
from tablecraft.scratch import checkpoint


def running_sums(
    df: DataFrame,
    series: Series,
    values: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum ``values`` up to and including each row, and ``totals`` over its whole series.

    Nulls are skipped, so a sum is null only until the first non-null value.
    """
    return prefix_scan(df, series, SUM, values, totals)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: ColumnLike,
    name: str,
) -> DataFrame:
    """Add a running sum where rows tied on ``order_by`` share a total, as in a SQL RANGE frame."""
    peer_keys = [*keys, *order_by]
    peer_sums = checkpoint(
        df.groupBy(cols(peer_keys)).agg(F.sum(col(value)).alias(name))
    )
    totals = running_sums(
        peer_sums, Series.measured(peer_sums, keys, order_by), {name: col(name)}
    )
    return enrich(df, totals, peer_keys, null_safe=True)


def cumulative_sum(
    df: DataFrame, series: Series, value: ColumnLike, name: str
) -> DataFrame:
    """Add a running sum that is null wherever ``value`` is null, like pandas ``cumsum``."""
    summed = running_sums(df, series, {"_sum": col(value)})
    return summed.withColumn(name, when(col(value).isNotNull(), F.col("_sum"))).drop(
        "_sum"
    )


def sequence_number(
    df: DataFrame, series: Series, name: str, length: str | None = None
) -> DataFrame:
    """Add a 1-based row number per series and, optionally, its row count as column ``length``."""
    return running_sums(
        df, series, {name: lit(1)}, {length: lit(1)} if length else None
    )


def cumulative_ratio(
    df: DataFrame, series: Series, fractions: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Add the ratio of running sums for each (numerator, denominator), such as saves per shot."""
    sums = {f"_above_{name}": numerator for name, (numerator, _) in fractions.items()}
    sums |= {
        f"_below_{name}": denominator for name, (_, denominator) in fractions.items()
    }
    ratios = {
        name: safe_divide(f"_above_{name}", f"_below_{name}") for name in fractions
    }
    return running_sums(df, series, sums).withColumns(ratios).drop(*sums)


def expanding_mean(
    df: DataFrame, series: Series, values: Mapping[str, Column]
) -> DataFrame:
    """Add the mean of all non-null values up to and including each row."""
    fractions = {
        name: (value, value.isNotNull().cast("int")) for name, value in values.items()
    }
    return cumulative_ratio(df, series, fractions)


def rolling_mean(
    df: DataFrame, series: Series, values: Mapping[str, Column], length: int
) -> DataFrame:
    """Add the mean of the non-null values in the last ``length`` rows, including the current row."""

    def build_mean_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {name: avg(value).over(frame) for name, value in values.items()}

    return with_lookback_columns(df, series, length - 1, build_mean_columns)


def lag(
    df: DataFrame,
    series: Series,
    values: Mapping[str, Column],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the previous row's values, falling back to ``defaults`` where null or absent."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: F.lag(value).over(window) for name, value in values.items()}

    filled = {
        name: coalesce(col(name), default) for name, default in (defaults or {}).items()
    }
    return with_lookback_columns(df, series, 1, build_lag_columns).withColumns(filled)


def backfill(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Replace each null with the next non-null value in its series, if there is one."""
    return prefix_scan(df, series, NEXT_NON_NULL, {name: col(name) for name in columns})
