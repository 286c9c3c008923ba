"""Grouped and global aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from tablecraft.functions.names import ColumnLike, col, cols
from tablecraft.functions.numbers import percent, safe_divide
from tablecraft.operators.filters import drop_missing
from tablecraft.operators.joins import enrich
from tablecraft.operators.quantiles import exact_quantiles

_MERGEABLE_STATISTICS = {
    "count": count,
    "sum": F.sum,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "nunique": count_distinct,
}


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[str, ColumnLike]],
) -> DataFrame:
    """Compute ``name: (statistic, column)`` aggregations per group, or globally with no keys.

    Supported statistics are count, sum, mean, min, max, nunique and median (exact).
    """
    unknown = {statistic for statistic, _ in aggregations.values()} - {
        *_MERGEABLE_STATISTICS,
        "median",
    }
    if unknown:
        raise ValueError(f"Unknown statistics: {sorted(unknown)}")
    mergeable_aggs = [
        _MERGEABLE_STATISTICS[statistic](col(column)).alias(name)
        for name, (statistic, column) in aggregations.items()
        if statistic != "median"
    ]
    result_df = df.groupBy(cols(keys)).agg(count("*").alias("_rows"), *mergeable_aggs)
    for name, (statistic, column) in aggregations.items():
        if statistic == "median":
            medians_df = exact_quantiles(df, keys, column, {name: 0.5})
            if keys:
                result_df = enrich(result_df, medians_df, keys, null_safe=True)
            else:
                result_df = result_df.withColumn(name, medians_df.scalar())
    return result_df.select(cols([*keys, *aggregations]))


def group_max_with_pct(
    df: DataFrame, keys: Sequence[ColumnLike], value_col: str, base_col: str
) -> DataFrame:
    """Return each group's max value (``peak``), max base and max per-row percentage of base."""
    return df.groupBy(cols(keys)).agg(
        F.max(col(value_col)).alias("peak"),
        F.max(col(base_col)).alias("peak_base"),
        F.max(percent(value_col, base_col)).alias("peak_pct"),
    )


def ratio_of_sums(
    df: DataFrame, keys: Sequence[ColumnLike], numerator: str, denominator: str
) -> DataFrame:
    """Sum two columns per group over rows that have both, adding ``row_count`` and ``pct``."""
    sums_df = (
        drop_missing(df, [numerator, denominator])
        .groupBy(cols(keys))
        .agg(
            count("*").alias("row_count"),
            F.sum(col(denominator)).alias(denominator),
            F.sum(col(numerator)).alias(numerator),
        )
    )
    return sums_df.withColumn("pct", percent(numerator, denominator))


def count_unique(column: ColumnLike, count_null: bool = False) -> Column:
    """Return an exact distinct count expression, optionally counting null as a value."""
    return count_distinct(struct(col(column)) if count_null else col(column))


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Return each value's ``row_count`` and its ``row_share`` among the non-null rows."""
    counts_df = df.groupBy(col(name)).agg(count("*").alias("row_count"))
    non_null_count = when(col(name).isNotNull(), F.col("row_count"))
    return counts_df.withColumn(
        "row_share",
        safe_divide(non_null_count, counts_df.agg(F.sum(non_null_count)).scalar()),
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the total ``row_count`` and the ``repeated_rows`` that deduplication would remove."""
    counts_df = df.groupBy(cols(df.columns)).agg(count("*").alias("_copies"))
    total_rows = coalesce(F.sum("_copies"), lit(0))
    return counts_df.agg(
        total_rows.alias("row_count"), (total_rows - count("*")).alias("repeated_rows")
    )
