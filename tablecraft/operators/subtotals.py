"""Exact summary statistics over a cube of dimensions, including all subtotals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id

from tablecraft.functions.names import ColumnLike, cols
from tablecraft.functions.numbers import nan_to_null
from tablecraft.operators.quantiles import quantile_from_counts
from tablecraft.operators.series import Series
from tablecraft.operators.windows import running_sums
from tablecraft.scratch import checkpoint

SUBTOTAL_LEVEL_COL = "subtotal_level"


def describe_with_subtotals(
    df: DataFrame, dimensions: Sequence[str], value: ColumnLike
) -> DataFrame:
    """Return the ``count``, ``mean``, ``median`` and ``max`` for each subset of the dimensions.

    A rolled-up dimension is null and has its bit set in ``subtotal_level``, with the first
    dimension as the most significant bit. Nulls and NaNs are ignored; empty groups are omitted.

    The table is read once and pre-aggregated to a count per value at the finest grain. Only these
    counts are expanded into grouping sets, and the sort is distributed even for the grand total.
    """
    keys = cols(dimensions)
    value_col = col("_value")
    count_col = col("_count")
    values = df.select(*keys, nan_to_null(value).alias("_value")).filter(
        value_col.isNotNull()
    )
    base_counts = values.groupBy(*keys, value_col).agg(count("*").alias("_count"))
    grouping_sets = [
        [*subset, value_col]
        for size in range(len(keys) + 1)
        for subset in combinations(keys, size)
    ]
    counts = checkpoint(
        base_counts.groupingSets(grouping_sets, value_col, *keys).agg(
            grouping_id().alias(SUBTOTAL_LEVEL_COL), F.sum(count_col).alias("_count")
        )
    )
    series = Series.measured(counts, [*dimensions, SUBTOTAL_LEVEL_COL], ["_value"])
    cumulative = running_sums(
        counts, series, {"_reached": count_col}, {"_total": count_col}
    )
    return cumulative.groupBy(cols(series.keys)).agg(
        F.sum(count_col).alias("count"),
        (F.sum(value_col * count_col) / F.sum(count_col)).alias("mean"),
        quantile_from_counts(value_col, col("_reached"), col("_total"), 0.5).alias(
            "median"
        ),
        F.max(value_col).alias("max"),
    )
