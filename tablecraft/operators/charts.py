"""Aggregate data for charts into results small enough for any plotting library.

Non-finite values are treated as missing throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, count, count_if, lit, when

from tablecraft.functions.numbers import equal_width_bin, finite
from tablecraft.operators.filters import drop_missing
from tablecraft.operators.literals import small_table
from tablecraft.operators.quantiles import QUARTILES, exact_quantiles
from tablecraft.operators.stacking import explode_rows, melt

WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

Ranges = dict[str, tuple[float | None, float | None]]


def _compute_ranges(df: DataFrame, names: Sequence[str]) -> Ranges:
    min_max_row = df.agg(
        *(array(F.min(finite(n)), F.max(finite(n))) for n in names)
    ).first()
    return {name: (low, high) for name, (low, high) in zip(names, min_max_row)}


def _build_bin_columns(ranges: Ranges, bins: int) -> dict[str, Column]:
    return {
        name: equal_width_bin(finite(name), *bounds, bins)
        for name, bounds in ranges.items()
    }


def histogram(df: DataFrame, names: Sequence[str], bins: int) -> DataFrame:
    """Count each column's values in equal-width bins, including empty bins."""
    ranges = _compute_ranges(df, names)
    binned_df = melt(df, _build_bin_columns(ranges, bins), value="bin_no")
    counts_df = binned_df.groupBy("column_name", "bin_no").agg(
        count("*").alias("row_count")
    )
    edges_df = small_table(
        df.sparkSession,
        [
            (
                name,
                i,
                low + i * (high - low) / bins,
                low + (i + 1) * (high - low) / bins,
            )
            for name, (low, high) in ranges.items()
            if low is not None
            for i in range(bins)
        ],
        "column_name string, bin_no int, lower_edge double, upper_edge double",
    )
    # Safe to broadcast: there is at most one row per column and bin.
    histogram_df = edges_df.join(
        broadcast(counts_df), ["column_name", "bin_no"], "left"
    )
    return histogram_df.fillna(0, ["row_count"])


def aggregate_grid_cells(
    df: DataFrame, x: str, y: str, bins: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate the rows in each non-empty cell (``x_bin``, ``y_bin``) of a square grid."""
    bin_cols = _build_bin_columns(_compute_ranges(df, [x, y]), bins)
    binned_df = df.withColumns({"x_bin": bin_cols[x], "y_bin": bin_cols[y]})
    return (
        drop_missing(binned_df, ["x_bin", "y_bin"])
        .groupBy("x_bin", "y_bin")
        .agg(*agg_exprs)
    )


def count_scatter_cells(df: DataFrame, names: Sequence[str], bins: int) -> DataFrame:
    """Count the rows per non-empty grid cell for every column pair, in one pass."""
    bin_cols = _build_bin_columns(_compute_ranges(df, names), bins)
    cells_df = explode_rows(
        df,
        (
            {"column_a": a, "column_b": b, "bin_a": bin_cols[a], "bin_b": bin_cols[b]}
            for a, b in combinations(sorted(names), 2)
        ),
    )
    return (
        drop_missing(cells_df)
        .groupBy(cells_df.columns)
        .agg(count("*").alias("row_count"))
    )


def box_plot_stats(df: DataFrame, name: str) -> DataFrame:
    """Return one row with a column's exact quartiles, whiskers and outlier count."""
    value = finite(name)
    quartiles = exact_quantiles(df, [], value, QUARTILES).first()
    q1, q2, q3 = (lit(quartile).cast("double") for quartile in quartiles)
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    within_fences = value.between(
        q1 - fence_offset - FENCE_TOLERANCE, q3 + fence_offset + FENCE_TOLERANCE
    )
    return df.agg(
        count(value).alias("value_count"),
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        F.min(when(within_fences, value)).alias("lower_whisker"),
        F.max(when(within_fences, value)).alias("upper_whisker"),
        count_if(~within_fences).alias("outlier_count"),
    )
