"""Exact Spearman and Kendall coefficients over pairwise complete rows, without a self-join.

Rows are first aggregated into weighted cells, one per distinct pair of values, which removes skew
from frequent values. Each cell is then numbered in x order and in y order. Two rows are discordant
exactly when their cells are inverted between those orders. Inversions are counted in bands of
bounded size: within each x band, within each y band, and across bands using the band totals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from tablecraft.functions.numbers import integer_divide
from tablecraft.operators.correlation import column_pairs
from tablecraft.operators.joins import with_group_aggregates
from tablecraft.operators.series import Series, max_series_rows
from tablecraft.operators.stacking import union_all
from tablecraft.operators.windows import running_sums
from tablecraft.scratch import materialize


def rank_corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count``, ``spearman_rho`` and ``kendall_tau`` for every pair of columns.

    Ties get their average rank, and the Kendall coefficient is tau-b. Both coefficients are null
    if there are fewer than two rows or a column is constant.
    """
    pairs, labels = column_pairs(df, columns)
    cells = _add_axis_ranks(
        materialize(pairs.groupBy("slot", "x", "y").agg(count("*").alias("weight")))
    )
    # Use doubles, because the number of pairs overflows 64 bits at a few billion rows.
    weight = col("weight").cast("double")
    row_count = col("rows")
    x_ties, y_ties = col("x_ties"), col("y_ties")
    # Centered average ranks, doubled so that they are always integers.
    x = 2 * col("x_reached") - x_ties - row_count
    y = 2 * col("y_reached") - y_ties - row_count
    sums = cells.groupBy("slot").agg(
        F.sum("weight").alias("pair_count"),
        _normalize_correlation(
            *(F.sum(weight * a * b) for a, b in [(x, y), (x, x), (y, y)])
        ).alias("rho"),
        F.sum(weight * (row_count - x_ties) / 2).alias("x_differs"),
        F.sum(weight * (row_count - y_ties) / 2).alias("y_differs"),
        F.sum(weight * (row_count - x_ties - y_ties + weight) / 2).alias("both_differ"),
    )
    stats = sums.join(_count_discordant_pairs(cells), "slot")
    net_concordant = col("both_differ") - 2 * col("discordant")
    return labels.join(stats, "slot", "left").select(
        "column_a",
        "column_b",
        coalesce("pair_count", lit(0)).alias("pair_count"),
        col("rho").alias("spearman_rho"),
        _normalize_correlation(
            net_concordant, col("x_differs"), col("y_differs")
        ).alias("kendall_tau"),
    )


def _normalize_correlation(
    covariance: Column, x_variance: Column, y_variance: Column
) -> Column:
    return try_divide(covariance, sqrt(x_variance * y_variance))


def _add_axis_ranks(cells: DataFrame) -> DataFrame:
    """Add each cell's position, tie count and cumulative row count (including ties) per axis."""
    split = Series.measured(cells, ["slot"], ["x", "y"]).split
    weight = col("weight")
    for axis, other_axis in ("xy", "yx"):
        running = {f"{axis}_place": lit(1), "reached": weight}
        series = Series(["slot"], [axis, other_axis], split)
        cumulative = running_sums(cells, series, running, {"rows": weight})
        tie_aggregates = {
            f"{axis}_ties": F.sum(weight),
            f"{axis}_reached": F.max("reached"),
        }
        cells = materialize(
            with_group_aggregates(
                cumulative, ["slot", axis], other_axis, **tie_aggregates
            )
        )
    return cells


def _count_discordant_pairs(cells: DataFrame) -> DataFrame:
    band_size = max_series_rows(cells)
    banded = cells.withColumns(
        {f"{axis}_band": integer_divide(f"{axis}_place", band_size) for axis in "xy"}
    )
    partial_counts = [
        _count_inversions_within_bands(banded, "x_band", "x_place", "y_place"),
        _count_inversions_within_bands(banded, "y_band", "y_place", "x_band"),
        _count_inversions_across_bands(banded),
    ]
    return (
        union_all(partial_counts)
        .groupBy("slot")
        .agg(F.sum("discordant").alias("discordant"))
    )


def _count_inversions_within_bands(
    cells: DataFrame, band_column: str, order_by: str, value_column: str
) -> DataFrame:
    """Count the row pairs in each band where the earlier row has the higher value."""

    def count_inversions(group: pa.Table) -> pa.Table:
        values, weights = (
            group.sort_by(order_by)[name].to_numpy()
            for name in (value_column, "weight")
        )
        inversions = 0.0
        # Each pair is counted at the most significant bit where its values differ. A stable sort
        # on each bit in turn keeps values with the same higher bits contiguous and in order.
        for bit in reversed(range(int(values.max()).bit_length())):
            is_bit_set = values >> bit & 1 == 1
            set_weight_before = np.cumsum(weights * is_bit_set) - weights * is_bit_set
            is_run_start = np.diff(values >> bit + 1, prepend=-1) != 0
            set_weight_in_run = set_weight_before - np.maximum.accumulate(
                set_weight_before * is_run_start
            )
            inversions += (
                weights[~is_bit_set].astype(float) @ set_weight_in_run[~is_bit_set]
            )
            sort_indices = is_bit_set.argsort(kind="stable")
            values = values[sort_indices]
            weights = weights[sort_indices]
        return pa.table({"slot": group["slot"][:1], "discordant": [inversions]})

    bands = cells.select("slot", band_column, order_by, value_column, "weight").groupBy(
        "slot", band_column
    )
    return bands.applyInArrow(count_inversions, "slot int, discordant double")


def _count_inversions_across_bands(cells: DataFrame) -> DataFrame:
    """Count the row pairs where one row is in an earlier x band and a later y band."""
    grid_keys = ["slot", "x_band", "y_band"]
    # Both axes have the same number of bands. Densify the grid so sums carry across empty blocks.
    last_band = F.max("x_band").over(Window.partitionBy("slot"))
    bands = cells.select("slot", "x_band").distinct().withColumn("y_band", last_band)
    all_blocks = bands.withColumn("y_band", explode(sequence(lit(0), "y_band")))
    grid = union_all([cells.select(*grid_keys, "weight"), all_blocks])

    def sum_preceding(name: str, partition_by: str, order_by: Column) -> Column:
        window = Window.partitionBy("slot", partition_by).orderBy(order_by)
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return (
        grid.groupBy(grid_keys)
        .agg(F.sum("weight").cast("double").alias("weight"))
        .withColumn("above", sum_preceding("weight", "x_band", desc("y_band")))
        .withColumn("opposed", sum_preceding("above", "y_band", asc("x_band")))
        .select("slot", (col("weight") * col("opposed")).alias("discordant"))
    )
