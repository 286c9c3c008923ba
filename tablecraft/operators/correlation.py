"""Pearson correlations over pairwise complete rows. Non-finite values are treated as missing.

Each row's values are paired within its task and partially aggregated into running moments, so
only one small row per task and column pair is shuffled, and the generated code does not grow
with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    inline,
    posexplode,
    regr_intercept,
    regr_slope,
    signum,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tablecraft.functions.numbers import finite
from tablecraft.operators.literals import small_table

# Correlations that are equal when rounded to this many decimals share a rank.
RANK_DECIMALS = 9


def _is_non_constant(name: str) -> Column:
    """Check that min < max, since rounding can give a constant column a nonzero variance."""
    return F.min(name) < F.max(name)


def _pearson() -> Column:
    """Compute Pearson's r of complete ``x``, ``y`` pairs. Spark's ``corr`` raises on constants."""
    r = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return when(
        _is_non_constant("x") & _is_non_constant("y"),
        when(F.abs(r) > 1, signum(r)).otherwise(r),
    )


def _filter_complete_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.filter(col("x").isNotNull() & col("y").isNotNull())


def _correlate(pairs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join each ``slot``'s pair count and correlation to ``labels_df``, keeping empty slots."""
    stats_df = (
        _filter_complete_pairs(pairs_df)
        .groupBy("slot")
        .agg(count("*").alias("pair_count"), _pearson().alias("correlation"))
    )
    # Safe to broadcast: there is one slot per column pair.
    joined_df = labels_df.join(broadcast(stats_df), "slot", "left")
    return joined_df.fillna(0, ["pair_count"]).drop("slot")


def column_pairs(df: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return each row's complete ``x``, ``y`` pairs by ``slot``, and a slot-to-columns lookup.

    The symmetric column pairs (a, b) and (b, a) share a slot.
    """
    num_cols = len(names)
    values_df = df.select(
        array(*map(finite, names)).cast("array<double>").alias("values")
    )
    exploded_df = values_df.select("values", posexplode("values").alias("first", "x"))
    remaining_values = F.slice("values", col("first") + 1, num_cols)
    upper_triangle_df = exploded_df.select(
        "first", "x", posexplode(remaining_values).alias("step", "y")
    )
    pairs_df = upper_triangle_df.withColumn(
        "slot", col("first") * num_cols + col("step")
    )
    label_rows = [
        (min(i, j) * num_cols + abs(i - j), names[i], names[j])
        for i, j in product(range(num_cols), repeat=2)
    ]
    labels_df = small_table(
        df.sparkSession, label_rows, "slot int, column_a string, column_b string"
    )
    return _filter_complete_pairs(pairs_df), labels_df


def corr_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the matrix as ``column_a``, ``column_b``, ``pair_count`` and ``correlation``."""
    return _correlate(*column_pairs(df, names))


def corr_with_target(df: DataFrame, names: Sequence[str], target: str) -> DataFrame:
    """Return each ``feature`` with its ``pair_count`` and ``correlation`` with the target."""
    feature_values = posexplode(array(*map(finite, names))).alias("slot", "x")
    labels_df = small_table(
        df.sparkSession, enumerate(names), "slot int, feature string"
    )
    return _correlate(df.select(finite(target).alias("y"), feature_values), labels_df)


def rank_correlations(
    correlations_df: DataFrame, output_col: str, absolute: bool = False
) -> DataFrame:
    """Rank a DataFrame with one row per feature by descending correlation; ties share a rank."""
    rounded_corr = F.round(
        F.abs("correlation") if absolute else col("correlation"), RANK_DECIMALS
    )
    features_df = correlations_df.agg(
        collect_list(rounded_corr).alias("_all"), inline(collect_list(struct("*")))
    )
    higher_count = size(F.filter("_all", lambda other: other > rounded_corr))
    return features_df.withColumn(
        output_col, when(rounded_corr.isNotNull(), higher_count + 1)
    ).drop("_all")


def filter_correlated_pairs(
    matrix_df: DataFrame,
    threshold: float = 0.5,
    unique: bool = False,
    absolute: bool = False,
) -> DataFrame:
    """Keep the entries of a correlation matrix that exceed a threshold.

    ``unique`` drops the diagonal and symmetric duplicates; ``absolute`` compares absolute values.
    """
    correlated_df = matrix_df.filter(
        (F.abs("correlation") if absolute else col("correlation")) > threshold
    )
    return (
        correlated_df.filter(col("column_a") < col("column_b"))
        if unique
        else correlated_df
    )


def fit_trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a least-squares line: ``pair_count``, ``slope``, ``intercept`` and ``r_squared``."""
    return _filter_complete_pairs(
        df.select(finite(x).alias("x"), finite(y).alias("y"))
    ).agg(
        count("*").alias("pair_count"),
        when(_is_non_constant("x"), regr_slope("y", "x")).alias("slope"),
        when(_is_non_constant("x"), regr_intercept("y", "x")).alias("intercept"),
        (_pearson() ** 2).alias("r_squared"),
    )
