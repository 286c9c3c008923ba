"""Univariate feature selection and pruning of collinear features."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablecraft.functions.conditions import is_true
from tablecraft.operators.anova import anova
from tablecraft.operators.columns import NUMBER, column_kind
from tablecraft.operators.correlation import (
    RANK_DECIMALS,
    corr_matrix,
    corr_with_target,
    rank_correlations,
    filter_correlated_pairs,
)
from tablecraft.operators.literals import small_table
from tablecraft.operators.ordering import top_k
from tablecraft.operators.stacking import union_tagged

MIN_CORRELATION = 0.01
MAX_P_VALUE = 0.01

_PRUNED_SCHEMA = (
    "feature string, strength_rank int, target_correlation double, duplicate_of string"
)


def screen_numeric(
    df: DataFrame,
    names: Sequence[str],
    target: str,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Rank numeric features by absolute correlation; ``selected`` flags those above the minimum."""
    ranked = rank_correlations(
        corr_with_target(df, names, target), "strength_rank", absolute=True
    )
    return ranked.withColumn(
        "selected", is_true(F.abs("correlation") > min_correlation)
    )


def screen_categorical(
    df: DataFrame, names: Sequence[str], target: str, max_p_value: float = MAX_P_VALUE
) -> DataFrame:
    """Run ANOVA on categorical features; ``selected`` flags p-values below ``max_p_value``."""
    return anova(df, names, target).withColumn(
        "selected", is_true(col("p_value") < max_p_value)
    )


def screen_features(df: DataFrame, names: Sequence[str], target: str) -> DataFrame:
    """Screen features by data type; ``evidence`` holds the correlation or ANOVA p-value."""
    numeric = [name for name in names if column_kind(df, name) == NUMBER]
    screens = {
        "correlation": (screen_numeric, numeric),
        "p_value": (
            screen_categorical,
            [name for name in names if name not in numeric],
        ),
    }
    results = {
        measure: screen_fn(df, features, target).withColumnRenamed(measure, "evidence")
        for measure, (screen_fn, features) in screens.items()
        if features
    }
    return union_tagged(results, "measure").select(
        "feature", "measure", "evidence", "selected"
    )


def select_top_features(
    df: DataFrame, names: Sequence[str], target: str, k: int
) -> dict[str, float]:
    """Return the top ``k`` target correlations by descending magnitude, breaking ties by name."""
    correlations = corr_with_target(df, names, target).filter(
        col("correlation").isNotNull()
    )
    order_by = [-F.round(F.abs("correlation"), RANK_DECIMALS), "feature"]
    top_features = top_k(correlations, k, order_by, "place").orderBy("place")
    return {row.feature: row.correlation for row in top_features.collect()}


def prune_collinear(
    df: DataFrame,
    names: Sequence[str],
    target: str,
    top_n: int,
    threshold: float,
    group_key: Callable[[str], Hashable] = lambda name: None,
) -> DataFrame:
    """Rank the ``top_n`` features and set ``kept`` to false for those collinear with a better one.

    ``duplicate_of`` is the highest-ranked feature that outranks this one, has the same
    ``group_key``, and whose absolute correlation with it exceeds ``threshold``.
    """
    top_features = select_top_features(df, names, target, top_n)
    ranked = list(top_features)
    collinear_pairs = set()
    if ranked:
        pairs_df = filter_correlated_pairs(
            corr_matrix(df, ranked), threshold, absolute=True
        )
        collinear_pairs = {(row.column_a, row.column_b) for row in pairs_df.collect()}

    rows = []
    for index, (feature, correlation) in enumerate(top_features.items()):
        candidates = (
            other for other in ranked[:index] if group_key(other) == group_key(feature)
        )
        duplicate_of = next(
            (other for other in candidates if (feature, other) in collinear_pairs), None
        )
        rows.append((feature, index + 1, correlation, duplicate_of))
    pruned = small_table(df.sparkSession, rows, _PRUNED_SCHEMA)
    return pruned.withColumn("kept", col("duplicate_of").isNull())
