"""Data quality checks that return their results as a DataFrame or raise to fail a strict job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tablecraft.errors import DataQualityError
from tablecraft.functions.conditions import all_of
from tablecraft.functions.names import col
from tablecraft.operators.columns import is_missing
from tablecraft.operators.joins import JoinKeys, flag_matches
from tablecraft.operators.stacking import explode_rows, melt
from tablecraft.reporting import logger

MAX_REPORTED_VALUES = 50


def check_domain(
    df: DataFrame, names: Sequence[str], allowed_df: DataFrame
) -> DataFrame:
    """Count the ``mentions`` of each non-null ``value`` not in the single-column ``allowed_df``."""
    values_df = melt(df, {name: col(name) for name in names}).filter(
        F.col("value").isNotNull()
    )
    counts_df = values_df.groupBy("value").agg(F.count("*").alias("mentions"))
    return counts_df.join(allowed_df.toDF("value").distinct(), "value", "left_anti")


def report_unknown_values(
    unknown_df: DataFrame, description: str, strict: bool
) -> None:
    """Log a warning listing the values found by :func:`check_domain`, or raise if ``strict``."""
    values = [
        row.value for row in unknown_df.orderBy("value").take(MAX_REPORTED_VALUES + 1)
    ]
    if not values:
        return
    suffix = " and more" if len(values) > MAX_REPORTED_VALUES else ""
    message = f"Unknown {description}: {values[:MAX_REPORTED_VALUES]}{suffix}"
    if strict:
        raise DataQualityError(message)
    logger.warning(message)


def check_counts_match(
    df: DataFrame, group_col: str, groups: Sequence[str], key: str
) -> DataFrame:
    """Return each listed group's distinct ``key_count`` and an overall ``counts_match`` flag."""
    keys_df = (
        df.filter(col(key).isNotNull()).select(col(group_col), col(key)).distinct()
    )
    counts_df = keys_df.agg(
        *(count_if(col(group_col) == group).alias(group) for group in groups)
    )
    counts_match = all_of(col(group) == col(groups[0]) for group in groups)
    return explode_rows(
        counts_df,
        (
            {group_col: group, "key_count": col(group), "counts_match": counts_match}
            for group in groups
        ),
    )


def check_join_coverage(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    group_col: str,
    groups: Sequence[str],
    tolerance: int,
) -> DataFrame:
    """Return ``row_count``, ``unmatched`` and ``over_tolerance`` per listed group of ``left``."""

    def build_metrics(group: str) -> Mapping[str, object]:
        unmatched_count = count_if((col(group_col) == group) & ~F.col("_matched"))
        return {
            group_col: group,
            "row_count": count_if(col(group_col) == group),
            "unmatched": unmatched_count,
            "over_tolerance": unmatched_count > tolerance,
        }

    return explode_rows(
        flag_matches(left, right, on, "_matched"), map(build_metrics, groups)
    )


def require_complete(df: DataFrame, names: Sequence[str]) -> None:
    """Raise :class:`DataQualityError` if any of the columns contains a null or NaN."""
    counts = df.agg(*(count_if(is_missing(df, name)) for name in names)).first()
    missing_counts = {name: count for name, count in zip(names, counts) if count}
    if missing_counts:
        raise DataQualityError(f"Missing values remain: {missing_counts}")
