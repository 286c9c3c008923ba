"""One-way analysis of variance of a target against categorical columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, var_pop, when

from tablecraft.functions.names import col
from tablecraft.functions.numbers import finite
from tablecraft.operators.literals import small_table
from tablecraft.operators.stacking import melt

# P-values below this threshold are reported as zero.
MIN_P_VALUE = 1e-12

_SCHEMA = "feature string, group_count long, row_count long, f_statistic double, p_value double"


def anova(df: DataFrame, names: Sequence[str], target: str) -> DataFrame:
    """Return the F statistic and p-value of each column, computed over its non-null rows.

    Both are null if there are fewer than two groups or the within-group variance is zero.
    """
    labelled_df = df.withColumn("_y", finite(target)).filter(F.col("_y").isNotNull())
    # Centre the target to keep the sums of squares accurate when the mean far exceeds the spread.
    target_mean = labelled_df.agg(avg("_y")).first()[0] or 0.0
    long_df = melt(
        labelled_df,
        {name: col(name).cast("string") for name in names},
        keep=[(F.col("_y") - target_mean).alias("y")],
    )
    group_stats_df = (
        long_df.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("size"),
            avg("y").alias("mean"),
            when(F.min("y") < F.max("y"), var_pop("y"))
            .otherwise(0.0)
            .alias("variance"),
        )
    )
    size, mean = F.col("size"), F.col("mean")
    sums_of_squares_df = group_stats_df.groupBy("column_name").agg(
        F.count("*").alias("groups"),
        F.sum(size).alias("rows"),
        (F.sum(size * mean**2) - F.sum(size * mean) ** 2 / F.sum(size)).alias(
            "between"
        ),
        F.sum(size * F.col("variance")).alias("within"),
    )
    results_by_column = {
        row.column_name: _f_test(row) for row in sums_of_squares_df.collect()
    }
    rows = [(name, *results_by_column.get(name, (0, 0, None, None))) for name in names]
    return small_table(df.sparkSession, rows, _SCHEMA)


def _f_test(stats: Row) -> tuple[int, int, float | None, float | None]:
    if stats.groups < 2 or stats.within == 0:
        return stats.groups, stats.rows, None, None
    between_dof = stats.groups - 1
    within_dof = stats.rows - stats.groups
    statistic = (max(stats.between, 0.0) / between_dof) / (stats.within / within_dof)
    p_value = f_upper_tail(statistic, between_dof, within_dof)
    return (
        stats.groups,
        stats.rows,
        statistic,
        p_value if p_value >= MIN_P_VALUE else 0.0,
    )


def f_upper_tail(statistic: float, numerator_dof: int, denominator_dof: int) -> float:
    """Return the probability that an F-distributed value exceeds ``statistic``."""
    x = denominator_dof / (denominator_dof + numerator_dof * statistic)
    a, b = denominator_dof / 2, numerator_dof / 2
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(1 - x, b, a)
    return _incomplete_beta(x, a, b)


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function's continued fraction (DLMF 8.17.22)."""
    if not x > 0:
        return 0.0
    tiny = 1e-300
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        coefficient = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = coefficient * x / ((a + step - 1) * (a + step))
        lentz_c = (1 + term / lentz_c) or tiny
        lentz_d = 1 / ((1 + term * lentz_d) or tiny)
        fraction *= lentz_c * lentz_d
        if step % 2 and abs(lentz_c * lentz_d - 1) < 1e-14:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)
