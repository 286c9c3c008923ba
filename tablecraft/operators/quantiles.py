"""Exact and approximate quantiles.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
The exact quantiles here count each value, compute distributed cumulative counts over the sorted
values, and interpolate between the values on either side of the target position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, floor, percentile_approx, when

from tablecraft.functions.names import ColumnLike, col, cols
from tablecraft.functions.numbers import nan_to_null
from tablecraft.operators.series import Series
from tablecraft.operators.stacking import melt
from tablecraft.operators.windows import running_sums
from tablecraft.scratch import checkpoint

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def quantile_from_counts(
    value: Column, cumulative_count: Column, total: Column, probability: float
) -> Column:
    """Aggregate to the linearly interpolated value at position ``probability * (total - 1)``.

    ``cumulative_count`` is the number of observations up to and including each sorted value.
    """
    position = (total - 1) * probability
    lower = F.min(when((total > 0) & (cumulative_count > floor(position)), value))
    upper = F.min(when((total > 0) & (cumulative_count > ceil(position)), value))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnLike,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the named quantiles of every group that has a value. Nulls and NaNs are ignored."""
    values = df.select(*cols(keys), nan_to_null(value).alias("_value"))
    non_null = values.filter(F.col("_value").isNotNull())
    counts = checkpoint(
        non_null.groupBy(*cols(keys), "_value").agg(count("*").alias("_count"))
    )
    series = Series.measured(counts, keys, ["_value"])
    cumulative = running_sums(
        counts, series, {"_reached": col("_count")}, {"_total": col("_count")}
    )
    return cumulative.groupBy(cols(keys)).agg(
        *(
            quantile_from_counts(
                col("_value"), col("_reached"), col("_total"), probability
            ).alias(name)
            for name, probability in probabilities.items()
        )
    )


def column_medians(
    df: DataFrame, values: Mapping[str, Column]
) -> dict[str, float | None]:
    """Return the exact median of each named expression, in one pass over the table."""
    medians = exact_quantiles(
        melt(df, values), ["column_name"], "value", {"median": 0.5}
    )
    return dict.fromkeys(values) | dict(medians.collect())


def approximate_quantiles(
    value: ColumnLike, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Aggregate to an array of observed values, each within ``rank_error`` of its quantile.

    The sketch has a bounded size and is mergeable across tasks, so one pass is enough.
    """
    probability_array = expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return percentile_approx(col(value), probability_array, round(1 / rank_error))
