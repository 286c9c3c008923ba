"""Column-level data profiling. Results have one row per column, identified by ``column_name``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StructType

from tablecraft.functions.names import col, cols
from tablecraft.functions.numbers import finite, percent, integer_divide
from tablecraft.operators.aggregates import count_duplicates
from tablecraft.operators.columns import (
    NUMBER,
    column_kind,
    columns_matching,
    is_missing,
)
from tablecraft.operators.literals import small_table
from tablecraft.operators.quantiles import QUARTILES, exact_quantiles
from tablecraft.operators.series import Series
from tablecraft.operators.stacking import explode_rows, melt
from tablecraft.operators.windows import running_sums

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def null_profile(df: DataFrame) -> DataFrame:
    """Count the nulls and NaNs of every column in one pass."""
    return _format_null_profile(df.agg(*_null_counts(df)), df.schema)


class NullProfileObserver:
    """Collects a :func:`null_profile` and conditional row counts as observed metrics.

    Run an action that reads all of ``rows`` exactly once, such as an export. The metrics are
    collected during that scan and are available as soon as the action completes.
    """

    def __init__(self, df: DataFrame, **conditions: Column) -> None:
        self._observed = Observation()
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        self.rows = df.observe(self._observed, *_null_counts(df), *counts)

    def profile(self) -> DataFrame:
        """Return the observed null counts in the same format as :func:`null_profile`."""
        metrics = [(self.count("_rows"), self._observed.get["_missing"])]
        counts = small_table(
            self.rows.sparkSession, metrics, "_rows long, _missing array<long>"
        )
        return _format_null_profile(counts, self.rows.schema)

    def count(self, condition_name: str) -> int:
        """Return the number of rows that matched the named condition."""
        return self._observed.get[condition_name]


def _null_counts(df: DataFrame) -> list[Column]:
    missing_counts = array(*(count_if(is_missing(df, name)) for name in df.columns))
    return [F.count("*").alias("_rows"), missing_counts.alias("_missing")]


def _format_null_profile(counts: DataFrame, schema: StructType) -> DataFrame:
    column_index = F.col("place")
    null_count = F.col("null_count")
    return counts.select(
        "_rows", posexplode("_missing").alias("place", "null_count")
    ).select(
        lit(schema.names)[column_index].alias("column_name"),
        lit([field.dataType.simpleString() for field in schema])[column_index].alias(
            "data_type"
        ),
        (null_count > 0).alias("has_null"),
        null_count,
        percent(null_count, F.col("_rows")).alias("null_pct"),
    )


def approximate_distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's non-null and approximate distinct counts, shuffling only sketches."""

    def build_column_stats(name: str) -> dict[str, Any]:
        hashed = when(col(name).isNotNull(), xxhash64(col(name)))
        return {
            "column_name": name,
            "value_count": F.count(col(name)),
            "distinct_estimate": hll_sketch_estimate(
                hll_sketch_agg(hashed, _SKETCH_BITS)
            ),
        }

    return explode_rows(df, map(build_column_stats, df.columns))


def _moments(value: Column) -> dict[str, Column]:
    return {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": avg(value),
        "std_value": stddev_samp(value),
    }


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of finite values."""
    finite_values = {name: finite(name) for name in columns_matching(df, NUMBER)}
    moments = explode_rows(
        df,
        (
            {"column_name": name, "value_count": F.count(value), **_moments(value)}
            for name, value in finite_values.items()
        ),
    )
    quartiles = exact_quantiles(
        melt(df, finite_values), ["column_name"], "value", QUARTILES
    )
    stat_columns = [
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", *stat_columns
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Profile missing values, distinct values and duplicate rows, with summary stats or the mode.

    Non-finite numbers count as missing. Ties for the mode resolve to the smallest value.
    """
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    # Adding zero normalizes -0.0 to 0.0, so that both cast to the same string.
    df = df.withColumns({name: finite(name) + 0.0 for name in float_columns})
    row_count, duplicate_count = count_duplicates(df).first()

    def build_column_stats(name: str) -> dict[str, Any]:
        kind = column_kind(df, name)
        missing_count = count_if(col(name).isNull())
        return {
            "column_name": name,
            "column_kind": kind,
            "row_count": lit(row_count).cast("long"),
            "repeated_rows": lit(duplicate_count).cast("long"),
            "missing_count": missing_count,
            "missing_pct": percent(missing_count, lit(row_count)),
            **_moments((col(name) if kind == NUMBER else lit(None)).cast("double")),
        }

    profile = explode_rows(df, map(build_column_stats, df.columns)).join(
        _compute_frequency_stats(df), "column_name", "left"
    )
    mode = when(F.col("column_kind") != NUMBER, F.col("top"))
    return profile.select(
        "column_name",
        "column_kind",
        "row_count",
        "repeated_rows",
        "missing_count",
        "missing_pct",
        coalesce("distinct_count", lit(0)).alias("distinct_count"),
        "min_value",
        "max_value",
        "mean_value",
        "std_value",
        mode["value"].alias("top_value"),
        (-mode["negated_count"]).alias("top_count"),
    )


def _compute_frequency_stats(df: DataFrame) -> DataFrame:
    values = melt(df, {name: col(name).cast("string") for name in df.columns})
    counts = (
        values.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .count()
    )
    return counts.groupBy("column_name").agg(
        F.count("*").alias("distinct_count"),
        F.min(struct((-F.col("count")).alias("negated_count"), "value")).alias("top"),
    )


def missingness_by_band(
    df: DataFrame, order_by: Sequence[str], num_bands: int
) -> DataFrame:
    """Split the sorted rows into equal-sized bands and return each column's ``null_share`` per band.

    Rows that tie on ``order_by`` are aggregated first, so they always fall in the same band.
    """
    count_columns = {name: f"_missing_{index}" for index, name in enumerate(df.columns)}
    peer_groups = df.groupBy(cols(order_by)).agg(
        F.count("*").alias("_rows"),
        *(
            count_if(is_missing(df, name)).alias(count_column)
            for name, count_column in count_columns.items()
        ),
    )
    group_size = F.col("_rows")
    cumulative = running_sums(
        peer_groups,
        Series([], order_by),
        {"_reached": group_size},
        {"_total": group_size},
    )
    band = integer_divide(num_bands * (F.col("_reached") - group_size), F.col("_total"))
    band_counts = cumulative.groupBy(band.cast("int").alias("band")).agg(
        F.sum(group_size).alias("row_count"),
        *(
            F.sum(count_column).alias(count_column)
            for count_column in count_columns.values()
        ),
    )
    null_rates = {
        name: F.col(count_column) / F.col("row_count")
        for name, count_column in count_columns.items()
    }
    melted = melt(
        band_counts, null_rates, keep=["band", "row_count"], value="null_share"
    )
    return melted.select("band", "column_name", "row_count", "null_share")
