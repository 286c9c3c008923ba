"""Select rows per group. Each task reduces its rows before the shuffle, so hot keys stay cheap."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

from tablecraft.functions.names import ColumnLike, col, cols


def _pick_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_fn(struct(*cols(value_columns)), struct(*cols(order_by)))
    aggregated = df.groupBy(cols(keys)).agg(selected_row.alias("_picked"))
    return aggregated.select(*cols(keys), "_picked.*").select(cols(df.columns))


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep each group's first row by ``order_by``. Null keys group together; nulls sort first."""
    return _pick_row_per_group(df, keys, order_by, min_by)


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep each group's last row by ``order_by``. Null keys group together; nulls sort first."""
    return _pick_row_per_group(df, keys, order_by, max_by)


def last_value_per_group(
    df: DataFrame, keys: Sequence[str], name: str, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the last non-null value of a column for each group that has one."""
    last_value = max_by(col(name), struct(*cols(order_by)))
    return (
        df.filter(col(name).isNotNull()).groupBy(cols(keys)).agg(last_value.alias(name))
    )


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Keep the first ``n`` rows of each group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(cols(keys)).orderBy(cols(order_by))
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )
