"""Fill, overwrite and split columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, when

from tablecraft.functions.dates import ISO_DATE, US_DATE, parse_date
from tablecraft.functions.names import ColumnLike, col
from tablecraft.functions.numbers import nan_to_null
from tablecraft.functions.text import pieces
from tablecraft.operators.filters import drop_missing
from tablecraft.operators.joins import enrich
from tablecraft.operators.picking import last_value_per_group


def nans_to_nulls(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace NaN with null in the given floating-point columns."""
    return df.withColumns({name: nan_to_null(name) for name in names})


def fill_nulls(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with a constant or an expression, such as another column."""
    return df.withColumns(
        {name: coalesce(col(name), lit(default)) for name, default in defaults.items()}
    )


def update_where(df: DataFrame, condition: Column, name: str, value: Any) -> DataFrame:
    """Overwrite a column in the rows where the condition is true."""
    return df.withColumn(name, when(condition, value).otherwise(col(name)))


def split_columns(
    df: DataFrame, name: str, separator: str, output_cols: Sequence[str]
) -> DataFrame:
    """Split a string and add its leading tokens as columns, untrimmed. Missing tokens are null."""
    tokens = pieces(name, separator)
    return df.withColumns(
        {output_col: get(tokens, index) for index, output_col in enumerate(output_cols)}
    )


def normalize_dates(
    df: DataFrame, names: Iterable[str], formats: Sequence[str] = (ISO_DATE, US_DATE)
) -> DataFrame:
    """Parse string columns with mixed date formats into dates; unparseable values become null."""
    return df.withColumns({name: parse_date(name, formats) for name in names})


def min_value_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Return a column's minimum per key, ignoring rows with a missing key or value."""
    return (
        drop_missing(df, [key, name])
        .groupBy(col(key))
        .agg(F.min(col(name)).alias(name))
    )


def fill_from_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Fill a column's nulls from a lookup table with one value per join key.

    Only rows where the column is null are joined; the others are never shuffled.
    """
    is_null = col(name).isNull()
    filled_df = enrich(df.filter(is_null).drop(name), lookup_df, keys)
    return df.filter(~is_null).unionByName(filled_df)


def fill_with_group_min(df: DataFrame, key: str, name: str) -> DataFrame:
    """Fill nulls with the minimum value among rows with the same non-null key."""
    return fill_from_lookup(df, min_value_by_key(df, key, name), [key], name)


def fill_with_group_last(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    order_by: Sequence[ColumnLike],
    default: Any,
) -> DataFrame:
    """Fill nulls with the group's last value, falling back to ``default``."""
    filled_df = fill_from_lookup(
        df, last_value_per_group(df, keys, name, order_by), keys, name
    )
    return fill_nulls(filled_df, {name: default})
