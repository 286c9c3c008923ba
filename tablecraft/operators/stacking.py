"""Union tables and unpivot columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, inline, lit, named_struct

from tablecraft.functions.names import ColumnLike, col, cols


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_tagged(tables: Mapping[Any, DataFrame], tag_column: str) -> DataFrame:
    """Union tables by column name and record each row's source in ``tag_column``."""
    return union_all(
        table.withColumn(tag_column, lit(source)) for source, table in tables.items()
    )


def explode_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Any]], keep: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Explode each row into ``rows``, each a mapping of column names to expressions or literals.

    If the expressions are aggregates, the table is aggregated to a single row and then exploded.
    """
    structs = [
        named_struct(*map(lit, chain.from_iterable(row.items()))) for row in rows
    ]
    return df.select(*cols(keep), inline(array(*structs)))


def melt(
    df: DataFrame,
    values: Mapping[str, Column],
    keep: Sequence[ColumnLike] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot a table to long format, with one row per input row and named expression."""
    return explode_rows(
        df, ({name: label, value: column} for label, column in values.items()), keep
    )


def union_distinct(
    df: DataFrame, columns: Sequence[str], value: str = "value"
) -> DataFrame:
    """Return the distinct values across the columns, with an ``in_<column>`` flag for each."""
    melted = melt(df, {name: col(name) for name in columns}, value=value)
    flags = (
        bool_or(F.col("column_name") == name).alias(f"in_{name}") for name in columns
    )
    return melted.groupBy(col(value)).agg(*flags)
