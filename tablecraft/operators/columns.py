"""Select, rename, reorder and cast columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, isnan, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from tablecraft.errors import SchemaError
from tablecraft.functions.names import col, cols

NUMBER = "number"
BOOLEAN = "boolean"
TEXT = "text"
OTHER = "other"

_KINDS = {NumericType: NUMBER, BooleanType: BOOLEAN, StringType: TEXT}


def column_kind(df: DataFrame, name: str) -> str:
    """Classify a column by its data type as number, boolean, text or other."""
    data_type = df.schema[name].dataType
    return next(
        (
            kind
            for base_type, kind in _KINDS.items()
            if isinstance(data_type, base_type)
        ),
        OTHER,
    )


def columns_matching(
    df: DataFrame,
    kind: str | None = None,
    suffix: str = "",
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns that match a kind and suffix, in schema order."""
    return [
        name
        for name in df.columns
        if kind in (None, column_kind(df, name))
        and name.endswith(suffix)
        and name not in exclude
    ]


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a predicate that is true for null or, in a floating-point column, NaN."""
    if isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return col(name).isNull() | isnan(col(name))
    return col(name).isNull()


def require_columns(df: DataFrame, names: Collection[str]) -> None:
    """Raise :class:`SchemaError` if any of the columns is missing from the DataFrame."""
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"No such columns: {missing_cols}")


def select_columns(
    df: DataFrame, columns: Sequence[str | int], absent_type: str | None = None
) -> DataFrame:
    """Select columns by name or position. With ``absent_type``, add missing columns as nulls."""
    names = [
        df.columns[column] if isinstance(column, int) else column for column in columns
    ]
    if absent_type is None:
        require_columns(df, names)
    null_cols = {
        name: lit(None).cast(absent_type) for name in names if name not in df.columns
    }
    return df.withColumns(null_cols).select(cols(names))


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def add_suffix(df: DataFrame, suffix: str, exclude: Collection[str] = ()) -> DataFrame:
    """Append a suffix to every column name not in ``exclude``."""
    return df.toDF(*(name if name in exclude else name + suffix for name in df.columns))


def relocate(df: DataFrame, names: Sequence[str], after: str) -> DataFrame:
    """Move columns so that they directly follow the ``after`` column."""
    require_columns(df, [*names, after])
    other_cols = [name for name in df.columns if name not in names]
    insert_index = other_cols.index(after) + 1
    return df.select(
        cols([*other_cols[:insert_index], *names, *other_cols[insert_index:]])
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, turning invalid values into null. Strings like ``'12.0'`` are valid integers."""

    def cast_column(name: str, target_type: str) -> Column:
        is_integral = isinstance(DataType.fromDDL(target_type), IntegralType)
        if is_integral and column_kind(df, name) == TEXT:
            return col(name).try_cast("decimal(38,18)").try_cast(target_type)
        return col(name).try_cast(target_type)

    return df.withColumns(
        {name: cast_column(name, target_type) for name, target_type in types.items()}
    )


def with_columns_no_pushdown(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown on expensive expressions.

    Spark pushes a filter below a projection by inlining the expressions, so they are evaluated
    twice. It cannot push the filter below a generator, so a single-row ``explode`` prevents this.
    """
    fields = struct(*(expr.alias(name) for name, expr in exprs.items()))
    exploded_df = df.withColumn("_once", explode(array(fields)))
    return exploded_df.withColumns({name: F.col("_once")[name] for name in exprs}).drop(
        "_once"
    )
