"""Incremental updates to history tables. Every step is idempotent, even after an interruption."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, struct

from tablecraft.functions.conditions import all_of
from tablecraft.functions.names import col, cols
from tablecraft.operators.columns import add_suffix
from tablecraft.scratch import checkpoint
from tablecraft.sources.keyed_table import KeyedTable

_STORED_SUFFIX = "_stored"


class ChangeCounts(NamedTuple):
    """The number of rows inserted, updated and deleted by a write."""

    inserted: int
    updated: int
    deleted: int


def is_above_high_watermark(history_df: DataFrame, key: str) -> Column:
    """Return whether a row's key exceeds the history's maximum. True for an empty history."""
    return coalesce(col(key) > history_df.agg(F.max(col(key))).scalar(), lit(True))


def _key_join_condition(table: KeyedTable) -> Column:
    return all_of(col(key).eqNullSafe(col(key + _STORED_SUFFIX)) for key in table.keys)


def append_new_rows(table: KeyedTable, df: DataFrame) -> int:
    """Append rows with new keys, even those below the high watermark, and return their count."""
    return table.upsert(table.match(df, "left_anti")).count()


def diff_rows(table: KeyedTable, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join on the table's keys and return the ``old``/``new`` row pairs that differ."""
    row_struct = struct(*cols(table.columns))
    before_df = add_suffix(
        old_df.select(*cols(table.keys), row_struct.alias("_old")),
        _STORED_SUFFIX,
        ["_old"],
    )
    after_df = new_df.select(*cols(table.keys), row_struct.alias("_new"))
    joined_df = after_df.join(before_df, _key_join_condition(table), "full").select(
        "_old", "_new"
    )
    return checkpoint(joined_df.toDF("old", "new").filter("old IS DISTINCT FROM new"))


def apply_diff(table: KeyedTable, diff_df: DataFrame) -> ChangeCounts:
    """Apply the result of :func:`diff_rows` to the table."""
    has_old = F.col("old").isNotNull()
    has_new = F.col("new").isNotNull()
    counts = ChangeCounts(
        *diff_df.agg(*map(count_if, [~has_old, has_old & has_new, ~has_new])).first()
    )
    if any(counts):
        table.upsert(
            diff_df.filter(has_new).select("new.*"),
            diff_df.filter(~has_new).select("old.*"),
        )
    return counts


def replace_rows(
    table: KeyedTable, old_df: DataFrame, new_df: DataFrame
) -> ChangeCounts:
    """Replace the stored rows in ``old_df`` with ``new_df``, writing only the changes."""
    return apply_diff(table, diff_rows(table, old_df, new_df))
