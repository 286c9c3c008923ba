"""Global sorting and row numbering without moving the table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from tablecraft.functions.names import ColumnLike, col, cols
from tablecraft.operators.literals import small_table
from tablecraft.operators.stacking import union_tagged
from tablecraft.scratch import checkpoint

PARTITION_ID_COL = "_slice"
ROW_ID_COL = "_row"


class NumberedTable(NamedTuple):
    """A numbered table and its row count, which is a by-product of numbering."""

    rows: DataFrame
    row_count: int


def range_partition(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Range-partition a table and sort the rows within each partition.

    Adds ``PARTITION_ID_COL`` and ``ROW_ID_COL``, which both increase with the sort order; row ids
    are consecutive within a partition. Range boundaries are sampled, so the result is
    checkpointed to give every downstream reader, including a retried task, the same partitions.
    Tied rows share a partition, so end ``order_by`` with a unique column.
    """
    sort_columns = cols(order_by)
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return checkpoint(
        sorted_df.withColumns(
            {
                PARTITION_ID_COL: spark_partition_id(),
                ROW_ID_COL: monotonically_increasing_id(),
            }
        )
    )


def number_partitioned_rows(
    partitioned: DataFrame, name: str, start: int = 0
) -> NumberedTable:
    """Number the output of :func:`range_partition` by adding a per-partition offset to row ids."""
    # Only one row per partition is collected and broadcast, regardless of table size.
    partition_stats = sorted(
        partitioned.groupBy(PARTITION_ID_COL)
        .agg(F.min(ROW_ID_COL), count("*"))
        .collect()
    )
    starts = list(accumulate((size for _, _, size in partition_stats), initial=start))
    offsets = small_table(
        partitioned.sparkSession,
        [
            (partition_id, first_number - min_row_id)
            for (partition_id, min_row_id, _), first_number in zip(
                partition_stats, starts
            )
        ],
        f"{PARTITION_ID_COL} int, _shift long",
    )
    numbered = partitioned.join(broadcast(offsets), PARTITION_ID_COL).select(
        *cols(partitioned.columns), (F.col(ROW_ID_COL) + F.col("_shift")).alias(name)
    )
    return NumberedTable(numbered, starts[-1] - start)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str, start: int = 0
) -> NumberedTable:
    """Add unique, consecutive row numbers in the given order."""
    numbered, row_count = number_partitioned_rows(
        range_partition(df, order_by), name, start
    )
    return NumberedTable(numbered.drop(PARTITION_ID_COL, ROW_ID_COL), row_count)


def add_surrogate_ids(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str
) -> DataFrame:
    """Add consecutive surrogate ids, starting at 1, in the given order."""
    return number_rows(df, order_by, name, start=1).rows


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnLike], rank_column: str
) -> DataFrame:
    """Keep the first ``k`` rows by ascending, unique sort expressions and rank them from 1."""
    sort_columns = cols(order_by)
    entry = struct(
        struct(*sort_columns).alias("order"), struct(*cols(df.columns)).alias("row")
    )
    top_entries = (
        df.orderBy(*sort_columns)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_entries.select(posexplode("entries")).select(
        "col.row.*", (F.col("pos") + 1).alias(rank_column)
    )


def head_tail(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first and last ``n`` rows, tagged in ``table_end`` and ranked in ``place_no``."""
    last_rows = df.orderBy(*(col(name).desc() for name in order_by)).limit(n)
    head_and_tail = {
        "head": top_k(df, n, order_by, "place_no"),
        "tail": top_k(last_rows, n, order_by, "place_no"),
    }
    return union_tagged(head_and_tail, "table_end").select(
        "table_end", "place_no", *cols(df.columns)
    )
