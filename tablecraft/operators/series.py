"""Window computations over ordered groups that may be too large for a single task.

A plain window sorts each group in one task. When a :class:`Series` is ``split``, each group is
instead divided into consecutive chunks and the window runs within each chunk. State crosses
chunk boundaries as a carried aggregate (:func:`prefix_scan`) or as overlapping rows
(:func:`with_lookback_columns`). Split and unsplit series produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby
from operator import add, itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    last,
    lit,
    min_by,
    sequence,
    when,
)
from pyspark.sql.types import DataType, StructType

from tablecraft.functions.names import col, cols
from tablecraft.functions.numbers import integer_divide
from tablecraft.operators.literals import small_table
from tablecraft.operators.ordering import (
    ROW_ID_COL,
    PARTITION_ID_COL,
    range_partition,
    number_rows,
)

MAX_SERIES_ROWS_SETTING = "spark.tablecraft.maxSeriesRows"
DEFAULT_MAX_SERIES_ROWS = 500_000

POSITION_COL = "_position"
FIRST_ROW, LAST_ROW = "_first_row", "_last_row"
CARRY_COL = "_handed"

# Aggregates for one chunk, i.e. the rows of one series within one partition.
ChunkSummary = dict[str, Any]


def max_series_rows(df: DataFrame) -> int:
    """Return the maximum number of rows a series can have before it is split across tasks."""
    return int(
        df.sparkSession.conf.get(MAX_SERIES_ROWS_SETTING, str(DEFAULT_MAX_SERIES_ROWS))
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and sorted ascending by ``order_by``, which is unique per group."""

    keys: Sequence[str]
    order_by: Sequence[str]
    split: bool = True

    @classmethod
    def measured(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Series:
        """Create a series, skipping the cost of splitting if every key fits in one task."""
        if not keys:
            return cls(keys, order_by)
        lengths = df.groupBy(cols(keys)).agg(count("*").alias("_length"))
        max_length = lengths.agg(F.max("_length")).first()[0] or 0
        return cls(keys, order_by, split=max_length > max_series_rows(df))

    def within(self, *keys: str) -> Series:
        """Return a copy grouped by additional keys, such as the season within each team."""
        return replace(self, keys=[*self.keys, *keys])

    @property
    def piece_keys(self) -> list[str]:
        """The columns that identify one chunk of one series."""
        return [*self.keys, PARTITION_ID_COL] if self.split else list(self.keys)

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition a table for :meth:`window` if the series is split."""
        return range_partition(df, [*self.keys, *self.order_by]) if self.split else df

    def window(self, backwards: bool = False) -> WindowSpec:
        """Return the window spec over one chunk of one series."""
        sort_columns = [
            column.desc() if backwards else column for column in cols(self.order_by)
        ]
        return Window.partitionBy(cols(self.piece_keys)).orderBy(sort_columns)

    def chains(
        self, partitioned: DataFrame, aggregates: Iterable[Column]
    ) -> list[list[ChunkSummary]]:
        """Collect the ordered chunk summaries of every series that spans multiple partitions.

        Only the first and last series in a partition can cross its boundaries, so at most two
        rows per partition are collected, regardless of the number of series.
        """
        chunks = partitioned.groupBy(cols(self.piece_keys)).agg(
            F.min(ROW_ID_COL).alias(FIRST_ROW),
            F.max(ROW_ID_COL).alias(LAST_ROW),
            *aggregates,
        )
        chain_id = lit(0)
        if self.keys:
            series_window = Window.partitionBy(cols(self.keys))
            chain_id = when(
                count("*").over(series_window) > 1, F.min(FIRST_ROW).over(series_window)
            )
        boundary_chunks = chunks.withColumn("_chain", chain_id).filter(
            F.col("_chain").isNotNull()
        )
        sorted_chunks = sorted(
            boundary_chunks.toArrow().to_pylist(), key=itemgetter(FIRST_ROW)
        )
        return [
            list(chain) for _, chain in groupby(sorted_chunks, itemgetter("_chain"))
        ]


def attach_chunk_values(
    partitioned: DataFrame,
    chunk_values: Iterable[tuple[ChunkSummary, Any]],
    data_type: DataType,
) -> DataFrame:
    """Add ``CARRY_COL`` with the value for each row's :meth:`Series.chains` chunk, or null."""
    schema = StructType.fromDDL(f"_piece_slice int, {FIRST_ROW} long, {LAST_ROW} long")
    lookup = small_table(
        partitioned.sparkSession,
        [
            (chunk[PARTITION_ID_COL], chunk[FIRST_ROW], chunk[LAST_ROW], value)
            for chunk, value in chunk_values
        ],
        schema.add(CARRY_COL, data_type),
    )
    in_chunk = (col(PARTITION_ID_COL) == col("_piece_slice")) & col(ROW_ID_COL).between(
        col(FIRST_ROW), col(LAST_ROW)
    )
    return partitioned.join(broadcast(lookup), in_chunk, "left").select(
        *cols(partitioned.columns), CARRY_COL
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that ignores nulls and can be carried across chunk boundaries.

    ``merge`` combines the carried value with the current chunk's value, and must accept both
    columns and Python values.
    """

    over_rows: Callable[[Column], Column]
    of_piece: Callable[[Column], Column]
    merge: Callable[[Any, Any], Any]
    backwards: bool = False

    def resume(self, carry: Any, current: Any) -> Any:
        """Merge two Python values, either of which may be ``None``."""
        if carry is None or current is None:
            return current if carry is None else carry
        return self.merge(carry, current)


SUM = RunningAggregate(over_rows=F.sum, of_piece=F.sum, merge=add)
NEXT_NON_NULL = RunningAggregate(
    over_rows=lambda value: last(value, ignorenulls=True),
    of_piece=lambda value: min_by(value, when(value.isNotNull(), col(ROW_ID_COL))),
    merge=lambda carry, current: current,
    backwards=True,
)


def prefix_scan(
    df: DataFrame,
    series: Series,
    aggregate: RunningAggregate,
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative aggregates (``running``) and whole-series aggregates (``overall``)."""
    values = {**running, **(overall or {})}
    window = series.window(aggregate.backwards)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        name: aggregate.over_rows(value).over(
            running_frame if name in running else full_frame
        )
        for name, value in values.items()
    }
    if not series.split:
        return df.withColumns(window_columns)

    def apply_carry(name: str) -> Column:
        carry, current = col(CARRY_COL)[name], col(name)
        if name in running:
            return coalesce(aggregate.merge(carry, current), current, carry)
        return coalesce(carry, current)

    partitioned = series.cut(df)
    chunk_aggregates = [
        aggregate.of_piece(value).alias(name) for name, value in values.items()
    ]
    carry_values = _compute_carry_values(
        series.chains(partitioned, chunk_aggregates),
        aggregate,
        list(values),
        list(running),
    )
    with_carry = attach_chunk_values(
        partitioned.withColumns(window_columns),
        carry_values,
        partitioned.agg(*chunk_aggregates).schema,
    )
    return with_carry.withColumns({name: apply_carry(name) for name in values}).drop(
        PARTITION_ID_COL, ROW_ID_COL, CARRY_COL
    )


def _compute_carry_values(
    chains: list[list[ChunkSummary]],
    aggregate: RunningAggregate,
    names: list[str],
    running_names: list[str],
) -> Iterator[tuple[ChunkSummary, dict[str, Any]]]:
    """Yield each chunk with its incoming running aggregates and its series' overall aggregates."""
    for chain in chains:
        chunks = chain[::-1] if aggregate.backwards else chain
        prefixes = {
            name: [
                None,
                *accumulate((chunk[name] for chunk in chunks), aggregate.resume),
            ]
            for name in names
        }
        for index, chunk in enumerate(chunks):
            yield chunk, {
                name: prefixes[name][index if name in running_names else -1]
                for name in names
            }


def with_lookback_columns(
    df: DataFrame,
    series: Series,
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window expressions that read at most ``lookback_rows`` preceding rows.

    A split series is divided into equal-sized chunks, and the last rows of each chunk are
    replicated into the next one as overlap.
    """
    if not series.split:
        return df.withColumns(build_columns(series.window()))

    chunk_size = max(max_series_rows(df), lookback_rows)
    numbered = number_rows(df, [*series.keys, *series.order_by], POSITION_COL).rows
    primary_chunk_id = integer_divide(POSITION_COL, chunk_size)
    chunk_ids = sequence(
        primary_chunk_id,
        integer_divide(F.col(POSITION_COL) + lookback_rows, chunk_size),
    )
    windowed = numbered.withColumn(PARTITION_ID_COL, explode(chunk_ids)).withColumns(
        build_columns(series.window())
    )
    return windowed.filter(F.col(PARTITION_ID_COL) == primary_chunk_id).drop(
        PARTITION_ID_COL, POSITION_COL
    )
