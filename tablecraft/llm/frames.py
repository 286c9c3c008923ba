"""DataFrame helpers for validating operator inputs and running NumPy kernels over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecraft.llm.ragged import RaggedArray, changes
from tablecraft.operators.columns import require_columns

# Target bytes of text per kernel call, small enough to keep temporary arrays in the CPU cache.
BLOCK_BYTES = 2**18

# Bytes of output a task buffers before running the map-side combiner.
COMBINER_BYTES = 2**23

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Takes Arrow arrays and returns one array or list per output column.
Kernel = Callable[..., Iterable[Any]]

# Partially aggregates rows, preserving the schema. Must be safe to reapply to its own output.
Combiner = Callable[[pa.Table], pa.Table]


def uses_columns(*names: str) -> Callable:
    """Declare the columns an operator requires in its input DataFrame (its first argument).

    All other columns are temporarily renamed to avoid collisions with its intermediate columns.
    """

    def decorator(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
            require_columns(df, names)
            aliases = [
                n if n in names else f"_other_{i}" for i, n in enumerate(df.columns)
            ]
            alias_to_name = {
                alias: name
                for alias, name in zip(aliases, df.columns)
                if alias not in names
            }
            result = operator(df.toDF(*aliases), *args, **kwargs)
            output_cols = {
                name.lower() for name in result.columns if name not in alias_to_name
            }
            result = result.drop(
                *(
                    alias
                    for alias, name in alias_to_name.items()
                    if name.lower() in output_cols
                )
            )
            return result.toDF(
                *(alias_to_name.get(name, name) for name in result.columns)
            )

        return wrapper

    return decorator


def text_hash() -> Column:
    """Return the hash of the ``text`` column, the second component of ``DOCUMENT_KEY``."""
    return xxhash64("text").alias("text_hash")


def join_documents(df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
    """Null-safe join on ``DOCUMENT_KEY``. ``lookup_df`` must have at most one row per key."""
    renamed = lookup_df.withColumnsRenamed(
        {"doc_id": "_found_id", "text_hash": "_found_hash"}
    )
    same_id = col("doc_id").eqNullSafe(col("_found_id"))
    joined = df.join(renamed, same_id & (col("text_hash") == col("_found_hash")), how)
    return joined.drop("_found_id", "_found_hash")


def _split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_starts = np.flatnonzero(
            changes(RaggedArray.of_bytes(batch[text_col]).starts // block_bytes)
        )
        for start, end in pairwise([*block_starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def _to_arrow_arrays(columns: Iterable[Any], schema: pa.Schema) -> list[pa.Array]:
    """Convert kernel output to Arrow arrays. Empty output, as from ``zip(*[])``, means zero rows."""
    column_values = list(columns) or [[]] * len(schema)
    return [
        pa.array(values, dtype)
        for values, dtype in zip(column_values, schema.types, strict=True)
    ]


def _combine_batches(
    batches: Iterable[pa.RecordBatch], combine: Combiner
) -> Iterator[pa.RecordBatch]:
    """Buffer and combine batches, flushing when the buffer stays over half full after combining."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > COMBINER_BYTES:
            combined = combine(pa.Table.from_batches(buffer))
            buffer = combined.to_batches()
            buffered_bytes = combined.nbytes
            if buffered_bytes > COMBINER_BYTES // 2:
                yield from buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield from combine(pa.Table.from_batches(buffer)).to_batches()


def map_texts(
    df: DataFrame,
    kernel: Kernel,
    returns: str,
    block_bytes: int = BLOCK_BYTES,
    combine: Combiner | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each block of rows, producing rows with the DDL schema ``returns``.

    The first column of ``df`` must be the text column. If given, ``combine`` pre-aggregates the
    output across blocks within each task.
    """
    schema = to_arrow_schema(StructType.fromDDL(returns))
    text_col = df.columns[0]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_batches = (
            pa.record_batch(
                _to_arrow_arrays(kernel(*block.columns), schema), schema.names
            )
            for block in _split_batches(batches, text_col, block_bytes)
        )
        return (
            output_batches
            if combine is None
            else _combine_batches(output_batches, combine)
        )

    return df.mapInArrow(process_partition, returns)


def append_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    kernel: Kernel,
    added_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``added_ddl`` by applying ``kernel`` to ``input_cols``.

    The first input column must be the text column, and the kernel must return one row per input row.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_cols = [name for name in df.columns if name not in added_schema.names]
    schema = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches, input_cols[0], block_bytes):
            results = _to_arrow_arrays(
                kernel(*block.select(input_cols).columns), schema
            )
            yield pa.record_batch(
                block.select(passthrough_cols).columns + results,
                passthrough_cols + schema.names,
            )

    return df.mapInArrow(
        process_partition,
        StructType([*(df.schema[name] for name in passthrough_cols), *added_schema]),
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, returns: str
) -> DataFrame:
    """Apply ``kernel`` to the non-key columns of each group. Each group must fit in memory."""
    schema = to_arrow_schema(StructType.fromDDL(returns))
    input_cols = [name for name in df.columns if name not in keys]

    def process_group(group: pa.Table) -> pa.Table:
        columns = (group[name].combine_chunks() for name in input_cols)
        return pa.table(_to_arrow_arrays(kernel(*columns), schema), schema.names)

    return df.groupBy(*keys).applyInArrow(process_group, returns)
