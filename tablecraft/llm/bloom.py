"""A bounded-size Bloom filter for pruning non-matching join keys during a corpus scan."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Caps the filter at 32 MiB. More keys than this increase false positives, which the join removes.
MAX_CELLS = 2**22

# A key's upper 32 bits select a 64-bit cell. The 6 bits at each offset select a bit in that cell.
_BIT_SHIFTS = (0, 6, 12)


def broadcast_bloom_filter(df: DataFrame, key: str) -> Broadcast:
    """Build and broadcast a Bloom filter from a column of 64-bit hashes."""
    num_cells = min(max(df.count(), 1), MAX_CELLS)
    one = lit(1).cast("long")
    bits = (shiftright(key, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS)
    masks = (call_function("shiftleft", one, bit) for bit in bits)
    mask = reduce(lambda left, right: left.bitwiseOR(right), masks)
    cell_index = (shiftrightunsigned(key, 32) % num_cells).alias("cell")
    cell_masks = df.groupBy(cell_index).agg(bit_or(mask).alias("bits")).toArrow()
    cells = np.zeros(num_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(cells)


def may_contain(bloom: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that may be in the filter, with no false negatives."""
    cells = bloom.value
    mask = reduce(or_, (1 << (keys >> shift & 63) for shift in _BIT_SHIFTS))
    return cells[(keys.view(np.uint64) >> 32) % len(cells)] & mask == mask


def apply_bloom_filter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in the materialized ``lookup_df``, before a join shuffle."""
    bloom = broadcast_bloom_filter(
        lookup_df.select(xxhash64(key).alias("_hash")), "_hash"
    )

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(may_contain(bloom, batch["_hash"].to_numpy()))
            for batch in batches
        )

    hashed_df = df.withColumn("_hash", xxhash64(key))
    return hashed_df.mapInArrow(filter_batches, hashed_df.schema).drop("_hash")
