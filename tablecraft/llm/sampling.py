"""Deterministic, size-limited stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, pmod, row_number, xxhash64

from tablecraft.functions.conditions import lookup

_SAMPLING_HASH_RANGE = 2**40


def label_counts(df: DataFrame, label_col: str) -> dict[Any, int]:
    """Count the rows in each class."""
    return dict(df.groupBy(label_col).count().collect())


def sample_per_label(
    df: DataFrame, label_col: str, counts: Mapping[Any, int], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per class by hash, with a 1-based rank in ``place``.

    Each class is first filtered to about twice that many rows to keep the shuffle small.
    """
    row_hash = pmod(xxhash64(*df.columns), _SAMPLING_HASH_RANGE)
    cutoffs = {
        label: 2.0 * max_rows / count * _SAMPLING_HASH_RANGE
        for label, count in counts.items()
    }
    candidates = df.filter(row_hash < lookup(label_col, cutoffs)).distinct()
    rank = row_number().over(
        Window.partitionBy(label_col).orderBy(row_hash, *df.columns)
    )
    return candidates.withColumn("place", rank).filter(col("place") <= max_rows)
