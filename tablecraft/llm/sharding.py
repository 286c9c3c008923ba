"""Partition a corpus into size-bounded shards using extendible hashing.

A bucket holds the documents whose id hash starts with its prefix. It is split on the next bit only
if it exceeds the size limit, so growth in one part of a corpus leaves all other shards unchanged.

The directory maps each hash prefix to the depth of its bucket. It is a table, built in pages: the
first covers the depth needed for a uniform distribution, and each later page covers only the slots
that are still oversized. Sizes are pre-aggregated per slot, so planning never shuffles the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from tablecraft.llm.frames import uses_columns
from tablecraft.operators.joins import enrich, join_lookup, with_group_aggregates
from tablecraft.operators.series import Series
from tablecraft.operators.windows import sequence_number
from tablecraft.scratch import checkpoint, materialize, workspace
from tablecraft.session import get_shuffle_partitions

DEFAULT_SHARD_BYTES = 64 * 2**20

HASH_BITS = 62
_BITS_PER_PAGE = 10

_BUCKET_KEY = ["shard_depth", "shard_prefix"]


def key_hash() -> Column:
    """Return the ``HASH_BITS``-bit shard key: a hash of the id, or of the text if the id is null."""
    full_hash = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
        xxhash64("doc_id")
    )
    return _top_bits(full_hash)


@uses_columns("doc_id", "text")
def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Assign each row to a ``shard`` holding at most ``max_bytes`` of UTF-8 text.

    Also adds the text's ``n_bytes`` and the bucket's ``shard_depth`` and ``shard_prefix``. A shard
    is named after its binary hash prefix, e.g. ``b0110``.

    Null text counts as zero bytes, and a row with a null id is hashed by its text. Rows that share
    an id cannot be split by hash: if they exceed the limit they go to overflow shards ``b0110-0``,
    ``b0110-1`` and so on. A shard exceeds the limit only if a single text does.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    df = docs.withColumns({"n_bytes": n_bytes, "hash": key_hash(), "bucket": lit(None)})
    has_overflow = False
    for depth, page in _iter_directory_pages(df.select("hash", "n_bytes"), max_bytes):
        with_slot = df.withColumn("slot", _hash_prefix("hash", lit(depth)))
        df = join_lookup(with_slot, page, ["slot"]).withColumn(
            "bucket", coalesce("bucket", "entry")
        )
        df = df.drop("slot", "entry")
        has_overflow = (
            has_overflow or not page.filter(col("entry.bytes") > max_bytes).isEmpty()
        )

    depth = col("bucket.depth")
    prefix = _hash_prefix("hash", depth)
    shard_name = concat(lit("b"), lpad(F.bin(prefix), depth, lit("0")))
    df = df.withColumns(
        {"shard": shard_name, "shard_depth": depth, "shard_prefix": prefix}
    )
    return (_assign_overflow_shards(df, max_bytes) if has_overflow else df).drop(
        "hash", "bucket"
    )


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write each shard as one Parquet file under a new directory, and return the written rows.

    Fails if the path already exists, since a training run may still be reading its shards.
    """
    spark = sharded_docs.sparkSession
    # Prefixes and overflow indices are consecutive, so they balance partitions better than hashes.
    n_partitions = get_shuffle_partitions(spark)
    overflow_index = coalesce(get(split("shard", "-"), 1).cast("long"), lit(0))
    partitioned = sharded_docs.repartitionById(
        n_partitions,
        ((col("shard_prefix") + overflow_index) % n_partitions).cast("int"),
    )
    sorted_docs = partitioned.sortWithinPartitions("shard", "doc_id")
    sorted_docs.write.parquet(path, partitionBy="shard")
    return spark.read.schema(sharded_docs.schema).parquet(path)


def build_shard_directory(sharded_docs: DataFrame) -> DataFrame:
    """Return one row per ``shard`` with its depth, prefix, ``n_documents`` and ``n_bytes``."""
    return sharded_docs.groupBy("shard", *_BUCKET_KEY).agg(
        count("*").alias("n_documents"), F.sum("n_bytes").alias("n_bytes")
    )


@uses_columns("doc_id")
def locate_documents(ids: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the ``shard`` that may contain each ``doc_id``, without reading any shard.

    Ids must have the same data type as when they were sharded. An id gets one row per overflow
    shard of its bucket, and a null shard if the id is null or its bucket is empty.
    """
    entries = materialize(directory.select("shard", *_BUCKET_KEY))
    depths = [
        row.shard_depth for row in entries.select("shard_depth").distinct().collect()
    ]
    probes = (
        ids.select("doc_id", _top_bits(xxhash64("doc_id")).alias("hash"))
        .dropna()
        .distinct()
        .withColumn("shard_depth", explode(lit(depths).cast("array<int>")))
        .withColumn("shard_prefix", _hash_prefix("hash", col("shard_depth")))
    )
    matches = join_lookup(probes, entries, _BUCKET_KEY, "inner").select(
        "doc_id", "shard"
    )
    return enrich(ids, matches, ["doc_id"])


def _top_bits(full_hash: Column) -> Column:
    return shiftrightunsigned(full_hash, 64 - HASH_BITS)


def _hash_prefix(hash_col: str, depth: Column) -> Column:
    return call_function("shiftright", col(hash_col), HASH_BITS - depth)


def _iter_directory_pages(
    keys: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(depth, page)`` pairs, where depth is the number of hash bits indexing the page."""
    with workspace(keys.sparkSession) as materializer:
        keys = materializer(keys)
        total_bytes = keys.agg(F.sum("n_bytes")).first()[0] or 0
        min_depth, max_depth = (
            0,
            math.ceil(math.log2(max(total_bytes / max_bytes, 1))) + 1,
        )
        while True:
            keys = keys.withColumn("slot", _hash_prefix("hash", lit(max_depth)))
            page = materialize(
                _build_directory_page(keys, min_depth, max_depth, max_bytes)
            )
            yield max_depth, page
            oversized = page.filter(col("entry").isNull())
            if oversized.isEmpty():
                return
            keys = materializer(join_lookup(keys, oversized, ["slot"], "left_semi"))
            min_depth, max_depth = max_depth + 1, min(
                max_depth + _BITS_PER_PAGE, HASH_BITS
            )


def _build_directory_page(
    keys: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shallowest bucket that is within the size limit or cannot be split."""
    slots = keys.groupBy("slot").agg(
        F.sum("n_bytes").alias("slot_bytes"),
        F.max("n_bytes").alias("slot_longest"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    slot_depths = slots.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets = with_group_aggregates(
        slot_depths.withColumn("prefix", _hash_prefix("lowest", col("depth"))),
        ["depth", "prefix"],
        "slot",
        bytes=F.sum("slot_bytes"),
        longest=F.max("slot_longest"),
        is_one_key=F.min("lowest") == F.max("highest"),
    )
    is_leaf = (col("bytes") <= max_bytes) | col("is_one_key")
    entry = F.min(when(is_leaf, struct("depth", "bytes", "longest")))
    return buckets.groupBy("slot").agg(entry.alias("entry"))


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split the rows of each oversized bucket into numbered overflow shards."""
    is_oversized = col("bucket.bytes") > max_bytes
    # Duplicate rows differ only in their generated id, so checkpoint to keep that id stable.
    overflow_rows = checkpoint(
        df.filter(is_oversized).withColumn("place", monotonically_increasing_id())
    )
    series = Series.measured(overflow_rows, ["shard"], ["n_bytes", "place"])
    rows_per_shard = greatest(floor(max_bytes / col("bucket.longest")), lit(1))
    overflow_index = floor((col("number") - 1) / rows_per_shard)
    numbered = sequence_number(overflow_rows, series, "number")
    reassigned = numbered.withColumn("shard", concat_ws("-", "shard", overflow_index))
    return df.filter(~is_oversized).unionByName(reassigned.drop("place", "number"))
