import random
from collections import defaultdict

import pytest

from tablecraft.llm.jobs import document_shards
from tablecraft.llm.sharding import (
    HASH_BITS,
    assign_shards,
    key_hash,
    locate_documents,
    build_shard_directory,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, read_sample_rows
from tests.support import assert_rows, session_settings, get_forced_split_settings


def reference_prefix_split(rows, max_bytes, prefix=""):
    if (
        sum(size for _, size, _ in rows) <= max_bytes
        or len({key for _, _, key in rows}) == 1
    ):
        return [
            (doc_id, f"b{prefix}", len(prefix), int(prefix or "0", 2))
            for doc_id, _, _ in rows
        ]
    buckets = {bit: [row for row in rows if row[2][len(prefix)] == bit] for bit in "01"}
    return [
        row
        for bit in buckets
        for row in reference_prefix_split(buckets[bit], max_bytes, prefix + bit)
    ]


def test_only_oversized_buckets_are_split(spark, table):
    rng = random.Random(2)
    rows = [
        (doc_id, "é" * rng.choice([0, 1, 5, 20, 480])) for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    docs = table(rows, DOCS_SCHEMA)
    hashed_rows = [
        (doc_id, len((text or "").encode()), f"{key:0{HASH_BITS}b}")
        for doc_id, text, key in docs.select("*", key_hash()).collect()
    ]
    with session_settings(spark, get_forced_split_settings(max_series_rows=5)):
        shards = assign_shards(docs, 1_000).select(
            "doc_id", "shard", "shard_depth", "shard_prefix"
        )
        assert_rows(shards, reference_prefix_split(hashed_rows, 1_000))


def test_rows_with_identical_hashes_use_overflow_shards(table):
    rows = (
        [(1, "x" * 30)] * 50
        + [(2, "y" * 500)]
        + [(doc_id, "z") for doc_id in range(3, 40)]
    )
    sizes = defaultdict(list)
    for row in assign_shards(table(rows, DOCS_SCHEMA), 100).collect():
        sizes[row.shard].append(row.n_bytes)
    assert sum(map(len, sizes.values())) == len(rows)
    assert [shard for shard in sizes.values() if sum(shard) > 100] == [[500]]


def test_job_writes_one_file_per_shard(spark, sample_dir, tmp_path):
    result = document_shards(
        spark, sample_dir, output_dir=str(tmp_path), max_bytes=200_000
    )
    texts = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        result.select("doc_id", "n_bytes"),
        [(n, len(text.encode())) for n, text in texts],
    )
    sizes = dict(result.groupBy("shard").sum("n_bytes").collect())
    assert max(sizes.values()) <= 200_000
    partition_dirs = [file.parent.name for file in tmp_path.rglob("*.parquet")]
    assert sorted(partition_dirs) == sorted(f"shard={name}" for name in sizes)


@pytest.mark.parametrize("count", [300, 0])
def test_directory_maps_doc_id_to_shard(table, count):
    docs = table([(n, "x" * (n % 50)) for n in range(count)], DOCS_SCHEMA)
    sharded_df = assign_shards(docs, 400)
    directory = build_shard_directory(sharded_df)
    entries = directory.collect()
    assert sum(entry.n_documents for entry in entries) == count
    assert all(entry.n_bytes <= 400 for entry in entries)
    ids = docs.select("doc_id").union(table([(None,)], "doc_id long"))
    expected = [*sharded_df.select("doc_id", "shard").collect(), (None, None)]
    assert_rows(locate_documents(ids, directory), expected)
