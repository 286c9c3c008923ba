"""Find near-duplicate documents with MinHash and locality-sensitive hashing (LSH).

1. Compute each text's MinHash signature in one scan. Identical shingle sets collapse to one node.
2. Assign nodes whose signatures match on a band to the same LSH bucket.
3. Within each bucket, link nodes with similar full signatures to form candidate clusters.
4. Within each cluster, verify links on the full shingle sets. The connected components are the
   duplicate groups. Only the texts of clustered documents are shuffled and shingled again.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    row_number,
    when,
    xxhash64,
)

from tablecraft.llm.bloom import apply_bloom_filter
from tablecraft.llm.frames import map_texts, uses_columns
from tablecraft.llm.hashing import hash_ngrams, split_words
from tablecraft.llm.ragged import (
    RaggedArray,
    changes,
    lengths_to_offsets,
    concat_ranges,
)
from tablecraft.llm.similar_sets import MIN_SET_WEIGHT, cluster_similar_sets
from tablecraft.operators.joins import join_lookup, with_group_aggregates
from tablecraft.scratch import Materializer, materialize, workspace

_WHITE_SPACE = b" \t\n\v\f\r"

# A pair is a candidate if its estimated similarity is at most this many standard errors below
# the threshold.
_SIGNATURE_MARGIN = 4.5


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Documents match at a word-shingle Jaccard of at least ``min_percent``.

    With the default bands, the false negative rate is about 1 in 100,000 at exactly 80 percent
    similarity and much lower above it. Reduce ``band_rows`` for a lower threshold. ``tile_tokens``
    limits memory use per task.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0
    tile_tokens: int = 600_000

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreements(self) -> int:
        """The number of hash values two signatures must share for their sets to be compared."""
        threshold = self.min_percent / 100
        std_error = math.sqrt(self.hashes * threshold * (1 - threshold))
        return max(
            math.floor(self.hashes * threshold - _SIGNATURE_MARGIN * std_error), 1
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Hash each text's distinct shingles. Short, non-blank texts are padded to one shingle."""
        words = split_words(RaggedArray.of_bytes(texts), _WHITE_SPACE).hashes
        counts = words.lengths
        offsets = lengths_to_offsets(
            np.where(counts > 0, np.maximum(counts, self.shingle_words), 0)
        )
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], counts)] = words.values
        shingles = hash_ngrams(RaggedArray(padded, offsets), self.shingle_words)
        for row in shingles:
            row.sort()
        is_first = changes(shingles.values)
        is_first[shingles.starts[counts > 0]] = True
        return RaggedArray(
            shingles.values[is_first], lengths_to_offsets(is_first)[shingles.offsets]
        )

    def signatures(self, sets: RaggedArray) -> RaggedArray:
        """Compute each set's MinHash signature using multiply-add-shift hash functions."""
        rng = np.random.default_rng(self.seed)
        hash_params = rng.integers(2**64, size=(self.hashes, 2), dtype=np.uint64) | 1
        keys = sets.values.view(np.uint64)
        non_empty = sets.lengths > 0
        starts = sets.starts[non_empty]
        hashed = np.empty_like(keys)
        min_hashes = np.zeros((len(sets), self.hashes), np.uint64)
        for i, (multiplier, increment) in enumerate(hash_params):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            min_hashes[non_empty, i] = np.minimum.reduceat(hashed, starts)
        # The high bits determine the minimum; keep the low bits, which identify it best.
        return RaggedArray(
            min_hashes.astype(np.int32).ravel(), np.arange(len(sets) + 1) * self.hashes
        )


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace and compared ignoring ASCII case. ``component_id`` is the
    lowest id in the connected component, and that document is the one kept. Ids must be integers.

    Null, empty and blank texts have no shingles and never match. Rows with a null id never match
    either; they have a null component and are kept. Duplicate rows get the same result. Different
    texts that share an id are matched separately, and are treated as linked if neither shingle set
    also occurs under a lower id. Texts are never truncated.
    """

    def compute_sketches(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        sets = minhash.shingle_sets(texts)
        digests = [hashlib.blake2b(row, digest_size=16).digest() for row in sets]
        # A repetitive text needs more memory in a tile than its shingle count suggests.
        weights = np.maximum(sets.lengths, RaggedArray.of_bytes(texts).lengths // 8)
        return (
            doc_ids,
            sets.lengths,
            weights,
            digests,
            minhash.signatures(sets).to_lists(),
        )

    texts = docs.select("text", col("doc_id").cast("long").alias("node"))
    with workspace(docs.sparkSession) as store:
        schema = "doc_id long, size long, weight long, digest binary, tokens array<int>"
        sketches = store(map_texts(texts, compute_sketches, schema))
        nodes = store(
            sketches.filter("size > 0 AND doc_id IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("doc_id"), F.max("weight"), first("tokens"))
            .toDF("digest", "node", "weight", "tokens")
        )
        clusters = _cluster_signatures(nodes.select("node", "tokens"), minhash, store)
        members = store(
            clusters.toDF("node", "group").join(nodes.select("node", "weight"), "node")
        )
        candidates = apply_bloom_filter(
            texts.toDF("content", "node"), members, "node"
        ).repartition("node")
        components = cluster_similar_sets(
            members,
            candidates.distinct(),
            minhash.shingle_sets,
            minhash.min_percent,
            minhash.tile_tokens,
            store,
        )

        component = coalesce("component", "node").alias("component")
        by_digest = store(
            nodes.join(components, "node", "left").select("digest", component)
        )
        doc_id = col("doc_id")
        component_id = when(doc_id.isNotNull(), coalesce("component", doc_id))
        result = join_lookup(sketches, by_digest, ["digest"]).select(
            doc_id,
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            doc_id.eqNullSafe(component_id).alias("kept"),
        )
        return materialize(result)


@uses_columns("doc_id", "text")
def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep a single copy of one document per group found by :func:`find_near_duplicates`."""
    representatives = find_near_duplicates(docs, minhash).filter("kept")
    deduped = docs.join(representatives, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduped)


def _cluster_signatures(
    signatures: DataFrame, minhash: MinHashConfig, store: Materializer
) -> DataFrame:
    """Cluster nodes that share an LSH band and have sufficiently similar signatures."""
    band_rows = minhash.band_rows
    band_hashes = [
        xxhash64(
            lit(band),
            *(col("tokens")[band * band_rows + row] for row in range(band_rows)),
        )
        for band in range(minhash.bands)
    ]
    node_keys = signatures.select("node", explode(array(*band_hashes)).alias("key"))
    buckets = _find_shared_buckets(node_keys, store)
    is_oversized = col("holders") * MIN_SET_WEIGHT > minhash.tile_tokens
    if not buckets.filter(is_oversized).isEmpty():
        skewed = signatures.join(buckets.filter(is_oversized), "node", "left_semi")
        rebucketed = _find_shared_buckets(
            store(_build_prefix_filter_keys(skewed, minhash)), store
        )
        buckets = buckets.filter(~is_oversized).unionByName(rebucketed).distinct()
    min_matches = minhash.min_agreements
    min_jaccard = 100 * min_matches // (2 * minhash.hashes - min_matches)
    members = buckets.select("group", "node", lit(minhash.hashes).alias("weight"))
    candidates = apply_bloom_filter(signatures.toDF("node", "content"), members, "node")
    return cluster_similar_sets(
        members,
        candidates,
        RaggedArray.of_lists,
        min_jaccard,
        minhash.tile_tokens,
        store,
    )


def _find_shared_buckets(node_keys: DataFrame, store: Materializer) -> DataFrame:
    """Return buckets with multiple nodes, merging those with the same nodes into one ``group``."""
    group = bit_xor(xxhash64("node")).alias("group")
    node_count = count("*").alias("holders")
    shared_keys = store(
        node_keys.groupBy("key").agg(group, node_count).filter("holders > 1")
    )
    prefiltered = store(apply_bloom_filter(node_keys, shared_keys, "key"))
    return store(
        join_lookup(prefiltered, shared_keys, ["key"], "inner").drop("key").distinct()
    )


def _build_prefix_filter_keys(
    signatures: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Key each node by enough of its rarest hash values that any candidate pair must share one.

    Boilerplate shared by many unrelated documents creates oversized LSH buckets. Its hash values
    are the most frequent, so prefix filtering splits those buckets without losing any matches.
    """
    min_hashes = signatures.select(
        "node", xxhash64("tokens").alias("signature"), explode("tokens").alias("key")
    )
    with_counts = with_group_aggregates(min_hashes, ["key"], "node", holders=count("*"))
    rank = row_number().over(
        Window.partitionBy("node", "signature").orderBy("holders", "key")
    )
    in_prefix = col("rank") <= minhash.hashes - minhash.min_agreements + 1
    return with_counts.withColumn("rank", rank).filter(in_prefix).select("node", "key")
