"""Jobs that run each operator on the tables in an input directory and return a row-level report.

Reports contain SHA-256 digests instead of long texts, so that two runs are cheap to compare.
The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``conversations`` (conv_id,
turn, role, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    crc32,
    format_string,
    greatest,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from tablecraft.functions.conditions import is_true, lookup
from tablecraft.functions.names import ColumnLike
from tablecraft.llm.bpe import Tokenizer, encode_texts
from tablecraft.llm.byte_network import ByteNetwork
from tablecraft.llm.chat import format_conversations, extract_loss_text, parse_turns
from tablecraft.llm.clustering import (
    KMeans,
    assign_clusters,
    fit_centroids,
    with_inertia,
)
from tablecraft.llm.decontamination import find_contamination
from tablecraft.llm.extraction import extract_text
from tablecraft.llm.language import LanguageModel, fit_languages, identify_languages
from tablecraft.llm.line_rules import apply_line_rules
from tablecraft.llm.manifest import (
    FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from tablecraft.llm.minhash import MinHashConfig, find_near_duplicates
from tablecraft.llm.model_files import Model, load_model, save_model
from tablecraft.llm.quality import DEFAULT_MIN_SCORE, fit_quality_model, score_quality
from tablecraft.llm.repeats import cut_repeats
from tablecraft.llm.sharding import DEFAULT_SHARD_BYTES, assign_shards, write_shards
from tablecraft.llm.url_rules import (
    ALLOW,
    BLOCK,
    MiningConfig,
    judge_urls,
    mine_rules,
    url_parts,
)
from tablecraft.operators.joins import enrich
from tablecraft.reporting import logger
from tablecraft.scratch import resolve_output_folder
from tablecraft.sources.folders import glob_paths

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Static allow/block list of hosts and paths. The URL job applies it before the mined rules.
LISTED_URLS = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

# A page's URL path ends in its document ID, e.g. /en/42, /en/42/ or /en/42.html.
_DOC_ID_PATH_PATTERN = r"/(\d+)(?:/|\.\w+)?$"


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<input_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def load_tokenizer(rank_file: str | None = None) -> Tokenizer:
    """Load a tokenizer from a rank file, by default the multilingual one in ``$TOKENIZER_DIR``."""
    if rank_file is None and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_RANK_FILE}"
        )
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    return Tokenizer.from_rank_file(path)


def learn_quality(spark: SparkSession, input_dir: str) -> ByteNetwork:
    """Train the quality model on the labeled documents in ``input_dir``, holding out a quarter."""
    train_labels = read_corpus_table(spark, input_dir, "labels").filter(
        ~_in_quality_holdout()
    )
    return fit_quality_model(
        read_corpus_table(spark, input_dir, "documents"), train_labels
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs = read_corpus_table(spark, input_dir, "documents")
    report = find_contamination(docs, read_corpus_table(spark, input_dir, "benchmark"))
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    max_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    assigned_df = assign_shards(
        read_corpus_table(spark, input_dir, "documents"), max_bytes
    )
    written_df = write_shards(
        assigned_df, f"{resolve_output_folder(spark, output_dir)}/shards"
    )
    return written_df.select(
        "doc_id", "n_bytes", "shard", "shard_depth", "shard_prefix"
    )


def line_rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute text statistics, remove per-source boilerplate lines and flag documents to keep."""
    return apply_line_rules(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "depleted",
        sha2("clean_text", 256).alias("clean_sha256"),
    )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    parsed_df = format_conversations(turns).withColumns(
        {
            "turns": parse_turns(col("text")),
            "learned": extract_loss_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed_df.select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        _length("learned").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        _length("text").alias("formatted_chars"),
        "valid",
        "complete",
        "first_bad_position",
    )


def conversation_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format all conversations for training, validate their turn order and hash the result."""
    return audit_conversations(read_corpus_table(spark, input_dir, "conversations"))


def near_duplicate_groups(
    spark: SparkSession,
    input_dir: str,
    *,
    shingle_words: int = 2,
    min_percent: int = 80,
) -> DataFrame:
    """Label each document with the lowest ID in its connected component of near-duplicates."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return find_near_duplicates(docs, MinHashConfig(shingle_words, min_percent))


def token_digests(
    spark: SparkSession, input_dir: str, *, rank_file: str | None = None
) -> DataFrame:
    """Round-trip each document through the tokenizer, and hash the token IDs and decoded text."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_texts(docs, load_tokenizer(rank_file), round_trip=True).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main content of each web page, excluding boilerplate."""
    pages = extract_text(read_corpus_table(spark, input_dir, "pages"))
    return pages.select("page_id", "url", "text", _length("text").alias("n_chars"))


def document_languages(
    spark: SparkSession, input_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents.

    If ``model_dir`` is given, load the model from it if it exists, or else save the model there.
    """
    docs = read_corpus_table(spark, input_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    fit_fn = partial(fit_languages, docs.filter(~is_held_out))
    model = _load_or_fit_model(spark, LanguageModel, model_dir, fit_fn)
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def repeated_bytes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove every 100-byte substring that occurs earlier in the corpus, and hash the remainder."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    n_bytes = coalesce(_length(col("text").cast("binary")), lit(0))
    return cut_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - _length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession,
    input_dir: str,
    *,
    min_score: float = DEFAULT_MIN_SCORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels.

    If ``model_dir`` is given, load the model from it if it exists, or else save the model there.
    """
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    fit_fn = partial(learn_quality, spark, input_dir)
    return score_quality(
        docs, _load_or_fit_model(spark, ByteNetwork, model_dir, fit_fn)
    ).select(
        "doc_id",
        _in_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join page URLs to document labels, marking low-quality or toxic ones as ``blocked``."""
    doc_id = regexp_extract(url_parts()["path"], _DOC_ID_PATH_PATTERN, 1).try_cast(
        "long"
    )
    should_block = greatest(col("quality") == 0, col("toxic") == 1)
    doc_labels = labels.groupBy("doc_id").agg(bool_or(should_block).alias("blocked"))
    return enrich(
        pages.select("url", doc_id.alias("doc_id")), doc_labels, ["doc_id"], "inner"
    )


def url_verdicts(
    spark: SparkSession,
    input_dir: str,
    *,
    min_support: float = MiningConfig.min_support,
    min_confidence: float = MiningConfig.min_confidence,
) -> DataFrame:
    """Allow or block each page URL by the static list, falling back to rules mined from labels."""
    pages = read_corpus_table(spark, input_dir, "pages").select("page_id", "url")
    labeled_df = label_urls(pages, read_corpus_table(spark, input_dir, "labels"))
    rules = mine_rules(
        labeled_df, MiningConfig(min_support, min_confidence=min_confidence)
    )
    n_block = sum(rule.verdict == BLOCK for rule in rules)
    logger.info(
        "URL rules mined: %d that block, %d that allow", n_block, len(rules) - n_block
    )
    return judge_urls(pages, LISTED_URLS, rules).drop("url")


def embedding_clusters(
    spark: SparkSession,
    input_dir: str,
    *,
    clusters: int = KMeans.clusters,
    rounds: int = KMeans.rounds,
    dimensions: int = KMeans.dimensions,
) -> DataFrame:
    """Cluster the embeddings, and report each one's centroid distance and centroid digest."""
    kmeans = KMeans(clusters, rounds, dimensions)
    vectors = read_corpus_table(spark, input_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    centroids = fit_centroids(vectors, kmeans)
    serialized = {
        index: ",".join(map(str, centroid)) for index, centroid in enumerate(centroids)
    }
    digests = {index: sha2(lit(text), 256) for index, text in serialized.items()}
    assigned_df = with_inertia(
        assign_clusters(vectors, centroids, kmeans).drop("embedding")
    )
    return assigned_df.withColumn(
        "centroid_sha256", lookup("cluster", digests).cast("string")
    )


def audit_copied_texts(docs: DataFrame) -> DataFrame:
    """Build the manifest and verify each document's ``copied_text`` against its Merkle proof."""
    copied_leaf = leaf_digest(
        ["copied_text" if field == "text" else field for field in FIELDS]
    )
    entries = build_manifest(docs, note=copied_leaf).entries()
    return entries.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("proof").alias("proof_sha256"),
        compute_root_from_proof("note", "proof").alias("folded_root"),
    ).withColumn("verified", col("folded_root") == col("root"))


def document_manifest(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save the documents' Merkle manifest, and return each source's subroot and the root."""
    manifest = build_manifest(read_corpus_table(spark, input_dir, "documents"))
    manifest.save(f"{resolve_output_folder(spark, output_dir)}/manifest")
    root = lit(manifest.root).cast("string").alias("root")
    return manifest.sources.select("source", "n_documents", "subroot", root)


def manifest_differences(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List the documents that were modified, deleted or added since the manifest was saved."""
    manifest = Manifest.load(
        spark, f"{resolve_output_folder(spark, output_dir)}/manifest"
    )
    return manifest.differences(read_corpus_table(spark, input_dir, "documents"))


JOBS = (
    benchmark_overlap,
    conversation_digests,
    document_languages,
    document_manifest,
    document_shards,
    embedding_clusters,
    line_rule_verdicts,
    manifest_differences,
    near_duplicate_groups,
    page_texts,
    quality_scores,
    repeated_bytes,
    token_digests,
    url_verdicts,
)


def _load_or_fit_model(
    spark: SparkSession,
    model_cls: type[Model],
    model_dir: str | None,
    fit_fn: Callable[[], Model],
) -> Model:
    if model_dir is None:
        return fit_fn()
    if not glob_paths(spark, model_dir):
        save_model(spark, fit_fn(), model_dir)
    return load_model(spark, model_cls, model_dir)


def _in_fold(fold: int, of: int) -> Column:
    return is_true(crc32(col("doc_id").cast("string").cast("binary")) % of == fold)


def _in_quality_holdout() -> Column:
    return _in_fold(2, of=4)


def _array_size(array: ColumnLike) -> Column:
    return size(array).cast("long")


def _length(text: ColumnLike) -> Column:
    return length(text).cast("long")
