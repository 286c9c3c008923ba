"""Filter, deduplicate and tokenize a raw corpus for training.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py INPUT_DIR OUTPUT

The input directory contains ``documents``, ``labels`` and ``benchmark``; ``$TOKENIZER_DIR``
contains the BPE rank file. Each stage processes the full output of the previous one and never
truncates text. Extra columns pass through unless they collide with the three tokenizer output
columns, and empty input produces empty output. With ``--stage-dir``, an interrupted run resumes
after its last completed stage. ``--skip`` omits a stage, such as the tokenizer.
"""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tablecraft.llm.bpe import encode_texts
from tablecraft.llm.decontamination import drop_contaminated
from tablecraft.llm.frames import uses_columns
from tablecraft.llm.jobs import learn_quality, load_tokenizer, read_corpus_table
from tablecraft.llm.minhash import drop_near_duplicates
from tablecraft.llm.quality import drop_low_quality
from tablecraft.llm.repeats import drop_repeats
from tablecraft.reporting import logger
from tablecraft.scratch import materialize, workspace
from tablecraft.session import build_session
from tablecraft.sources.folders import glob_paths


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows receive the same score.
    """
    return drop_low_quality(docs, learn_quality(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id.

    Duplicate rows collapse to one. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings, and drop documents that become blank.

    ``n_chars`` is recomputed. Rows with null or empty text, or a null id, are unchanged.
    """
    deduplicated = drop_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Each row is checked independently, and rows with null text are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and the round-trip check ``lossless``.

    Existing columns with these names are overwritten. Null or empty text produces no tokens.
    """
    return _with_token_checks(docs)


@uses_columns("text")
def _with_token_checks(docs: DataFrame) -> DataFrame:
    encoded = encode_texts(docs, load_tokenizer(), round_trip=True)
    lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    metrics = {"n_tokens": size("token_ids").cast("long"), "lossless": lossless}
    return encoded.withColumns(metrics).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, skip: Collection[str] = ()) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    stages = _stages_without(skip)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with workspace(spark) as materialize_temp:
        for name, stage in stages:
            persist = materialize if stage is stages[-1][1] else materialize_temp
            docs = persist(stage(spark, docs, sf_dir))
            logger.info("Documents after %s: %d", name, docs.count())
    return docs


def resume(
    spark: SparkSession, sf_dir: str, stage_dir: str, *, skip: Collection[str] = ()
) -> DataFrame:
    """Like :func:`run`, but save stage outputs under ``stage_dir`` and reuse completed ones.

    Each attempt writes to its own directory and is complete once Spark has committed it. Nothing
    is overwritten or deleted, so a changed corpus needs a new ``stage_dir``. Each stage directory
    is nested in the previous one, so an output is reused only if its upstream stages match.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in _stages_without(skip):
        stage_dir = f"{stage_dir}/{name}"
        if success_markers := glob_paths(spark, f"{stage_dir}/attempt-*/_SUCCESS"):
            attempt_dir = success_markers[0].removesuffix("/_SUCCESS")
        else:
            attempt_dir = f"{stage_dir}/attempt-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(attempt_dir)
        docs = spark.read.parquet(attempt_dir)
        logger.info("Documents after %s: %d, in %s", name, docs.count(), attempt_dir)
    return docs


def _stages_without(skip: Collection[str]) -> list[tuple[str, Callable]]:
    if unknown := set(skip) - dict(STAGES).keys():
        raise ValueError(f"There are no stages named {sorted(unknown)}")
    return [(name, stage) for name, stage in STAGES if name not in skip]


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Take a raw corpus through to training tokens."
    )
    parser.add_argument("input_dir", help="folder that holds the Parquet tables")
    parser.add_argument("output", help="new folder for the tokenized documents")
    parser.add_argument(
        "--stage-dir", help="folder that keeps each stage's result for a restart"
    )
    parser.add_argument(
        "--skip",
        action="append",
        default=[],
        choices=dict(STAGES),
        help="a stage to leave out",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    if args.stage_dir:
        tokenized = resume(
            build_session(), args.input_dir, args.stage_dir, skip=args.skip
        )
    else:
        tokenized = run(build_session(), args.input_dir, skip=args.skip)
    tokenized.write.parquet(args.output)


if __name__ == "__main__":
    main()
