"""Score document quality with a convolutional network trained on labelled examples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tablecraft.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    iter_chunk_batches,
    train,
)
from tablecraft.llm.frames import append_columns, map_texts, uses_columns
from tablecraft.llm.ragged import RaggedArray, lengths_to_offsets
from tablecraft.llm.sampling import label_counts, sample_per_label

DEFAULT_MIN_SCORE = 0.7

# Large enough to amortize the cost of preparing the convolution filters for each block.
_BLOCK_BYTES = 2**22


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4_000,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier from ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    The network is fitted on a sample of at most ``rows_per_class`` documents per class. Training
    uses every chunk of these texts, so the entire sample must fit in driver memory.

    Null ids, null labels and labels with no matching document are ignored, and duplicate labels
    count once. If only one class is present, the model always predicts that class. With no
    examples, it always predicts class 1.
    """

    def chunk_texts(texts: pa.Array, *other_columns: pa.Array) -> tuple:
        batches = iter_chunk_batches(RaggedArray.of_bytes(texts))
        rows, chunks = map(np.concatenate, zip(*batches))
        offsets = lengths_to_offsets(np.bincount(rows)) * CHUNK_BYTES
        return RaggedArray(chunks.ravel(), offsets).to_binary(), *other_columns

    valid_labels = labels.select("doc_id", col("quality").cast("int")).dropna()
    valid_labels = valid_labels.filter(col("quality").isin(0, 1))
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    counts = label_counts(valid_labels, "quality")
    if len(counts) < 2:
        logit = -np.inf if 0 in counts else np.inf
        return ByteNetwork.untrained(logit, np.random.default_rng(seed))
    sampled_labels = broadcast(
        sample_per_label(valid_labels, "quality", counts, rows_per_class)
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    schema = "chunks binary, quality int, place int"
    sample = (
        map_texts(examples.select("text", "quality", "place"), chunk_texts, schema)
        .groupBy("quality", "place")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by([("quality", "ascending"), ("place", "ascending")])
    )
    flat = RaggedArray.of_bytes(sample["chunks"].combine_chunks())
    chunks = RaggedArray(
        flat.values.reshape(-1, CHUNK_BYTES), flat.offsets // CHUNK_BYTES
    )
    prior = counts[1] / (counts[0] + counts[1])
    return train(chunks, sample["quality"].to_numpy(), prior, steps, seed)


@uses_columns("text")
def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the text has quality 1.

    The score depends only on the full text, so ids and duplicate rows have no effect and no
    shuffle is needed. A null text is scored as an empty string.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [network.probabilities(RaggedArray.of_bytes(texts))]

    return append_columns(docs, ["text"], score_batch, "score double", _BLOCK_BYTES)


@uses_columns("text")
def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``min_score``."""
    return score_quality(docs, network).filter(col("score") >= min_score).drop("score")
