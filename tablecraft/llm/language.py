"""Language identification with a nearest-centroid classifier and several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Each
language's examples are clustered with spherical k-means, so that different scripts, registers and
text lengths get their own centroids. A prediction is rejected if the text's similarity to its
nearest centroid is below a threshold derived from that centroid's cluster members.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tablecraft.functions.conditions import is_true
from tablecraft.llm.frames import append_columns, map_groups, map_texts, uses_columns
from tablecraft.llm.ragged import RaggedArray, changes
from tablecraft.llm.sampling import label_counts, sample_per_label

UNDETERMINED = "und"

DIMENSIONS = 2**16
MAX_NGRAM_LENGTH = 4

_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_KMEANS_STEPS = 12
_COUNTING_BLOCK_BYTES = 2**25


class SparseVector(NamedTuple):
    """The indices and weights of a text's non-zero features."""

    grams: np.ndarray
    weights: np.ndarray


class LanguageModel(NamedTuple):
    """A fitted model. ``centroids`` has a column per entry of ``languages`` and ``min_cosines``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    min_cosines: np.ndarray


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    rows_per_language: int = 2_000,
    rejection_margin: float = 0.5,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Centroids are fitted on a sample of at
    most ``rows_per_language`` rows, with one task per language. A centroid's rejection threshold
    is ``rejection_margin`` times the 5th percentile of its members' cosine similarities.
    """
    labeled_df = docs.select("text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    lang_counts = label_counts(labeled_df, "lang")
    schema = "gram int, documents long"
    partial_counts = map_texts(
        labeled_df.select("text"),
        _count_document_frequencies,
        schema,
        _COUNTING_BLOCK_BYTES,
    )
    totals = (
        partial_counts.groupBy("gram")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freq = np.zeros(DIMENSIONS)
    doc_freq[totals["gram"].to_numpy()] = totals["documents"].to_numpy()
    idf = (1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_freq))).astype(
        np.float32
    )

    def vectorize(texts: pa.Array, languages: pa.Array, positions: pa.Array) -> tuple:
        vectors = [
            _tfidf_vector(text, idf) for text in RaggedArray.of_bytes(texts).strings()
        ]
        return languages, languages, positions, *zip(*vectors)

    def fit_clusters(
        languages: pa.Array, positions: pa.Array, *vector_cols: pa.Array
    ) -> tuple:
        order = positions.to_numpy().argsort()
        examples = [
            *map(
                SparseVector,
                *(RaggedArray.of_lists(col.take(order)) for col in vector_cols),
            )
        ]
        centroids, p5_cosines = zip(
            *_spherical_kmeans(examples, centroids_per_language)
        )
        return languages[: len(centroids)], range(len(centroids)), centroids, p5_cosines

    sample_df = sample_per_label(labeled_df, "lang", lang_counts, rows_per_language)
    schema = (
        "task string, lang string, place int, grams array<int>, weights array<float>"
    )
    centroid_table = map_groups(
        map_texts(sample_df, vectorize, schema),
        ["task"],
        fit_clusters,
        "lang string, number int, centroid array<float>, fringe double",
    ).toArrow()
    centroid_table = centroid_table.sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    weights = centroid_table["centroid"].combine_chunks().flatten().to_numpy()
    min_cosines = rejection_margin * centroid_table["fringe"].to_numpy()
    centroids = weights.reshape(-1, DIMENSIONS).T.copy()
    return LanguageModel(
        idf, centroids, np.array(centroid_table["lang"].to_pylist(), str), min_cosines
    )


@uses_columns("text")
def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_lang``, its cosine similarity as ``score``, and a ``rejected`` flag.

    ``detected_lang`` is the nearest language, or ``und`` if the prediction is rejected. Null texts
    and texts without letters get ``und`` in both columns and a score of 0, as do all texts if the
    model had no training data. Ties go to the first language in sort order. Predictions use the
    full text and nothing else, so IDs and duplicate rows have no effect.
    """

    def predict(text: str, has_letter: bool) -> tuple[str, float, bool]:
        if not (has_letter and len(model.languages)):
            return UNDETERMINED, 0.0, True
        cosines = _cosine_similarities(_tfidf_vector(text, model.idf), model.centroids)
        nearest = cosines.argmax()
        score = min(float(cosines[nearest]), 1.0)
        return str(model.languages[nearest]), score, score < model.min_cosines[nearest]

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> Iterator[tuple]:
        return zip(
            *map(predict, RaggedArray.of_bytes(texts).strings(), has_letter.to_pylist())
        )

    predictions_df = append_columns(
        docs.withColumn("has_letter", _has_letter()),
        ["text", "has_letter"],
        predict_batch,
        "nearest_lang string, score double, rejected boolean",
    )
    detected_lang = when(F.col("rejected"), UNDETERMINED).otherwise(
        F.col("nearest_lang")
    )
    return predictions_df.withColumn("detected_lang", detected_lang).drop("has_letter")


def _has_letter() -> Column:
    return is_true(F.col("text").rlike(r"\p{L}"))


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the hashed n-grams of the lowercased text, treating ASCII non-letters as spaces."""
    normalized = f" {text.lower()} ".encode().translate(_TO_SPACES).decode()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    code_points = code_points[(code_points != ord(" ")) | changes(code_points)]
    hashes = [code_points * _MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ prefix_hashes >> 15) + code_points[length:]) * _MULTIPLIER
        )
    grams = np.concatenate(
        [(ngram_hashes >> 16).astype(np.uint16) for ngram_hashes in hashes]
    )
    grams.sort(kind="stable")
    run_starts = np.flatnonzero(changes(grams))
    return grams[run_starts].astype(np.int32), np.diff(run_starts, append=len(grams))


def _count_document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    doc_freq = np.zeros(DIMENSIONS, np.int64)
    for text in RaggedArray.of_bytes(texts).strings():
        doc_freq[_count_ngrams(text)[0]] += 1
    grams = np.flatnonzero(doc_freq)
    return grams, doc_freq[grams]


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    grams, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[grams]
    return SparseVector(grams, weights / np.linalg.norm(weights))


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    return vector.weights @ centroids.take(vector.grams, axis=0)


def _normalized_centroid(members: Sequence[SparseVector]) -> np.ndarray:
    total = np.zeros(DIMENSIONS, np.float32)
    for member in members:
        total[member.grams] += member.weights
    return total / np.linalg.norm(total)


def _spherical_kmeans(
    examples: Sequence[SparseVector], k: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield up to ``k`` centroids, each with the 5th percentile of its members' similarities."""
    clusters = [[example] for example in examples[:k]]
    for _ in range(_KMEANS_STEPS):
        centroids = np.column_stack(
            [_normalized_centroid(members) for members in clusters if members]
        )
        clusters = [[] for _ in centroids.T]
        for example in examples:
            clusters[_cosine_similarities(example, centroids).argmax()].append(example)
    for centroid, members in zip(centroids.T, clusters):
        if members:
            cosines = [_cosine_similarities(member, centroid) for member in members]
            yield centroid.copy(), float(np.percentile(cosines, 5))
