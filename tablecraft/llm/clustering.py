"""Cluster embeddings by k-means on integers, with distances read from scalar lookup tables.

Rounded components take few distinct values. So in each round a task tabulates, per dimension, the
squared difference between every value that occurs in its block of vectors and every centroid. A
vector's distances are then the sum of one table row per dimension. A task hands on just one sum
per centroid, so no vector is ever shuffled, and integers make the result the same on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    expr,
    floor,
    forall,
    lit,
    sha2,
    transform,
)

from tablecraft.functions.conditions import is_true, lookup
from tablecraft.llm.frames import uses_columns
from tablecraft.scratch import materialize, workspace

# Components, distances and inertias stop here instead of overflowing.
MAX_LONG = 2**63 - 1

_MAX_LONG_SQRT = math.isqrt(MAX_LONG)
_HALF_BITS = 32


@dataclass(frozen=True)
class KMeans:
    """A component ``x`` counts as ``floor(scale * x)``. The ``seed`` picks the first centroids."""

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(f"Impossible settings: {self}")


def fit_centroids(embeddings: DataFrame, kmeans: KMeans = KMeans()) -> np.ndarray:
    """Learn one integer centroid per row of the result from a ``vec_id`` and an ``embedding``.

    They start as the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, in that order. Rows
    without an id come last, and rows with one id are ordered by their vectors. Each round moves
    every centroid to the mean, rounded down, of the vectors nearest to it; one without any stays.

    Null vectors, and those with another number of dimensions or a null or non-finite component,
    are ignored. Repeated rows count each time. Fewer vectors than clusters give fewer centroids.
    """
    draw = sha2(concat(lit(f"{kmeans.seed}:"), col("vec_id").cast("string")), 256)
    with workspace(embeddings.sparkSession) as store:
        # Rounded vectors take a fraction of the room, so the rounds read them and not the input.
        points = store(
            _with_quantized_points(embeddings, kmeans).select("vec_id", "point")
        )
        seeds = (
            points.orderBy(draw.asc_nulls_last(), "point")
            .limit(kmeans.clusters)
            .collect()
        )
        centroids = np.array([row.point for row in seeds], np.int64).reshape(
            -1, kmeans.dimensions
        )
        for _ in range(kmeans.rounds if seeds else 0):
            before, centroids = centroids, _update_centroids(
                points.select("point"), centroids
            )
            if np.array_equal(before, centroids):
                break
    return centroids


@uses_columns("embedding")
def assign_clusters(
    embeddings: DataFrame, centroids: np.ndarray, kmeans: KMeans = KMeans()
) -> DataFrame:
    """Add the number of the nearest centroid as ``cluster``, and the squared ``distance`` to it.

    A tie goes to the lower number. The vectors that :func:`fit_centroids` ignores are left out,
    and so are all if there is no centroid. Repeated rows get the same result.
    """

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distances = nearest_centroids(
                _batch_to_matrix(batch, centroids), centroids
            )
            kept = batch.drop_columns("point")
            clustered = kept.append_column("cluster", pa.array(nearest, pa.int32()))
            yield clustered.append_column("distance", pa.array(distances, pa.int64()))

    points = _with_quantized_points(embeddings, kmeans).filter(lit(len(centroids) > 0))
    returns = embeddings.selectExpr("*", "0 AS cluster", "0L AS distance").schema
    return points.mapInArrow(assign, returns)


@uses_columns("cluster", "distance")
def with_inertia(assigned: DataFrame) -> DataFrame:
    """Add the sum of the distances in the row's cluster, ``cluster_inertia``, and in all."""
    stored = materialize(assigned)
    total = F.sum(col("distance").cast("decimal(38,0)"))
    sums = {
        cluster: int(own)
        for cluster, own in stored.groupBy("cluster").agg(total).collect()
    }
    per_cluster = lookup(
        "cluster", {cluster: min(own, MAX_LONG) for cluster, own in sums.items()}
    )
    overall = lit(min(sum(sums.values()), MAX_LONG))
    return stored.withColumns(
        {"cluster_inertia": per_cluster.cast("long"), "inertia": overall.cast("long")}
    )


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and its squared distance, by table gathers and sums."""
    distances = np.zeros((len(points), len(centroids)), np.uint64)
    for components, centres in zip(points.T, centroids.T):
        values, codes = np.unique(components, return_inverse=True)
        distances += _squared_differences(values, centres).take(codes, axis=0)
        np.minimum(distances, MAX_LONG, out=distances)
    return distances.argmin(axis=1), distances.min(axis=1)


def _squared_differences(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Tabulate one dimension, with a row per value and a column per centroid."""
    gaps = (np.maximum.outer(values, centres) - np.minimum.outer(values, centres)).view(
        np.uint64
    )
    return np.where(gaps > _MAX_LONG_SQRT, MAX_LONG, gaps * gaps)


def _with_quantized_points(embeddings: DataFrame, kmeans: KMeans) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: is_true(F.abs(x) < math.inf))
    usable = embeddings.filter((array_size(vector) == kmeans.dimensions) & is_finite)
    return usable.withColumn(
        "point", transform(vector, lambda x: floor(x * kmeans.scale))
    )


def _batch_to_matrix(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(-1, centroids.shape[1])


def _exact_sum(points: np.ndarray) -> np.ndarray:
    """Sum vectors to unbounded integers, by way of their upper and lower halves."""
    upper = (points >> _HALF_BITS).sum(axis=0)
    lower = (points & 2**_HALF_BITS - 1).sum(axis=0)
    return (upper.astype(object) << _HALF_BITS) + lower.astype(object)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one round: assign every point, and average those of each centroid."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, object)
        for batch in batches:
            block = _batch_to_matrix(batch, centroids)
            nearest, _ = nearest_centroids(block, centroids)
            members += np.bincount(nearest, minlength=len(centroids))
            for cluster in np.unique(nearest):
                sums[cluster] += _exact_sum(block[nearest == cluster])
        filled = np.flatnonzero(members)
        totals = pa.array(sums[filled].tolist(), pa.list_(pa.decimal128(38, 0)))
        yield pa.record_batch(
            {"cluster": filled, "members": members[filled], "sums": totals}
        )

    tallies = points.mapInArrow(
        tally, "cluster long, members long, sums array<decimal(38,0)>"
    )
    sums = expr(
        f"array({', '.join(f'sum(sums[{at}])' for at in range(centroids.shape[1]))})"
    )
    moved = centroids.copy()
    merged = tallies.groupBy("cluster").agg(F.sum("members"), sums)
    for cluster, members, totals in merged.collect():
        moved[cluster] = [int(total) // members for total in totals]
    return moved
