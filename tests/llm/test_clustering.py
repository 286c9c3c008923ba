import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablecraft.llm.clustering import (
    MAX_LONG,
    KMeans,
    assign_clusters,
    fit_centroids,
    nearest_centroids,
    with_inertia,
)
from tablecraft.llm.jobs import embedding_clusters
from tests.llm.corpus import read_sample_rows, sha256
from tests.support import INF, NAN, assert_matches_sql, assert_rows, session_settings

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_nearest_centroid(point, centroids):
    distances = [
        min(sum((a - b) ** 2 for a, b in zip(point, c)), MAX_LONG) for c in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(rows, kmeans):
    """Return the centroids and each valid row's ID, cluster, distance, and cluster and total inertia."""
    valid_points = [
        (vec_id, [math.floor(kmeans.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == kmeans.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    candidates = [
        ("z" if vec_id is None else sha256(f"{kmeans.seed}:{vec_id}"), point)
        for vec_id, point in valid_points
    ]
    centroids = [point for _, point in sorted(candidates)[: kmeans.clusters]]
    for _ in range(kmeans.rounds):
        clusters = [[] for _ in centroids]
        for _, point in valid_points:
            clusters[reference_nearest_centroid(point, centroids)[0]].append(point)
        means = [
            [sum(axis) // len(cluster) for axis in zip(*cluster)]
            for cluster in clusters
        ]
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    assignments = [
        (vec_id, *reference_nearest_centroid(point, centroids))
        for vec_id, point in valid_points
    ]
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster_id)
        for cluster_id in range(len(centroids))
    ]
    return centroids, [(*row, inertias[row[1]], sum(inertias)) for row in assignments]


def assert_matches_reference(vectors_df, rows, kmeans):
    expected_centroids, expected_rows = reference_kmeans(rows, kmeans)
    centroids = fit_centroids(vectors_df, kmeans)
    assert centroids.tolist() == expected_centroids
    assert_rows(
        with_inertia(assign_clusters(vectors_df, centroids, kmeans)).drop("embedding"),
        expected_rows,
    )


_COMPONENT_STRATEGY = (
    st.integers(-3, 3) | st.integers(-(2**32), 2**32) | st.integers(-(2**63), MAX_LONG)
)
_POINTS_STRATEGY = st.lists(
    st.lists(_COMPONENT_STRATEGY, min_size=3, max_size=3), min_size=1, max_size=6
)


@settings(deadline=None, database=None, derandomize=True)
@given(_POINTS_STRATEGY, _POINTS_STRATEGY)
def test_nearest_centroids_matches_arbitrary_precision_reference(points, centroids):
    cluster_ids, distances = nearest_centroids(np.array(points), np.array(centroids))
    actual = list(zip(cluster_ids.tolist(), distances.tolist()))
    assert actual == [reference_nearest_centroid(point, centroids) for point in points]


def test_invalid_tied_and_duplicate_vectors_match_reference(spark, table, many_slices):
    rng = random.Random(22)
    rows = [
        (vec_id, [rng.randrange(-4, 5) / 3 for _ in range(3)])
        for vec_id in range(-100, 200)
    ]
    rows += [(vec_id, [0.5, 0.5, -0.0]) for vec_id in range(200, 400)] + [rows[7]] * 3
    rows += [(None, [1.0, 1.0, 1.0]), (7, [-1e-9, 2.0, 0.0]), (500, [1e8, -1e8, 0.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 4,
        *([0.0, 0.0, x] for x in (None, NAN, INF, -INF)),
    ]
    rows += enumerate(invalid_vectors, start=600)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        assert_matches_reference(
            table(rows, VECTORS_SCHEMA),
            rows,
            KMeans(clusters=9, rounds=4, dimensions=3, scale=2),
        )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(None, [2.0]), (1, [1.0]), (1, [0.0]), (1, [0.0])],
        [(1, [1e17])] * 40,
    ],
    ids=["empty", "none usable", "fewer than clusters", "sums beyond a long"],
)
def test_small_inputs_match_reference(table, rows):
    assert_matches_reference(table(rows, VECTORS_SCHEMA), rows, KMeans(dimensions=1))


def test_overflow_saturates_at_max_long(table):
    vectors_df = table([(1, [3e38]), (2, [-3e38])], VECTORS_SCHEMA)
    kmeans = KMeans(1, dimensions=1)
    assigned_df = with_inertia(
        assign_clusters(vectors_df, fit_centroids(vectors_df, kmeans), kmeans)
    )
    assert_rows(assigned_df.drop("vec_id", "embedding"), [(0, *[MAX_LONG] * 3)] * 2)


def test_preserves_extra_columns_and_overwrites_conflicting_ones(table):
    extra_cols = [
        lit("own").alias(name) for name in ("point", "a.b", "Cluster", "inertia")
    ]
    vectors_df = table([(1, [1.0])], VECTORS_SCHEMA).select("*", *extra_cols)
    kmeans = KMeans(dimensions=1)
    assigned_df = with_inertia(
        assign_clusters(vectors_df, fit_centroids(vectors_df, kmeans), kmeans)
    )
    assert_rows(assigned_df, [(1, [1.0], "own", "own", 0, 0, 0, 0)])


def test_job_handles_empty_table(spark, table, tmp_path):
    table([], VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_sql(
        embedding_clusters(spark, str(tmp_path)), "embedding_clusters", tmp_path
    )


def test_job_matches_reference_and_sql_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    centroids, expected = reference_kmeans(rows, KMeans())
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    result_df = embedding_clusters(spark, sample_dir)
    assert_rows(result_df, [(*row, digests[row[1]]) for row in expected])
    assert_matches_sql(result_df, "embedding_clusters", sample_dir)
