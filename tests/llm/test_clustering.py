"""Tests for bit-plane k-means against a plain integer-arithmetic reference."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatcast.llm import jobs
from seatcast.llm.clustering import BitPlanes, Centroids, assign_clusters, fit_centroids
from seatcast.llm.integer_vectors import quantize_vectors
from tests.llm.support import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    reference_k_means,
    sha256_of_ints,
    with_conflicting_columns,
)


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 26), st.sampled_from([1, 63, 64, 65, 200]), st.integers(0, 1000))
def test_popcounts_give_exact_distances_and_sums(bits, dimensions, seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-(1 << bits), 1 << bits, (30, dimensions), endpoint=True)
    centroids = rng.integers(-9, 300, (3, dimensions))
    planes = BitPlanes.of(vectors)
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assignments, min_distances = planes.nearest(BitPlanes.of(centroids))
    assert (assignments == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()
    assert (
        planes.total(assignments == 0)[:dimensions]
        == vectors[assignments == 0].sum(axis=0)
    ).all()


def test_job_matches_reference_k_means(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(2500, 64)) / 8 + rng.integers(-1, 2, (2500, 1))).astype(
        "f4"
    )
    valid_rows = [(n, vector, None) for n, vector in enumerate(vectors.tolist())]
    valid_rows += [
        valid_rows[5],
        (-1, [0.0] * 64, 1),
        (-2, [-1e-9] * 64, 1),
        (-3, [900.0] * 64, 1),
    ]
    invalid_vectors = [*INVALID_VECTORS, [1.0] * 63, [1.0] * 65]
    df = spark.createDataFrame(
        [*valid_rows, *((-9, vector, 0) for vector in invalid_vectors)], VECTOR_SCHEMA
    )
    df.repartition(2).write.parquet(f"{tmp_path}/embeddings.parquet")

    valid_rows.sort(key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())
    points = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in valid_rows]
    )
    centroids, assignments, distances = reference_k_means(points, points[:8], rounds=10)
    inertia = [distances[assignments == cluster].sum() for cluster in range(8)]
    expected = [
        (
            row[0],
            cluster,
            distance,
            inertia[cluster],
            sum(inertia),
            sha256_of_ints(centroids[cluster]),
        )
        for row, cluster, distance in zip(valid_rows, assignments, distances)
    ]
    assert Counter(jobs.cluster_embeddings(spark, tmp_path).collect()) == Counter(
        expected
    )


def test_ties_use_lowest_cluster_id_and_empty_clusters_are_retained(spark):
    df = spark.createDataFrame(
        [(n, [0.5, -0.25], 0) for n in (1, 2, None)], VECTOR_SCHEMA
    )
    centroids = fit_centroids(df, dimensions=2)
    assert centroids.vectors.tolist() == [[512, -256]] * 3
    assert {row[-2:] for row in assign_clusters(df, centroids).collect()} == {(0, 0)}
    tied_centroids = Centroids(np.array([[9, 9], [513, -256], [511, -256]]))
    assert {row[-2:] for row in assign_clusters(df, tied_centroids).collect()} == {
        (1, 1)
    }


def test_overwrites_output_columns_and_preserves_other_columns(spark):
    df = spark.createDataFrame([(1, [1.0] * 70, 0), (2, [-1.0] * 70, 0)], VECTOR_SCHEMA)
    df = with_conflicting_columns(df, "id", "vector", "words", "cluster", "distance")
    actual = assign_clusters(df, fit_centroids(df, clusters=1, dimensions=70)).collect()
    assert {(row.vector, row.cluster, row.distance) for row in actual} == {
        ("x", 0, 70 * 1024**2)
    }


def test_assign_clusters_returns_no_rows_without_centroids(spark):
    df = spark.createDataFrame([(1, [1.0] * 64, 0)], VECTOR_SCHEMA)
    assert assign_clusters(df, fit_centroids(df.limit(0))).collect() == []


def test_quantize_vectors_raises_on_overflow():
    with pytest.raises(OverflowError, match="too large"):
        quantize_vectors(pa.array([[1e30] * 64]), 1024)
