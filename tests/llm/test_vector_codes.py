"""Tests for equal-average nearest-neighbor search and product quantization against brute force."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatcast.llm import jobs
from seatcast.llm.vector_codes import (
    compress,
    decode_vector,
    fit_codebooks,
    find_nearest_entries,
)
from tests.llm.support import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    reference_k_means,
    sha256_of_ints,
    with_conflicting_columns,
)


@settings(deadline=None, max_examples=80)
@given(
    st.sampled_from([1, 3, 500, 1 << 24, 1 << 28]),
    st.sampled_from([1, 2, 16]),
    st.integers(1, 256),
    st.integers(0, 1000),
)
def test_search_matches_brute_force_including_ties(
    max_abs, dimension, num_entries, seed
):
    rng = np.random.default_rng(seed)
    subvectors, entries = (
        rng.integers(-max_abs, max_abs + 1, (n, dimension)) for n in (40, num_entries)
    )
    distances = ((subvectors[:, None] - entries) ** 2).sum(axis=2)
    nearest = find_nearest_entries(subvectors, entries)
    assert (nearest.index == distances.argmin(axis=1)).all()
    assert (nearest.distance == distances.min(axis=1)).all()


def test_entry_exactly_at_pruning_bound_wins_tie_break():
    entries = np.array([[3, 3], *([-3 - n, -3 - n] for n in range(16))])
    nearest = find_nearest_entries(np.array([[0, 0]]), entries)
    assert (nearest.index[0], nearest.distance[0]) == (0, 18)


def test_search_prunes_entries_with_distant_sums():
    rng = np.random.default_rng(0)
    points = rng.integers(-9, 9, (3000, 16)) + rng.integers(-999, 999, (3000, 1))
    assert find_nearest_entries(points, points[:256]).measured < 0.1 * 3000 * 256


def test_job_matches_reference_product_quantization(spark, tmp_path):
    vectors = (
        (np.random.default_rng(2).normal(size=(900, 64)) / 8).astype("f4").tolist()
    )
    valid_rows = [
        (n, vectors[n % 850 if n != 7 else 3], n % 3 or None) for n in range(900)
    ]
    valid_rows += [valid_rows[-1], (None, [0.0] * 64, 1)]
    invalid_rows = [
        (-9, vector, 0) for vector in (*INVALID_VECTORS, [1.0] * 60, [1.0] * 3)
    ]
    df = spark.createDataFrame([*invalid_rows, *valid_rows], VECTOR_SCHEMA)
    df.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")

    points = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in valid_rows]
    )
    fits = [
        reference_k_means(subvectors, subvectors[:256], rounds=4)
        for subvectors in np.split(points, 4, axis=1)
    ]
    codebooks, assignments, distances = map(np.array, zip(*fits))
    errors = distances.sum(axis=0)
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    expected = [
        (vec_id, bytes(code).hex(), error, error_by_label[label])
        for (vec_id, _, label), code, error in zip(
            valid_rows, assignments.T.tolist(), errors
        )
    ]
    result = jobs.compress_embeddings(spark, tmp_path).collect()
    assert Counter(row[:4] for row in result) == Counter(expected)
    assert {row.codebooks_sha256 for row in result} == {sha256_of_ints(codebooks)}


def test_small_input_round_trips_within_quantization_step_despite_column_conflicts(
    spark,
):
    df = spark.createDataFrame([(2, [0.3, -0.7], 0), (1, [1.5, 0.0], 0)], VECTOR_SCHEMA)
    df = with_conflicting_columns(
        df, "id", "vector", "length", "count", "code", "error"
    )
    codebooks = fit_codebooks(df, parts=2)
    decoded = decode_vector(F.when(F.col("vec_id") == 2, F.col("code")), codebooks)
    first, second = sorted(
        compress(df, codebooks).withColumn("back", decoded).collect()
    )
    assert (first.code, second.code, second.error, second.length) == (
        b"\0\0",
        b"\1\1",
        0,
        "x",
    )
    assert first.back is None and second.back == pytest.approx(
        [0.3, -0.7], abs=1 / 2048
    )


def test_drops_invalid_vectors_and_rejects_oversized_codebook(spark):
    df = spark.createDataFrame(
        [(1, vector, 0) for vector in INVALID_VECTORS], VECTOR_SCHEMA
    )
    assert compress(df, fit_codebooks(df)).collect() == []
    with pytest.raises(ValueError, match="1 to 256"):
        fit_codebooks(df, entries=257)
