"""Tests for column expressions and NumPy routines, using known values and brute-force checks."""

from math import inf, nan

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatcast.functions import numeric
from seatcast.functions.arrays import select_elements
from seatcast.functions.keys import lead_bin_index, lead_bin_name
from seatcast.operators.diversity import solve_ensemble_weights
from tests.support import approx_equal

VALUES = st.one_of(
    st.sampled_from([None, nan, inf, -inf, 0.1]), st.integers(-9, 9).map(float)
)


def apply_column_function(spark, function, values, schema="x double"):
    df = spark.createDataFrame(
        [v if isinstance(v, tuple) else (v,) for v in values], schema
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def test_whole_seats_clips_and_rounds_half_to_even(spark):
    predictions = [2.5, 3.5, -3.2, 2.5 + 1e-12, 2.5001, None]
    assert apply_column_function(spark, numeric.whole_seats, predictions) == [
        2,
        4,
        0,
        2,
        3,
        None,
    ]


def test_made_finite_preserves_large_finite_values(spark):
    cleaned = apply_column_function(
        spark, numeric.made_finite, [None, nan, inf, -inf, 2e6]
    )
    assert cleaned == [0, 0, 1e6, -1e6, 2e6]


def test_relative_change_from_zero_is_infinite_or_nan(spark):
    pairs = [(0.0, 0.0), (2.0, 0.0), (-2.0, 0.0), (5.0, 2.0), (None, 0.0), (1.0, None)]
    changes = apply_column_function(
        spark, numeric.relative_change, pairs, "x double, base double"
    )
    assert changes == approx_equal([nan, inf, -inf, 1.5, None, None])


def test_correlation_with_a_constant_is_null(spark):
    pairs = [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (9.0, None)]
    assert apply_column_function(
        spark, numeric.correlation, pairs, "a double, b double"
    ) == [None]


def test_lead_bins_exclude_upper_bound(spark):
    names = apply_column_function(
        spark,
        lambda dbd: lead_bin_name(lead_bin_index(dbd)),
        [17, 18, 44, 45],
        "dbd int",
    )
    assert names == ["dbd_15_18", "dbd_18_21", "dbd_31_45", "dbd_45_plus"]


def test_select_elements_handles_contiguous_reordered_and_empty_indices(spark):
    selections = [
        select_elements(F.lit([10, None, 30]), indices)
        for indices in ([1, 2], [2, 0, 2], [])
    ]
    assert list(spark.range(1).select(*selections).first()) == [
        [None, 30],
        [30, 10, 30],
        [],
    ]


@settings(deadline=None, database=None, max_examples=30)
@given(st.integers(0, 10**6), st.integers(1, 8))
def test_ensemble_weights_minimise_error(seed, num_models):
    rng = np.random.default_rng(seed)
    errors = rng.normal(size=(30, 1)) * 5 + rng.normal(size=(30, num_models))
    errors = np.hstack([errors, errors[:, :1]])
    weights = solve_ensemble_weights(errors.T @ errors)
    candidate_weights = np.vstack(
        [rng.dirichlet([0.3] * len(weights), 2000), np.eye(len(weights))]
    )
    assert weights.min() >= 0 and weights.sum() == approx_equal(1)
    min_candidate_error = np.linalg.norm(errors @ candidate_weights.T, axis=0).min()
    assert np.linalg.norm(errors @ weights) <= min_candidate_error + 1e-5
