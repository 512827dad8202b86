"""Pairwise agreement between ensemble members, and ensemble weight optimisation.

Predictions are pivoted to one vector per journey. Each task pre-aggregates its vectors into
pairwise sums using matrix products, which avoids producing a row per journey and member pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.columns import JOURNEY_KEYS, LABEL_COL
from seatcast.functions.arrow import to_matrix
from seatcast.runtime import create_small_df

SUM_COLUMNS = [
    "journeys",
    "sum_a",
    "sum_b",
    "squares_a",
    "squares_b",
    "products",
    "squared_gaps",
]
LOWS = ["min_a", "min_b"]
HIGHS = ["max_a", "max_b"]
MAX_WEIGHT_STEPS = 100_000
WEIGHT_TOLERANCE = 1e-7


def pivot_predictions(predictions_df: DataFrame, members: list[str]) -> DataFrame:
    """Pivot predictions to one ``values`` array per journey, in ``members`` order with null if missing."""
    member_predictions = [
        F.max(F.when(F.col("experiment") == name, F.col("prediction")))
        for name in members
    ]
    values = F.array(*member_predictions).cast("array<double>").alias("values")
    return predictions_df.groupBy(*JOURNEY_KEYS).agg(
        F.count("*").alias("members"), values
    )


def compute_pairwise_sums(vectors_df: DataFrame, centres: list[float]) -> DataFrame:
    """Compute sums and ranges for each index pair ``a <= b`` of ``values``, over rows that have both.

    Sums, squares and products are centred on ``centres`` for numerical stability.
    """
    a, b = np.triu_indices(len(centres))

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["values"])
            is_present = ~np.isnan(values)
            indicator = is_present.astype(float)
            centred = np.where(is_present, values - centres, 0.0)
            totals = centred.T @ indicator
            squares = (centred * centred).T @ indicator
            subsets = [values[row_mask] for row_mask in is_present.T]
            squared_diffs = np.array(
                [np.nansum((s - s[:, [i]]) ** 2, axis=0) for i, s in enumerate(subsets)]
            )
            mins = np.array(
                [np.fmin.reduce(s, axis=0, initial=np.inf) for s in subsets]
            )
            maxs = np.array(
                [np.fmax.reduce(s, axis=0, initial=-np.inf) for s in subsets]
            )
            sums = [
                indicator.T @ indicator,
                totals,
                totals.T,
                squares,
                squares.T,
                centred.T @ centred,
                squared_diffs,
            ]
            columns = [matrix[a, b] for matrix in (*sums, mins.T, mins, maxs.T, maxs)]
            yield pa.record_batch(
                [a, b, *columns], ["a", "b", *SUM_COLUMNS, *LOWS, *HIGHS]
            )

    agg_fns = (
        dict.fromkeys(SUM_COLUMNS, F.sum)
        | dict.fromkeys(LOWS, F.min)
        | dict.fromkeys(HIGHS, F.max)
    )
    schema = "a bigint, b bigint, " + ", ".join(f"{name} double" for name in agg_fns)
    partials_df = vectors_df.select("values").mapInArrow(reduce_batches, schema)
    return partials_df.groupBy("a", "b").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )


def compute_pairwise_agreement(predictions_df: DataFrame) -> DataFrame:
    """Compute RMSE and Pearson correlation between each pair of experiments on their shared journeys."""
    means = dict(
        sorted(predictions_df.groupBy("experiment").avg("prediction").collect())
    )
    sums_df = compute_pairwise_sums(
        pivot_predictions(predictions_df, list(means)), list(means.values())
    )
    names = F.lit(list(means)).cast("array<string>")
    n = F.col("journeys")

    def comoment(product_col: str, left: str, right: str):
        return F.col(product_col) - F.col(f"sum_{left}") * F.col(f"sum_{right}") / n

    denominator = F.sqrt(
        comoment("squares_a", "a", "a") * comoment("squares_b", "b", "b")
    )
    both_vary = (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    return sums_df.where((F.col("a") < F.col("b")) & (n > 0)).select(
        F.get(names, "a").alias("experiment_a"),
        F.get(names, "b").alias("experiment_b"),
        n.cast("long").alias("journeys"),
        F.sqrt(F.col("squared_gaps") / n).alias("rmse"),
        F.when(
            both_vary, F.try_divide(comoment("products", "a", "b"), denominator)
        ).alias("pearson"),
    )


def solve_ensemble_weights(error_products: np.ndarray) -> np.ndarray:
    """Find non-negative weights summing to 1 that minimise ``w @ error_products @ w``.

    Each step shifts weight from the active member with the largest gradient to the member with the
    smallest, until no such step could improve the error by more than the tolerance.
    """
    weights = np.full(len(error_products), 1 / len(error_products))
    for _ in range(MAX_WEIGHT_STEPS):
        gradient = error_products @ weights
        min_idx = np.argmin(gradient)
        max_idx = np.argmax(np.where(weights > 0, gradient, -np.inf))
        gradient_gap = gradient[max_idx] - gradient[min_idx]
        if gradient_gap <= WEIGHT_TOLERANCE * max(weights @ gradient, 0.0):
            break
        direction = np.zeros_like(weights)
        direction[[min_idx, max_idx]] = 1, -1
        curvature = direction @ error_products @ direction
        step_size = (
            gradient_gap / curvature
            if gradient_gap < curvature * weights[max_idx]
            else weights[max_idx]
        )
        weights += step_size * direction
    return weights


def fit_ensemble_weights(
    predictions_df: DataFrame, members: list[str], labels_df: DataFrame
) -> DataFrame:
    """Fit the optimal averaging weights on labelled journeys that every member predicts.

    The fit needs only the pairwise error products, so nothing per journey is collected to the driver.
    """
    num_members = len(members)
    errors_df = (
        pivot_predictions(
            predictions_df.where(F.col("experiment").isin(members)), members
        )
        .where(F.col("members") == num_members)
        .join(labels_df, JOURNEY_KEYS)
        .select(
            F.transform("values", lambda value: value - F.col(LABEL_COL)).alias(
                "values"
            )
        )
    )
    error_products, num_journeys = np.zeros((num_members, num_members)), 0
    for pair in compute_pairwise_sums(errors_df, [0.0] * num_members).collect():
        num_journeys = int(pair.journeys)
        error_products[pair.a, pair.b] = error_products[pair.b, pair.a] = (
            pair.products / num_journeys
        )

    def rmse(weights: np.ndarray) -> float | None:
        return (
            float(np.sqrt(max(weights @ error_products @ weights, 0.0)))
            if num_journeys
            else None
        )

    fitted_weights = solve_ensemble_weights(error_products) if members else []
    rows = [
        (
            name,
            num_journeys,
            float(weight),
            rmse(one_hot),
            rmse(np.full(num_members, 1 / num_members)),
            rmse(fitted_weights),
        )
        for name, weight, one_hot in zip(members, fitted_weights, np.eye(num_members))
    ]
    return create_small_df(
        predictions_df.sparkSession,
        rows,
        "experiment string, journeys bigint, weight double, member_rmse double,"
        " equal_rmse double, fitted_rmse double",
    )
