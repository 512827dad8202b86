"""Backtest and scoring phases, with their evaluation metrics and forecasts.

Both model families return predictions with the same schema: the ``ROW_COLUMNS`` of a matrix row,
followed by ``phase, experiment, prediction``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.columns import JOURNEY_KEYS, LABEL_COL
from seatcast.functions.numeric import rms, whole_seats
from seatcast.runtime import union_by_name

# Each phase trains on the splits listed here and predicts the split of the same name.
TRAINING_SPLITS_BY_PHASE = {
    "val": ("train",),
    "holdout": ("train", "val"),
    "score": ("train", "val", "holdout"),
}
ROW_COLUMNS = ["row_id", *JOURNEY_KEYS, LABEL_COL]
ENSEMBLE = "ensemble"


@dataclass(frozen=True)
class LabelSummary:
    """Row count, mean and variance of the label in each split."""

    splits: dict[str, tuple[int, float, float]]

    @classmethod
    def of(cls, df: DataFrame) -> "LabelSummary":
        """Compute label statistics from a DataFrame that has a ``split`` column."""
        summary_df = df.groupBy("split").agg(
            F.count("*"), F.avg(LABEL_COL), F.var_pop(LABEL_COL)
        )
        return cls({split: tuple(stats) for split, *stats in summary_df.collect()})

    def rows(self, *splits: str) -> int:
        """Return the number of rows in the given splits."""
        return sum(self.splits[split][0] for split in splits if split in self.splits)

    def fitting_rows(self, phase: str) -> int:
        """Return the number of training rows for a phase."""
        return self.rows(*TRAINING_SPLITS_BY_PHASE[phase])

    def mean(self, *splits: str) -> float | None:
        """Return the mean label in the given splits."""
        stats = [self.splits[split] for split in splits if split in self.splits]
        return (
            sum(n * mean for n, mean, _ in stats) / self.rows(*splits)
            if stats
            else None
        )

    def deviation(self, *splits: str) -> float:
        """Return the label's standard deviation over the given splits, which must have rows."""
        stats = [self.splits[s] for s in splits if s in self.splits]
        overall_mean = self.mean(*splits)
        sum_of_squares = sum(
            n * (variance + (mean - overall_mean) ** 2) for n, mean, variance in stats
        )
        return math.sqrt(sum_of_squares / self.rows(*splits))

    def baseline(self, phase: str) -> float | None:
        """Return the mean label of a phase's training rows."""
        return self.mean(*TRAINING_SPLITS_BY_PHASE[phase])

    def baseline_rmse(self, phase: str) -> float | None:
        """Return the RMSE of always predicting the training mean in a backtest phase."""
        baseline = self.baseline(phase)
        if baseline is None or phase not in self.splits:
            return None
        _, mean, variance = self.splits[phase]
        return math.sqrt(variance + (mean - baseline) ** 2)


def average_predictions(predictions_df: DataFrame) -> DataFrame:
    """Average ``prediction`` across ensemble members for each row and phase."""
    return predictions_df.groupBy(*ROW_COLUMNS, "phase").agg(
        F.avg("prediction").alias("prediction")
    )


def compute_rmse_by_phase(predictions_df: DataFrame) -> dict[str, dict[str, float]]:
    """Compute RMSE by backtest phase and experiment, with the ensemble mean as ``ENSEMBLE``."""
    labelled_df = predictions_df.where(F.col(LABEL_COL).isNotNull())
    combined_df = union_by_name(
        [
            labelled_df,
            average_predictions(labelled_df).withColumn("experiment", F.lit(ENSEMBLE)),
        ]
    )
    rmse_df = combined_df.groupBy("phase", "experiment").agg(
        rms(F.col("prediction") - F.col(LABEL_COL))
    )
    rmse_by_phase: dict[str, dict[str, float]] = {"val": {}, "holdout": {}}
    for phase, experiment, rmse in sorted(rmse_df.collect()):
        rmse_by_phase[phase][experiment] = rmse
    return rmse_by_phase


def select_best_member(rmse_by_experiment: dict[str, float]) -> str | None:
    """Return the individual experiment with the lowest RMSE, breaking ties by name."""
    return min(
        sorted(rmse_by_experiment.keys() - {ENSEMBLE}),
        key=rmse_by_experiment.get,
        default=None,
    )


def build_stage_forecast(predictions_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Build whole-seat forecasts from the ensemble mean for each holdout row and scoring key.

    Score-phase rows are first averaged per journey, and ``matrix_rows`` counts the rows averaged.
    A journey that is missing from ``scoring_df`` keeps one row with a null ``route_key``.
    """
    seats = whole_seats(F.avg("prediction")).alias("seats")
    holdout_df = (
        predictions_df.where(F.col("phase") == "holdout")
        .groupBy("phase", *ROW_COLUMNS)
        .agg(seats)
    )
    scored_df = (
        predictions_df.where(F.col("phase") == "score")
        .groupBy("phase", *JOURNEY_KEYS)
        .agg(seats, F.count_distinct("row_id").alias("matrix_rows"))
        .join(
            scoring_df.select(*JOURNEY_KEYS, "route_key").distinct(),
            JOURNEY_KEYS,
            "left",
        )
    )
    forecast_df = holdout_df.unionByName(scored_df, allowMissingColumns=True)
    return forecast_df.withColumnRenamed(LABEL_COL, "label").withColumnRenamed(
        "seats", LABEL_COL
    )


def with_row_key(forecast_df: DataFrame) -> DataFrame:
    """Key a stage forecast by ``row_key``: the route key, or the row id for holdout rows."""
    row_key = F.coalesce("route_key", F.col("row_id").cast("string")).alias("row_key")
    return forecast_df.select("phase", row_key, "label", LABEL_COL)
