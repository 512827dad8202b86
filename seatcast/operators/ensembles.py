"""Evaluate, average and compare the predictions of ensemble members.

Prediction rows contain ``experiment``, ``phase``, the journey keys and ``prediction``. A stage's
members are its rows in the experiments table, which is small and does not grow with the data.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.columns import JOURNEY_KEYS, LABEL_COL
from seatcast.functions.arrays import explode_key_values
from seatcast.functions.numeric import is_finite, rms

log = logging.getLogger(__name__)

BACKTEST_PHASES = ("val", "holdout")
# Maximum acceptable RMSE for a model, in seats.
TARGET_RMSE = 600.0


def filter_valid_predictions(
    predictions_df: DataFrame, phases: Sequence[str] | None = None
) -> DataFrame:
    """Return distinct, finite predictions, optionally filtered to ``phases``."""
    if phases:
        predictions_df = predictions_df.where(F.col("phase").isin(*phases))
    return predictions_df.where(is_finite(F.col("prediction"))).distinct()


def warn_on_missed_target(
    rmse_by_model: dict[str, float | None], target: float = TARGET_RMSE
) -> list[str]:
    """Log a warning for models whose RMSE is missing or above the target, and return their names."""
    failing_models = [
        name for name, rmse in rmse_by_model.items() if rmse is None or rmse > target
    ]
    if failing_models:
        log.warning(
            "Holdout RMSE misses the target of %s for: %s",
            target,
            ", ".join(failing_models),
        )
    return failing_models


def _join_members(predictions_df: DataFrame, experiments_df: DataFrame) -> DataFrame:
    stage_size = F.count("*").over(Window.partitionBy("stage")).alias("stage_size")
    members_df = experiments_df.select("experiment", "stage", "weight", stage_size)
    return predictions_df.join(members_df, "experiment")


def compute_stage_averages(
    predictions_df: DataFrame, experiments_df: DataFrame
) -> DataFrame:
    """Compute the simple and weighted averages of valid predictions per stage, phase and journey.

    Both are null unless every member is present. Weights are not normalised; a null weight defaults
    to ``1 / stage_size``.
    """
    weight = F.coalesce("weight", 1 / F.col("stage_size"))
    is_complete = F.count("*") == F.max("stage_size")
    return (
        _join_members(predictions_df, experiments_df)
        .groupBy("stage", "phase", *JOURNEY_KEYS)
        .agg(
            F.count("*").cast("int").alias("members"),
            is_complete.alias("complete"),
            F.when(is_complete, F.avg("prediction")).alias("mean_prediction"),
            F.when(is_complete, F.sum(weight * F.col("prediction"))).alias(
                "weighted_prediction"
            ),
        )
    )


def _phase_error(phase: str, prediction_col: str = "prediction") -> Column:
    return F.when(F.col("phase") == phase, F.col(prediction_col) - F.col(LABEL_COL))


def _ranking_rmse() -> Column:
    """Return validation RMSE for trees and holdout RMSE for context models, which may skip validation."""
    return F.when(F.col("stage") == "trees", F.col("val_rmse")).otherwise(
        F.col("holdout_rmse")
    )


def _rank_in_stage() -> Column:
    sort_keys = _ranking_rmse().asc_nulls_last(), "experiment"
    return F.row_number().over(Window.partitionBy("stage").orderBy(*sort_keys))


def _score_aggregates() -> list[Column]:
    count_exprs = [
        F.count(_phase_error(phase)).alias(f"{phase}_rows") for phase in BACKTEST_PHASES
    ]
    return count_exprs + [
        rms(_phase_error(phase)).alias(f"{phase}_rmse") for phase in BACKTEST_PHASES
    ]


def build_leaderboard(
    predictions_df: DataFrame, experiments_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Add each experiment's row count and RMSE per backtest phase, and its rank (``place``) in its stage."""
    scores_df = (
        predictions_df.join(labels_df, JOURNEY_KEYS)
        .groupBy("experiment")
        .agg(*_score_aggregates())
    )
    return (
        experiments_df.join(scores_df, "experiment", "left")
        .fillna({"val_rows": 0, "holdout_rows": 0})
        .withColumn("feature_count", F.coalesce(F.array_size("features"), F.lit(0)))
        .withColumn("place", _rank_in_stage())
    )


def check_holdout_accuracy(
    predictions_df: DataFrame, labels_df: DataFrame, target: float
) -> DataFrame:
    """Check holdout RMSE against the target for every experiment with predictions in any phase."""
    error = F.when(
        is_finite(F.col("prediction")), F.col("prediction") - F.col(LABEL_COL)
    )
    scores_df = (
        predictions_df.where(F.col("phase") == "holdout")
        .distinct()
        .join(labels_df, JOURNEY_KEYS, "left")
        .groupBy("experiment")
        .agg(
            F.count(error).alias("scored_rows"),
            F.count_if(error.isNull()).alias("skipped_rows"),
            rms(error).alias("holdout_rmse"),
        )
    )
    return (
        predictions_df.select("experiment")
        .distinct()
        .join(scores_df, "experiment", "left")
        .withColumn("passed", F.col("holdout_rmse") <= target)
        .fillna({"scored_rows": 0, "skipped_rows": 0, "passed": False})
    )


def compare_average_to_best(
    predictions_df: DataFrame, experiments_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Compare the RMSE of each stage's average and best member on journeys that all members predict."""
    journey_window = Window.partitionBy("stage", "phase", *JOURNEY_KEYS)
    ensemble_rmse_exprs = [
        rms(_phase_error(phase, "average")).alias(f"ensemble_{phase}_rmse")
        for phase in BACKTEST_PHASES
    ]
    best_member_df = (
        _join_members(predictions_df, experiments_df)
        .repartition(*JOURNEY_KEYS)
        .withColumn("members", F.count("*").over(journey_window))
        .withColumn("average", F.avg("prediction").over(journey_window))
        .where(F.col("members") == F.col("stage_size"))
        .join(labels_df, JOURNEY_KEYS)
        .groupBy("stage", "experiment")
        .agg(*_score_aggregates(), *ensemble_rmse_exprs)
        .withColumn("place", _rank_in_stage())
        .where(F.col("place") == 1)
    )
    stages_df = experiments_df.select("stage").distinct()
    return stages_df.join(best_member_df, "stage", "left").select(
        "stage",
        F.coalesce("val_rows", F.lit(0)).alias("val_journeys"),
        F.coalesce("holdout_rows", F.lit(0)).alias("holdout_journeys"),
        "ensemble_val_rmse",
        "ensemble_holdout_rmse",
        F.when(_ranking_rmse().isNotNull(), F.col("experiment")).alias(
            "best_experiment"
        ),
        F.col("val_rmse").alias("best_val_rmse"),
        F.col("holdout_rmse").alias("best_holdout_rmse"),
    )


def compute_mean_gain_shares(members_df: DataFrame) -> DataFrame:
    """Compute each feature's member count and its share of gain averaged over all members."""
    gains_df = (
        members_df.select("experiment", F.inline("features"))
        .where(F.col("feature").isNotNull())
        .groupBy("experiment", "feature")
        .agg(F.sum(F.greatest("gain", F.lit(0.0))).alias("gain"))
    )
    share = F.try_divide("gain", F.sum("gain").over(Window.partitionBy("experiment")))
    importance = F.coalesce(F.sum("share"), F.lit(0.0)) / members_df.count()
    return (
        gains_df.withColumn("share", share)
        .groupBy("feature")
        .agg(F.count("*").cast("int").alias("members"), importance.alias("importance"))
    )


def error_aggregates(error: Column) -> list[Column]:
    """Return aggregate expressions for the ``journeys`` count, mean error (``bias``) and ``rmse``."""
    return [
        F.count(error).alias("journeys"),
        F.avg(error).alias("bias"),
        rms(error).alias("rmse"),
    ]


def compute_errors_by_segment(
    scored_df: DataFrame, segments: dict[str, Column]
) -> DataFrame:
    """Compute error metrics for ``mean_prediction`` per ``dimension`` and ``segment``."""
    segment_ids = {name: segment.cast("long") for name, segment in segments.items()}
    return (
        scored_df.select(
            "mean_prediction",
            LABEL_COL,
            explode_key_values(segment_ids, "dimension", "segment"),
        )
        .groupBy("dimension", "segment")
        .agg(*error_aggregates(F.col("mean_prediction") - F.col(LABEL_COL)))
    )


def sweep_blend_weights(
    averages_df: DataFrame, labels_df: DataFrame, step: int = 5
) -> DataFrame:
    """Compute RMSE per phase for each blend of the two stages, with tree weights from 0 to 100 percent."""

    def stage_forecast(stage: str) -> Column:
        clipped_prediction = F.greatest("mean_prediction", F.lit(0.0))
        return F.max(F.when(F.col("stage") == stage, clipped_prediction)).alias(stage)

    tree_percent = F.col("tree_percent")
    blend = (
        tree_percent * F.col("trees") + (100 - tree_percent) * F.col("context")
    ) / 100
    return (
        averages_df.where("complete")
        .groupBy("phase", *JOURNEY_KEYS)
        .agg(stage_forecast("trees"), stage_forecast("context"))
        .dropna()
        .join(labels_df, JOURNEY_KEYS)
        .withColumn(
            "tree_percent", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step)))
        )
        .groupBy("phase", tree_percent)
        .agg(
            F.count("*").alias("journeys"), rms(blend - F.col(LABEL_COL)).alias("rmse")
        )
    )
