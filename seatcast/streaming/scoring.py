"""Streaming jobs that score with a stored model and monitor the error of stored predictions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.columns import JOURNEY_KEYS, LABEL_COL
from seatcast.features.matrix import Matrix
from seatcast.functions.dates import week_start
from seatcast.functions.numeric import whole_seats
from seatcast.models import grid, trees
from seatcast.models.settings import PRESETS, Settings
from seatcast.operators import ensembles
from seatcast.operators.journeys import Periods, labels
from seatcast.sources.dataset import Dataset
from seatcast.sources.tables import Outputs
from seatcast.streaming import sinks

MODEL_NAME = "stream"


def _fit_and_save_initial_model(
    matrix: Matrix, settings: Settings, out: Outputs
) -> None:
    """Fit on labelled rows before the holdout and save the model with its scoring start date."""
    periods = Periods.of(matrix.rows)
    train_matrix = matrix.where(
        F.col(LABEL_COL).isNotNull() & (F.col("doj") < periods.start(1))
    )
    models = {MODEL_NAME: grid.fit_one(train_matrix, settings)}
    trees.save_models(
        out, models, {"scores_from": periods.latest - timedelta(periods.days)}
    )


def stream_score_journeys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    settings: Settings = PRESETS["c"],
) -> DataFrame:
    """Score incoming feature matrix rows with a model that is fitted and saved on the first run."""
    data = Dataset(spark, data_dir)
    out = Outputs(spark, out_dir)
    model_store = Outputs(spark, out.path("stream_model"))
    models_table = model_store.table("stored_models")
    if not models_table.exists():
        _fit_and_save_initial_model(Matrix.of(data), settings, model_store)
    model = trees.load_models(model_store)[MODEL_NAME]
    stream = data.stream("stored_matrix").where(
        F.col("doj") >= models_table.note()["scores_from"]
    )
    matrix = Matrix.from_columns(stream, model.features)
    forecasts_df = matrix.rows.withColumn(
        "prediction", model.prediction(matrix)
    ).select(
        "row_id",
        F.col(LABEL_COL).alias("label"),
        whole_seats(F.col("prediction")).alias("forecast"),
        F.lit(model.base).alias("baseline"),
    )
    return sinks.append(forecasts_df, out, "stream_forecasts", every)


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    target: float = ensembles.TARGET_RMSE,
) -> DataFrame:
    """Maintain each model's weekly bias and RMSE as labels arrive, flagging RMSE above ``target``.

    Labels are upserted into a table. Each micro-batch recomputes only the weeks in its date range
    and reads only the labels and predictions for those weeks.
    """
    data = Dataset(spark, data_dir)
    out = Outputs(spark, out_dir)
    key = ["experiment", "phase", "week_start"]
    label_table = out.keyed_table("known_labels", JOURNEY_KEYS)
    error_table = out.keyed_table("weekly_errors", key)

    def compute_weekly_errors(
        labels_df: DataFrame, predictions_df: DataFrame
    ) -> DataFrame:
        return (
            labels_df.join(
                ensembles.filter_valid_predictions(predictions_df), JOURNEY_KEYS
            )
            .withColumn("week_start", week_start(F.col("doj")))
            .groupBy(*key)
            .agg(*ensembles.error_aggregates(F.col("prediction") - F.col(LABEL_COL)))
            .withColumn("alert", F.col("rmse") > target)
        )

    def process_batch(batch: DataFrame) -> None:
        label_table.upsert(labels(batch))
        bounds_df = batch.agg(
            week_start(F.min("doj")), F.date_add(week_start(F.max("doj")), 6)
        )
        in_range = F.col("doj").between(*bounds_df.first())
        error_table.upsert(
            compute_weekly_errors(
                label_table.read().where(in_range), data.predictions.where(in_range)
            )
        )

    stream = data.stream("labelled_journeys")
    sinks.run_foreach_batch(stream, process_batch, out, "weekly_errors", every)
    if not error_table.exists():
        error_table.replace(
            compute_weekly_errors(
                spark.createDataFrame([], stream.schema), data.predictions
            )
        )
    return error_table.read()
