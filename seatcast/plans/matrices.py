"""Jobs that prepare a stored feature matrix and its feature ranking for modelling."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.columns import LABEL_COL, ROUTE_KEYS
from seatcast.features.matrix import STORED_COLUMNS, Matrix
from seatcast.features.selection import store_ranking
from seatcast.functions.arrays import array_literal
from seatcast.functions.numeric import is_finite, made_finite
from seatcast.operators import journeys, rankings
from seatcast.sources.dataset import Dataset
from seatcast.sources.tables import Outputs


def keep_best_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: int = rankings.MAX_FEATURES,
) -> DataFrame:
    """Rank features by importance, write the ranking and top names to CSV, and return the top rows."""
    ranking_df = rankings.ranked(Dataset(spark, data_dir).ranking)
    return store_ranking(ranking_df, Outputs(spark, out_dir), keep)


def feature_tiers(
    spark: SparkSession, data_dir: str, denied: Collection[str] = rankings.DENY_LIST
) -> DataFrame:
    """Build the four nested feature sets for each model stage."""
    ranking_df = Dataset(spark, data_dir).ranking
    tree_tiers_df = rankings.build_tree_tiers(ranking_df, denied=denied).select(
        F.lit("trees").alias("stage"), "*"
    )
    context_tiers_df = rankings.build_context_tiers(ranking_df).select(
        F.lit("context").alias("stage"), "*"
    )
    return tree_tiers_df.unionByName(context_tiers_df)


def matrix_project_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keep: int = 1000
) -> DataFrame:
    """Project the matrix to the features ranked in the top ``keep`` and save it."""
    dataset = Dataset(spark, data_dir)
    matrix = Matrix.of(dataset)
    available_names = set(matrix.names)
    selected_names = [
        name
        for name in rankings.get_top_feature_names(dataset.ranking, keep)
        if name in available_names
    ]
    table = Outputs(spark, out_dir).table("selected_matrix")
    saved_matrix = matrix.only(selected_names).save(table)
    feature_names_col = array_literal(saved_matrix.names, "string").alias(
        "feature_names"
    )
    return saved_matrix.rows.select(
        *STORED_COLUMNS, feature_names_col, "feature_values"
    )


def matrix_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each matrix row to a finite feature vector, a label and a temporal split."""
    feature_values = F.col("feature_values")
    matrix = Matrix.of(Dataset(spark, data_dir)).with_split()
    return matrix.rows.select(
        "row_id",
        "split",
        F.col(LABEL_COL).alias("label"),
        F.transform(feature_values, made_finite).alias("features"),
        (F.size(feature_values) - F.size(F.filter(feature_values, is_finite))).alias(
            "replaced"
        ),
    )


def matrix_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix value's z-score and a finite ``model_input`` for distance-based models."""
    z_scores_df = Matrix.of(Dataset(spark, data_dir)).z_scores()
    return z_scores_df.withColumn("model_input", made_finite(F.col("z")))


def recover_route_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``route_key``, used to publish predictions, back onto the unlabelled matrix rows."""
    dataset = Dataset(spark, data_dir)
    keyed_df = journeys.with_route_keys(
        dataset.matrix.where(F.col(LABEL_COL).isNull()), dataset.scoring
    )
    return keyed_df.select("row_id", "doj", *ROUTE_KEYS, "route_key")


def feature_shift_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between training and validation to find deny-list candidates."""
    return Matrix.of(Dataset(spark, data_dir)).with_split().drift()
