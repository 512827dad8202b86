"""Journey jobs: unions, temporal splits, and route and travel date features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.columns import JOURNEY_KEYS, LABEL_COL, ROUTE_KEYS, SEED
from seatcast.functions import dates
from seatcast.operators import categories, journeys, seasons
from seatcast.sources.dataset import Dataset
from seatcast.sources.tables import Outputs


def stack_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled and scoring journeys, with an ``is_test`` flag to separate them later."""
    dataset = Dataset(spark, data_dir)
    combined_df = journeys.stack(dataset.labelled, dataset.scoring)
    return combined_df.select("doj", *ROUTE_KEYS, LABEL_COL, "route", "is_test")


def temporal_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each labelled journey to training, validation or holdout, and report split sizes."""
    dataset = Dataset(spark, data_dir)
    periods = journeys.Periods.of(dataset.labelled)
    split_df = dataset.labels.withColumns(
        {
            "split": periods.split(),
            "in_refit": F.col("doj") < periods.start(1),
            "val_start": periods.start(2),
            "holdout_start": periods.start(1),
        }
    )
    Outputs(spark, out_dir).report(
        "split_sizes", **dict(split_df.groupBy("split").count().collect())
    )
    return split_df


def train_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = journeys.SAMPLE_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Draw a deterministic uniform sample of training journeys for quick experiments."""
    labelled_df = Dataset(spark, data_dir).labelled
    train_df = journeys.labels(labelled_df).where(
        journeys.Periods.of(labelled_df).split() == "train"
    )
    return journeys.sample_deterministically(train_df, JOURNEY_KEYS, size, seed)


def category_codes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Label-encode origin regions and tiers, and flag values that occur only at destinations."""
    return categories.vocabulary(Dataset(spark, data_dir).ledger, strict)


def journey_route_attributes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Join origin and destination codes to journeys, one row per distinct code set on the route."""
    dataset = Dataset(spark, data_dir)
    route_codes_df = categories.route_codes(dataset.ledger, categories.CODES, strict)
    return dataset.journeys.join(route_codes_df, ROUTE_KEYS, "left")


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interactions of region and tier codes with cyclical month and weekday features."""
    dataset = Dataset(spark, data_dir)
    code_cols = [code_col for code_col, _ in seasons.CATEGORY_INTERACTIONS.values()]
    encoded_df = dataset.journeys.join(
        categories.route_codes(dataset.ledger, code_cols), ROUTE_KEYS, "left"
    )
    return seasons.with_category_interactions(encoded_df).select(
        *encoded_df.columns, *seasons.CATEGORY_INTERACTIONS
    )


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holiday proximity features for each journey."""
    dataset = Dataset(spark, data_dir)
    features_df = seasons.with_holidays(dataset.journeys, dataset.calendar)
    return features_df.select(*JOURNEY_KEYS, *seasons.HOLIDAY_FEATURES)


def calendar_parts_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date parts and their cyclical (sine and cosine) encodings from each travel date."""
    features_df = seasons.with_calendar(Dataset(spark, data_dir).journeys)
    return features_df.select(*JOURNEY_KEYS, *dates.DATE_PARTS, *dates.CYCLICAL_COLS)


def calendar_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute polynomial, interaction and year progress features from each travel date."""
    features_df = seasons.with_calendar(Dataset(spark, data_dir).journeys)
    return features_df.select(
        *JOURNEY_KEYS, *seasons.CALENDAR_INTERACTIONS, *seasons.PROGRESS_FEATURES
    )


def route_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each journey's position between its route's first and last travel dates."""
    return seasons.with_timeline(Dataset(spark, data_dir).journeys)
