"""Operations on journey tables: unions, labels, time-based splits and sampling."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.columns import JOURNEY_KEYS, LABEL_COL, SEED
from seatcast.functions.keys import route_name
from seatcast.runtime import materialise

PERIOD_DAYS = 60
SAMPLE_ROWS = 10_000


def stack(labelled_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Union both tables, adding the route name and ``is_test`` (0 for labelled, 1 for scoring)."""
    combined_df = labelled_df.withColumn("is_test", F.lit(0)).unionByName(
        scoring_df.withColumn("is_test", F.lit(1)), allowMissingColumns=True
    )
    return combined_df.withColumn("route", route_name())


def unstack(stacked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``stack`` back into labelled and scoring rows."""
    is_test = F.col("is_test") == 1
    return stacked_df.where(~is_test).drop("is_test"), stacked_df.where(is_test).drop(
        "is_test"
    )


def get_distinct_journeys(labelled_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Return one row per journey in either table, with its label if it has one."""
    return (
        stack(labelled_df, scoring_df)
        .groupBy(*JOURNEY_KEYS)
        .agg(F.max(LABEL_COL).alias(LABEL_COL))
    )


def labels(labelled_df: DataFrame) -> DataFrame:
    """Return the distinct keys and labels of journeys whose final seat count is known."""
    return (
        labelled_df.where(F.col(LABEL_COL).isNotNull())
        .select(*JOURNEY_KEYS, LABEL_COL)
        .distinct()
    )


@dataclass(frozen=True)
class Periods:
    """Backtest periods, counted back from the latest labelled travel date."""

    latest: date | None
    days: int = PERIOD_DAYS

    @classmethod
    def of(cls, df: DataFrame, days: int = PERIOD_DAYS) -> "Periods":
        """Derive the periods from a DataFrame with travel dates and labels."""
        return cls(
            df.where(F.col(LABEL_COL).isNotNull()).agg(F.max("doj")).first()[0], days
        )

    def start(self, periods_back: int) -> Column:
        """Return the start date of the holdout (1), validation (2) or an earlier period."""
        return F.date_sub(F.lit(self.latest).cast("date"), periods_back * self.days)

    def split(self) -> Column:
        """Assign ``train``, ``val`` or ``holdout`` by travel date, or ``score`` to unlabelled rows."""
        return (
            F.when(F.col(LABEL_COL).isNull(), "score")
            .when(F.col("doj") < self.start(2), "train")
            .when(F.col("doj") < self.start(1), "val")
            .otherwise("holdout")
        )


def with_split(df: DataFrame) -> DataFrame:
    """Add the ``split`` that each row belongs to."""
    return df.withColumn("split", Periods.of(df).split())


def sample_deterministically(
    df: DataFrame, key_cols: list[str], sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample rows uniformly without replacement; the result depends only on the keys and seed."""
    return df.orderBy(F.xxhash64(F.lit(seed), *key_cols), *key_cols).limit(sample_size)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` to distinct journeys, independent of input order."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartition(num_partitions, *JOURNEY_KEYS).sortWithinPartitions(
        *JOURNEY_KEYS, LABEL_COL
    )
    return materialise(sorted_df.withColumn("row_id", F.monotonically_increasing_id()))


def with_route_keys(df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Left-join each ``route_key`` under which a journey is published; null if there is none."""
    return df.join(scoring_df.select(*JOURNEY_KEYS, "route_key"), JOURNEY_KEYS, "left")
