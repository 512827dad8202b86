"""Exact cumulative counts and ranks for groups too large to sort in a single task.

Each group is split into buckets by an order-preserving function of the value. Bucket sizes give
each bucket's starting offset, so buckets can be sorted independently. Equal values are aggregated
before the shuffle, so even a heavily skewed value reduces to a single row.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions.arrays import explode_key_values
from seatcast.functions.windows import cumulative_agg
from seatcast.runtime import materialise

# Log-scale buckets with a relative width of about 0.1%, down to values of about 1e-6.
BUCKETS_PER_E_FOLD = 1024
SMALLEST_SCALE = 1e-6


def magnitude_bucket(value: Column) -> Column:
    """Map a double to an order-preserving bucket; NaN and each infinity get their own."""
    log_bucket = F.rint(F.log1p(F.abs(value) / SMALLEST_SCALE) * BUCKETS_PER_E_FOLD)
    # A non-nullable join key gets no inferred IsNotNull filter, so both join sides share one scan.
    return F.coalesce(F.signum(value) * log_bucket, F.lit(0.0))


def count_values(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count the occurrences (``copies``) of each non-null ``value`` per group."""
    non_null_df = df.where(F.col("value").isNotNull())
    return non_null_df.groupBy(*keys, "value").agg(F.count("*").alias("copies"))


def with_cumulative_counts(
    counts_df: DataFrame,
    keys: list[str],
    bucket_fn: Callable[[Column], Column] = magnitude_bucket,
) -> DataFrame:
    """Add ``below`` (the count of smaller values in the group) and the group ``total`` to value counts."""
    bucketed_df = counts_df.withColumn("bucket", bucket_fn(F.col("value")))
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        bucketed_df.groupBy(*keys, "bucket")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "start": cumulative_agg(F.sum("size"), group_window.orderBy("bucket"))
                - F.col("size"),
                "total": F.sum("size").over(group_window),
            }
        )
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("value")
    count_below = (
        F.col("start")
        + cumulative_agg(F.sum("copies"), bucket_window)
        - F.col("copies")
    )
    joined_df = bucketed_df.join(offsets_df, [*keys, "bucket"])
    return joined_df.select(*counts_df.columns, count_below.alias("below"), "total")


def with_rank_from_counts(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Add each value's 1-based, tie-averaged ``rank`` to value counts."""
    rank = F.col("below") + (F.col("copies") + 1) / 2
    return with_cumulative_counts(counts_df, keys).withColumn("rank", rank)


def with_average_ranks(
    df: DataFrame, keys: list[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add exact tie-averaged ranks; ``rank_cols`` maps each new column to the column it ranks."""
    value_exprs = {name: F.col(column) for name, column in rank_cols.items()}
    group_keys = [*keys, "ranking"]
    counts_df = count_values(
        df.select(*keys, explode_key_values(value_exprs, "ranking", "value")),
        group_keys,
    )
    ranks_df = materialise(
        with_rank_from_counts(counts_df, group_keys).select(
            *group_keys, "value", "rank"
        )
    )
    for name, column in rank_cols.items():
        lookup_df = ranks_df.where(F.col("ranking") == name).select(
            *keys, F.col("value").alias(column), F.col("rank").alias(name)
        )
        df = df.join(lookup_df, [*keys, column], "left")
    return df
