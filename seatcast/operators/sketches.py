"""Approximate statistics from mergeable sketches, for when exact results do not justify a sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.columns import ROUTE_KEYS
from seatcast.runtime import materialise

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 registers estimate a distinct count to within about 1%.
HLL_REGISTER_BITS = 14
# Ranks are estimated from 2**7 - 1 quantile cut points, which is accurate to within 0.5%.
BINARY_SEARCH_STEPS = 7
NUM_CUT_POINTS = 2**BINARY_SEARCH_STEPS - 1


def estimate_quantiles(
    df: DataFrame, keys: list[str], measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``count`` and approximate percentiles ``q<P>`` per group and ``measure``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("count"),
            F.percentile_approx(measure, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in measures
    ]
    quantile_cols = [
        F.get("estimates", i).alias(f"q{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*sketches).alias("sketches"))
        .select(*keys, F.inline("sketches"))
        .select(*keys, "measure", "count", *quantile_cols)
    )


def estimate_route_counts(df: DataFrame, keys: list[str], period_col: str) -> DataFrame:
    """Return exact ``snapshots`` and approximate ``unique_routes`` counts per group and period.

    Period 0 holds the overall totals, which merge the per-period HyperLogLog sketches instead of
    rescanning the input.
    """
    per_period_df = df.groupBy(*keys, period_col).agg(
        F.count("*").alias("snapshots"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), HLL_REGISTER_BITS).alias("routes"),
    )
    return (
        per_period_df.withColumn(period_col, F.explode(F.array(period_col, F.lit(0))))
        .groupBy(*keys, period_col)
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("unique_routes"),
        )
    )


def with_approx_ranks(
    df: DataFrame, keys: list[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add approximate tie-averaged ranks; ``rank_cols`` maps each output column to its source.

    ``<rank>_peers`` is the exact number of values ranked. Each value is located by binary search
    over its group's quantile cut points, so the rows themselves are never sorted.
    """
    probabilities = [(i + 0.5) / NUM_CUT_POINTS for i in range(NUM_CUT_POINTS)]
    agg_exprs = [
        F.count(source_col).alias(f"{rank_col}_peers")
        for rank_col, source_col in rank_cols.items()
    ]
    agg_exprs += [
        F.percentile_approx(source_col, probabilities, QUANTILE_ACCURACY).alias(
            f"{rank_col}_marks"
        )
        for rank_col, source_col in rank_cols.items()
    ]
    df = df.join(materialise(df.groupBy(*keys).agg(*agg_exprs)), keys)
    for rank_col, source_col in rank_cols.items():
        value = F.col(source_col)
        cut_points_col = f"{rank_col}_marks"
        df = df.withColumns({"under": F.lit(0), "up_to": F.lit(0)})
        for step in (2**power for power in reversed(range(BINARY_SEARCH_STEPS))):
            lower_bound = _advance_position(
                "under",
                step,
                F.get(cut_points_col, F.col("under") + (step - 1)) < value,
            )
            upper_bound = _advance_position(
                "up_to",
                step,
                F.get(cut_points_col, F.col("up_to") + (step - 1)) <= value,
            )
            df = df.withColumns({"under": lower_bound, "up_to": upper_bound})
        percent_rank = (F.col("under") + F.col("up_to")) / (2 * NUM_CUT_POINTS)
        rank = F.when(
            value.isNotNull(), percent_rank * F.col(f"{rank_col}_peers") + 0.5
        )
        df = df.withColumn(rank_col, rank).drop("under", "up_to", cut_points_col)
    return df


def _advance_position(position_col: str, step: int, condition: Column) -> Column:
    return F.col(position_col) + F.when(condition, step).otherwise(0)
