"""Feature importance rankings and the nested top-N feature tiers derived from them.

A ranking has one row per feature, so its size scales with the feature count, not the data volume.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.columns import JOURNEY_KEYS, LABEL_COL
from seatcast.functions.arrays import array_literal

MAX_FEATURES = 6000
TIER_SIZES = (1000, 2000, 3000, 6000)

# Identifier and label columns, which are never used as model inputs.
NON_FEATURE_COLUMNS = [*JOURNEY_KEYS, "route", "year", LABEL_COL]
# Tree models would use these to overfit to specific dates.
DATE_LIKE_FEATURES = ["day_of_year", "week"]
# Features known to degrade tree models on later periods; the last two are stored-matrix columns.
DENY_LIST = (
    "days_since_route_start",
    "quarter_week_interaction",
    "trans_cumsum_searchcount_std",
    "trans_seatcount_diff_sum",
    "route_dbd_searchcount_acceleration_q95_dbd_15_18",
    "dest_weekday_search_seat_diff_ratio_mean",
    "searchcount_mean_by_route_doi_median_60d_min",
    "dest_month_seatcount_lag3_q95",
    "src_seatcount_median_by_route_doi_q95",
    "search_intensity_per_day_mean_pct7",
    "src_dest_region_is_holiday_searchcount_std_by_route_doi_mean",
    "route_dbd_seatcount_lag1_sum_dbd_26_31",
    "src_dest_region_year_week_searchcount_acceleration_std",
    "src_dest_region_year_week_seatcount_acceleration_min",
    "searchcount_acceleration_std_lag8",
    "route_dbd_seatcount_rank_by_route_max_dbd_26_31",
    "route_dbd_searchcount_growth_rate_q95_dbd_26_31",
    "route_dbd_seatcount_diff_cummean_sum_dbd_21_26",
    "booking_search_accel_ratio_max_90d_std",
    "searchcount_lag1_std_5d_std",
    "f07",
    "f23",
)


def ranked(ranking_df: DataFrame) -> DataFrame:
    """Return ``rank, feature, importance``, ranked from 1 by descending importance, then name."""
    rank_window = Window.orderBy(F.desc("importance"), "feature")
    return ranking_df.select(
        F.row_number().over(rank_window).alias("rank"), "feature", "importance"
    )


def get_top_feature_names(ranking_df: DataFrame, count: int) -> list[str]:
    """Return the names of the top ``count`` features in rank order."""
    top_df = ranking_df.orderBy(F.desc("importance"), "feature").limit(count)
    return [row.feature for row in top_df.collect()]


def filter_to_features(
    ranking_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Filter the ranking to the given features."""
    names_df = ranking_df.sparkSession.range(1).select(
        F.explode(array_literal(feature_names, "string"))
    )
    return ranking_df.join(names_df.toDF("feature"), "feature", "left_semi")


def _build_tiers(
    ranking_df: DataFrame, sizes: Sequence[int], excluded: Collection[str]
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy("tier").orderBy("rank"))
    return (
        ranked(ranking_df)
        .withColumn("tier", F.explode(F.lit(list(sizes))))
        .where(
            (F.col("rank") <= F.col("tier")) & ~F.col("feature").isin(list(excluded))
        )
        .select("tier", "feature", position.alias("position"))
    )


def build_tree_tiers(
    ranking_df: DataFrame,
    sizes: Sequence[int] = TIER_SIZES,
    denied: Collection[str] = DENY_LIST,
) -> DataFrame:
    """Return ``tier, feature, position`` for the tree models.

    Exclusions apply after the top-N cutoff, so a tier may have fewer features than its size.
    """
    return _build_tiers(
        ranking_df, sizes, [*NON_FEATURE_COLUMNS, *DATE_LIKE_FEATURES, *denied]
    )


def build_context_tiers(
    ranking_df: DataFrame, sizes: Sequence[int] = TIER_SIZES
) -> DataFrame:
    """Return ``tier, feature, position`` for the context models.

    Exclusions apply before the top-N cutoff, so they do not shrink the tiers.
    """
    return _build_tiers(
        ranking_df.where(~F.col("feature").isin(NON_FEATURE_COLUMNS)), sizes, []
    )


def get_features_by_tier(
    tiers_df: DataFrame, sizes: Sequence[int]
) -> dict[int, list[str]]:
    """Map each tier size to its feature names in rank order."""
    tier_rows = sorted(tiers_df.select("position", "tier", "feature").collect())
    return {
        size: [row.feature for row in tier_rows if row.tier == size] for size in sizes
    }
