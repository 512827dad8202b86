"""Data quality checks for input issues that would distort features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.columns import (
    ATTRIBUTE_COLS,
    HORIZON_DAYS,
    JOURNEY_KEYS,
    LABEL_COL,
    ROUTE_KEYS,
    SEARCHES_COL,
    SEATS_COL,
)
from seatcast.functions.windows import last_non_null
from seatcast.operators.curves import booking_curve_window, deduplicate_snapshots
from seatcast.runtime import union_by_name


def count_ledger_faults(ledger_df: DataFrame) -> DataFrame:
    """Count duplicates, null counts, lead day mismatches and decreasing totals per route."""

    def has_decreased(count_col: str) -> Column:
        return F.col(count_col) < last_non_null(
            F.col(count_col), booking_curve_window(), back=1
        )

    flags = {
        "journeys": F.row_number().over(booking_curve_window()) == 1,
        "null_count_rows": F.col(SEATS_COL).isNull() | F.col(SEARCHES_COL).isNull(),
        "dbd_mismatches": F.col("dbd") != F.datediff("doj", "doi"),
        "seat_drops": has_decreased(SEATS_COL),
        "search_drops": has_decreased(SEARCHES_COL),
    }
    flag_counts_df = (
        deduplicate_snapshots(ledger_df, [SEATS_COL, SEARCHES_COL, "dbd"])
        .withColumns(flags)
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("snapshots"),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )
    row_counts_df = (
        ledger_df.groupBy(*ROUTE_KEYS, *ATTRIBUTE_COLS)
        .count()
        .groupBy(*ROUTE_KEYS)
        .agg(F.sum("count").alias("total_rows"), F.count("*").alias("attribute_sets"))
    )
    duplicate_count = (F.col("total_rows") - F.col("snapshots")).alias("repeated_rows")
    joined_df = row_counts_df.join(flag_counts_df, ROUTE_KEYS)
    return joined_df.select(
        *ROUTE_KEYS, "total_rows", duplicate_count, *flags, "attribute_sets"
    )


def compute_journey_coverage(
    ledger_df: DataFrame,
    labelled_df: DataFrame,
    scoring_df: DataFrame,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Summarise each journey's coverage across the ledger, labelled and scoring tables."""
    visible_dbd = F.when(F.col("dbd") >= horizon, F.col("dbd"))
    ledger_stats_df = (
        deduplicate_snapshots(ledger_df, ["dbd"])
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count(visible_dbd).alias("horizon_rows"),
            F.min(visible_dbd).alias("nearest_dbd"),
        )
    )
    source_dfs = [
        ledger_stats_df,
        labelled_df.select(
            *JOURNEY_KEYS, F.col(LABEL_COL).isNotNull().alias("has_label")
        ),
        scoring_df.select(*JOURNEY_KEYS, "route_key").distinct(),
    ]
    return (
        union_by_name(source_dfs)
        .groupBy(*JOURNEY_KEYS)
        .agg(
            (F.count("has_label") > 0).alias("in_labelled"),
            (F.count_if("has_label") > 0).alias("has_label"),
            F.count("route_key").alias("route_keys"),
            *(
                F.max(name).alias(name)
                for name in ("ledger_rows", "horizon_rows", "nearest_dbd")
            ),
        )
        .fillna({"ledger_rows": 0, "horizon_rows": 0})
    )
