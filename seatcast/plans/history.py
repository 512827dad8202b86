"""Jobs that compute rolling, lag and change features over each route's journey history."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from seatcast.columns import COUNT_COLS, JOURNEY_KEYS, ROUTE_KEYS
from seatcast.functions.arrays import explode_literal_rows
from seatcast.functions.numeric import relative_change
from seatcast.functions.windows import last_non_null
from seatcast.operators import curves, history
from seatcast.sources.dataset import Dataset

AGGREGATES = {
    "mean": F.avg,
    "std": F.stddev,
    "min": F.min,
    "max": F.max,
    "median": F.median,
}
SERIES_SCHEMA = "index int, measure string, stat string"


def _aggregate_per_journey(
    spark: SparkSession, data_dir: str, stats: Sequence[str]
) -> DataFrame:
    """Aggregate snapshots per journey into a ``values`` array: seat stats, then search stats."""
    snapshots_df = curves.snapshots(Dataset(spark, data_dir).ledger, COUNT_COLS)
    values = F.array(
        *(AGGREGATES[stat](measure) for measure, stat in product(COUNT_COLS, stats))
    )
    return (
        snapshots_df.groupBy(*JOURNEY_KEYS)
        .agg(values.alias("values"))
        .repartition(*ROUTE_KEYS)
    )


def _build_series(
    spark: SparkSession, data_dir: str, stats: Sequence[str]
) -> DataFrame:
    series_specs = [
        (index, *spec) for index, spec in enumerate(product(COUNT_COLS, stats))
    ]
    df = _aggregate_per_journey(spark, data_dir, stats).select(
        "*", explode_literal_rows(SERIES_SCHEMA, series_specs)
    )
    return df.select(
        *JOURNEY_KEYS, "measure", "stat", F.get("values", "index").alias("value")
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*ROUTE_KEYS, "measure", "stat").orderBy("doj")


def history_rolling_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling aggregates of booking statistics over a route's last 2 to 180 journeys."""
    series_indices = range(len(COUNT_COLS) * len(history.TRACKED))
    feature_specs = list(product(series_indices, history.ROLLING_STEPS))
    rolling_df = history.bank(
        _aggregate_per_journey(spark, data_dir, history.TRACKED), feature_specs
    )
    window_specs = product(COUNT_COLS, history.TRACKED, history.WINDOWS)
    indexed_specs = [(index, *spec) for index, spec in enumerate(window_specs)]
    rolling_cols = [
        F.get("values", F.col("index") * len(history.SUMMARIES) + offset).alias(
            f"rolling_{name}"
        )
        for offset, name in enumerate(history.SUMMARIES)
    ]
    exploded_df = rolling_df.select(
        "*", explode_literal_rows(f"{SERIES_SCHEMA}, window_size int", indexed_specs)
    )
    return exploded_df.select(
        *JOURNEY_KEYS, "measure", "stat", "window_size", *rolling_cols
    )


def history_lag_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged booking statistics from the previous ten journeys on each route."""
    lag_cols = {
        f"lag{offset}": F.lag("value", offset).over(_series_window())
        for offset in history.SHIFTS
    }
    return _build_series(spark, data_dir, history.TRACKED).withColumns(lag_cols)


def history_change_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statistic's relative change from each of the route's previous ten journeys."""
    value = F.col("value")
    change_cols = {
        f"pct{offset}": relative_change(
            value, F.lag(value, offset).over(_series_window())
        )
        for offset in history.SHIFTS
    }
    series_df = _build_series(spark, data_dir, history.TRACKED_FOR_CHANGE)
    forward_filled_df = series_df.withColumn(
        "value", last_non_null(value, _series_window())
    )
    return forward_filled_df.withColumns(change_cols).drop("value")


def journey_vs_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each journey's bookings at the forecast horizon with its route's previous seven."""
    dataset = Dataset(spark, data_dir)
    positions_df = curves.compute_horizon_positions(curves.snapshots(dataset.ledger))
    return history.with_recent_pace(
        dataset.journeys, positions_df.drop("horizon_searches")
    )
