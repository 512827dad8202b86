"""Ledger streaming jobs. Results are independent of arrival order, batching and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.columns import (
    COUNT_COLS,
    HORIZON_DAYS,
    JOURNEY_KEYS,
    ROUTE_KEYS,
    SEARCHES_COL,
    SEATS_COL,
    SNAPSHOT_KEYS,
)
from seatcast.functions.dates import week_start
from seatcast.functions.keys import route_name
from seatcast.operators import corrections, curves
from seatcast.plans.corrections import merge_updates, stored_ledger
from seatcast.sources.dataset import Dataset
from seatcast.sources.tables import Outputs
from seatcast.streaming import sinks
from seatcast.streaming.repeats import deduplicate_stream

VELOCITY_COLUMNS = ["seatcount_diff", "searchcount_diff", "seatcount_acceleration"]


def _read_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    df = Dataset(spark, data_dir).stream("booking_ledger")
    return df.where(F.col("dbd") >= HORIZON_DAYS).select(
        *SNAPSHOT_KEYS, "dbd", *COUNT_COLS
    )


def stream_ledger_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each incoming snapshot taken by the forecast horizon to a table, exactly once."""
    derived_cols = {
        "route": route_name(),
        "booking_conversion_rate": curves.conversion(),
        "booking_intensity_per_day": curves.intensity(SEATS_COL),
    }
    df = deduplicate_stream(
        _read_snapshot_stream(spark, data_dir), SNAPSHOT_KEYS
    ).withColumns(derived_cols)
    return sinks.append(df, Outputs(spark, out_dir), "horizon_ledger", every)


def stream_apply_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge incoming corrections into the stored ledger and return the upserted rows."""
    data = Dataset(spark, data_dir)
    out = Outputs(spark, out_dir)
    table = stored_ledger(data, out)
    updates = data.stream("ledger_updates")
    sinks.run_foreach_batch(
        updates, lambda batch: merge_updates(table, batch), out, "ledger", every
    )
    action = (
        F.when(F.col("in_original"), "replaced").otherwise("inserted").alias("action")
    )
    corrected_df = table.read().where(F.col("update_id").isNotNull())
    return corrected_df.select(*corrections.LEDGER_ROW, "update_id", action)


def stream_horizon_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each journey's latest booking position, using one state row per journey."""
    positions_df = (
        _read_snapshot_stream(spark, data_dir)
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.min("doi").alias("first_doi"),
            F.max("doi").alias("last_doi"),
            *(F.max_by(name, "doi").alias(name) for name in ("dbd", *COUNT_COLS)),
            F.max(SEATS_COL).alias("max_seats"),
        )
    )
    return sinks.upsert(
        positions_df, Outputs(spark, out_dir), "horizon_state", JOURNEY_KEYS, every
    )


def stream_curve_velocity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain velocity and acceleration per snapshot, updating them when late data fills a gap.

    The state holds each journey's booking curve, with one point per day on sale. Any update to a
    curve recomputes it in full.
    """

    def compute_velocity(updated_df: DataFrame) -> DataFrame:
        points_df = updated_df.select(*JOURNEY_KEYS, F.inline("curve"))
        return curves.with_measures(points_df, VELOCITY_COLUMNS).select(
            *SNAPSHOT_KEYS, *VELOCITY_COLUMNS
        )

    curve = F.collect_set(F.struct("doi", *COUNT_COLS)).alias("curve")
    state_df = _read_snapshot_stream(spark, data_dir).groupBy(*JOURNEY_KEYS).agg(curve)
    return sinks.upsert(
        state_df,
        Outputs(spark, out_dir),
        "curve_velocity",
        SNAPSHOT_KEYS,
        every,
        compute_velocity,
    )


def stream_origin_week_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain booking statistics per origin and snapshot week.

    Distinct routes are counted with one marker row per route and week, so the aggregation state
    never holds a set of destinations, even for a hub.
    """
    df = _read_snapshot_stream(spark, data_dir).withColumn(
        "week_start", week_start(F.col("doi"))
    )
    route_week_key = [*ROUTE_KEYS, "week_start"]
    markers_df = deduplicate_stream(df.select(*route_week_key), route_week_key)
    weekly_stats_df = (
        deduplicate_stream(df, SNAPSHOT_KEYS)
        .unionByName(markers_df, allowMissingColumns=True)
        .groupBy("srcid", "week_start")
        .agg(
            F.count("doi").alias("snapshots"),
            F.count_if(F.col("doi").isNull()).alias("unique_routes"),
            F.avg(SEATS_COL).alias("seat_mean"),
            F.stddev(SEATS_COL).alias("seat_std"),
            F.max(SEATS_COL).alias("seat_max"),
            F.avg(SEARCHES_COL).alias("search_mean"),
        )
    )
    key = ["srcid", "week_start"]
    return sinks.upsert(
        weekly_stats_df, Outputs(spark, out_dir), "origin_weeks", key, every
    )
