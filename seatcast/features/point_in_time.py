"""A compact point-in-time feature matrix that uses no data after each journey's forecast horizon.

The catalogue's coarse profiles and ranks use snapshots of later journeys. These features do not,
so a backtest on them is free of look-ahead bias.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.columns import HORIZON_DAYS, JOURNEY_KEYS, SEATS_COL
from seatcast.features.matrix import Matrix
from seatcast.operators import curves, history, lookups, seasons
from seatcast.runtime import cached, materialise


def build_point_in_time_matrix(
    ledger: DataFrame,
    journeys: DataFrame,
    calendar: DataFrame,
    horizon: int = HORIZON_DAYS,
) -> Matrix:
    """Build point-in-time features for distinct journeys.

    Covers the booking position at the horizon, recent pace, route and origin profiles and holidays.
    """
    with cached(curves.snapshots(ledger, horizon=horizon, by_route=True)) as snapshots:
        # Populate the cache first, or the three steps that read it concurrently each compute it.
        snapshots.count()
        known_snapshots = snapshots.where(F.datediff("doj", "doi") >= horizon)
        df = lookups.with_known_profiles(journeys, snapshots, SEATS_COL, horizon)
        df = history.with_recent_pace(
            df, curves.compute_horizon_positions(known_snapshots)
        )
        df = seasons.with_holidays(df, calendar).withColumn("day", F.dayofmonth("doj"))
        # Snapshot counts increase monotonically, so they would act as a proxy for the date.
        df = df.drop("route_count", "src_count").withColumn(
            "row_id", F.xxhash64(*JOURNEY_KEYS)
        )
        return Matrix.from_columns(materialise(df))
