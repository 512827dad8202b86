"""Additive pickup forecast: seats booked so far plus the route's average remaining bookings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.columns import JOURNEY_KEYS, LABEL_COL, ROUTE_KEYS, SEATS_COL
from seatcast.functions.numeric import rms
from seatcast.operators.curves import latest_with_seats
from seatcast.operators.journeys import Periods


def backtest(
    ledger_df: DataFrame, labels_df: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute holdout RMSE at each horizon for the pickup forecast and a mean-label baseline.

    The forecast falls back to the mean label when a journey has no bookings or its route has no
    history. All horizons are computed in one pass over the ledger, which needs no deduplication.
    """
    label = F.col(LABEL_COL)
    is_history = F.col("doj") < Periods.of(labels_df).start(1)
    mean_label = F.lit(labels_df.where(is_history).agg(F.avg(label)).first()[0]).cast(
        "double"
    )
    booked_seats_df = (
        ledger_df.where(F.col("dbd") >= min(horizons))
        .groupBy(*JOURNEY_KEYS)
        .agg(
            *(
                latest_with_seats(SEATS_COL, F.col("dbd") >= horizon).alias(
                    f"seen_{horizon}"
                )
                for horizon in horizons
            )
        )
    )

    def pickup_forecast(horizon: int):
        booked_seats = F.col(f"seen_{horizon}")
        return booked_seats + F.avg(F.when(is_history, label - booked_seats)).over(
            Window.partitionBy(*ROUTE_KEYS)
        )

    def horizon_metrics(horizon: int):
        forecast = F.col(f"rule_{horizon}")
        return F.struct(
            F.lit(horizon).alias("horizon"),
            F.count("*").alias("journeys"),
            F.count_if(forecast.isNull()).alias("fallbacks"),
            rms(F.coalesce(forecast, mean_label) - label).alias("rmse"),
            rms(mean_label - label).alias("mean_label_rmse"),
        )

    return (
        labels_df.join(booked_seats_df, JOURNEY_KEYS, "left")
        .withColumns(
            {f"rule_{horizon}": pickup_forecast(horizon) for horizon in horizons}
        )
        .where(~is_history)
        .agg(F.array(*map(horizon_metrics, horizons)).alias("scores"))
        .select(F.inline("scores"))
    )
