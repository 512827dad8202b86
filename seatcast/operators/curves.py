"""Booking curves: the snapshots available at the forecast horizon and their 45 measures.

After deduplication, a route has at most one row per pair of travel and snapshot dates. Journey and
route window partitions are therefore bounded by the date range, regardless of network size. The
only cross-route measure, the rank by lead day, uses the distributed ranking in ``ordering`` instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seatcast.columns import (
    COUNT_COLS,
    HORIZON_DAYS,
    JOURNEY_KEYS,
    REGION_COLS,
    ROUTE_KEYS,
    SEARCHES_COL,
    SEATS_COL,
    SNAPSHOT_KEYS,
)
from seatcast.functions.numeric import relative_change
from seatcast.functions.windows import average_rank, last_non_null, cumulative_agg
from seatcast.operators.ordering import with_average_ranks
from seatcast.runtime import (
    materialise,
    repartition_if_needed,
    get_default_partition_count,
    estimate_partition_count,
)


def snapshots(
    ledger_df: DataFrame,
    columns: Sequence[str] = (*COUNT_COLS, "dbd"),
    horizon: int = HORIZON_DAYS,
    by_route: bool = False,
) -> DataFrame:
    """Return the distinct keys and ``columns`` of ledger rows at least ``horizon`` days before travel.

    The result is partitioned by journey or, with ``by_route``, by route with a partition count that
    scales with the ledger. Downstream operations on the same keys then need no further shuffle.
    """
    visible_df = ledger_df.where(F.col("dbd") >= horizon)
    if not by_route:
        return deduplicate_snapshots(visible_df, columns)
    num_partitions = max(
        get_default_partition_count(ledger_df.sparkSession),
        estimate_partition_count(ledger_df.count(), len(columns)),
    )
    return (
        visible_df.select(*JOURNEY_KEYS, "doi", *columns)
        .repartition(num_partitions, *ROUTE_KEYS)
        .distinct()
    )


def deduplicate_snapshots(ledger_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct snapshot keys and ``columns``, partitioned by journey.

    A journey has one snapshot per day on sale. Collecting them into a set removes duplicates before
    the shuffle and, unlike ``distinct``, avoids a second shuffle for windows over a journey.
    """
    curve = F.collect_set(F.struct("doi", *columns)).alias("curve")
    return (
        ledger_df.groupBy(*JOURNEY_KEYS)
        .agg(curve)
        .select(*JOURNEY_KEYS, F.inline("curve"))
    )


def booking_curve_window() -> WindowSpec:
    """Return a window over each journey's snapshots, oldest first."""
    return Window.partitionBy(*JOURNEY_KEYS).orderBy("doi")


def conversion() -> Column:
    """Return seats per search, adding 1 to the denominator to avoid division by zero."""
    return F.col(SEATS_COL) / (1 + F.col(SEARCHES_COL))


def intensity(count_col: str) -> Column:
    """Divide a count by the number of days remaining, including the travel date."""
    return F.col(count_col) / (F.col("dbd") + 1.0)


def _lag(count_col: str, offset: int) -> Column:
    return F.col(f"{count_col}_curve_lag{offset}")


def _velocity(count_col: str) -> Column:
    return F.col(count_col) - _lag(count_col, 1)


def _acceleration(count_col: str) -> Column:
    return F.col(count_col) - 2 * _lag(count_col, 1) + _lag(count_col, 2)


def _relative_change(change: Column, reference: Column) -> Column:
    return change / (F.abs(reference) + 1)


def _growth_rate(count_col: str) -> Column:
    """Return the relative change from the last known count, forward-filling nulls."""
    previous = F.col(f"{count_col}_last_known")
    return relative_change(F.coalesce(count_col, previous), previous)


def _running_mean_diff(count_col: str, paced_by: str) -> Column:
    """Divide cumulative diffs by 1 + the number of ``paced_by`` diffs (intentionally the other count)."""
    diff = _velocity(count_col)
    num_diffs = cumulative_agg(F.count(_velocity(paced_by)), booking_curve_window())
    return F.when(
        diff.isNotNull(),
        cumulative_agg(F.sum(diff), booking_curve_window()) / (num_diffs + 1),
    )


def _same_day_aggregate(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy(*ROUTE_KEYS, "doi"))


def _rolling_stat(
    count_col: str, window_size: int, stat_fn: Callable[..., Column]
) -> Column:
    """Compute a rolling statistic over a route's snapshots, across journeys; null if any count is null."""
    values = [
        F.col(count_col),
        *(F.col(f"{count_col}_route_lag{offset}") for offset in range(1, window_size)),
    ]
    return F.when(sum(values).isNotNull(), stat_fn(*values))


def _mean(a: Column, b: Column, c: Column) -> Column:
    return (a + b + c) / 3


def _std(a: Column, b: Column, c: Column) -> Column:
    """Compute the sample standard deviation from pairwise differences, so equal values give exactly 0."""
    return F.sqrt(sum(diff * diff for diff in (a - b, b - c, a - c)) / 6)


def _volatility(*values: Column) -> Column:
    return _std(*values) / (_mean(*values) + 1)


def _order_statistic(index: int) -> Callable[..., Column]:
    return lambda *values: F.get(F.sort_array(F.array(*values)), index)


# Measures grouped by family. Each name maps to a function that builds its column expression.
VELOCITY_MEASURES = {
    "seatcount_diff": lambda: _velocity(SEATS_COL),
    "searchcount_diff": lambda: _velocity(SEARCHES_COL),
    "seatcount_acceleration": lambda: _acceleration(SEATS_COL),
    "searchcount_acceleration": lambda: _acceleration(SEARCHES_COL),
    "search_seat_diff_ratio": lambda: _relative_change(
        _velocity(SEARCHES_COL), _velocity(SEATS_COL)
    ),
    "booking_search_accel_ratio": lambda: _relative_change(
        _acceleration(SEATS_COL), _acceleration(SEARCHES_COL)
    ),
}
GROWTH_MEASURES = {
    "seatcount_growth_rate": lambda: _growth_rate(SEATS_COL),
    "searchcount_growth_rate": lambda: _growth_rate(SEARCHES_COL),
    "growth_synergy_score": lambda: _growth_rate(SEATS_COL)
    * _growth_rate(SEARCHES_COL),
}
LAG_MEASURES = {
    "seatcount_lag1": lambda: _lag(SEATS_COL, 1),
    "seatcount_lag2": lambda: _lag(SEATS_COL, 2),
    "seatcount_lag3": lambda: _lag(SEATS_COL, 3),
    "searchcount_lag1": lambda: _lag(SEARCHES_COL, 1),
    "searchcount_lag2": lambda: _lag(SEARCHES_COL, 2),
    "seatcount_ratio_prev": lambda: _lag(SEATS_COL, 1) / (F.col(SEATS_COL) + 1),
    "searchcount_ratio_prev": lambda: _lag(SEARCHES_COL, 1) / (F.col(SEARCHES_COL) + 1),
}
CONVERSION_MEASURES = {
    "booking_conversion_rate": conversion,
    "booking_intensity_per_day": lambda: intensity(SEATS_COL),
    "search_intensity_per_day": lambda: intensity(SEARCHES_COL),
    "efficiency_score": lambda: intensity(SEATS_COL) * conversion(),
    "momentum_score": lambda: _acceleration(SEATS_COL) * conversion(),
}
RUNNING_MEAN_MEASURES = {
    "seatcount_diff_cummean": lambda: _running_mean_diff(
        SEATS_COL, paced_by=SEARCHES_COL
    ),
    "searchcount_diff_cummean": lambda: _running_mean_diff(
        SEARCHES_COL, paced_by=SEATS_COL
    ),
}
JOURNEY_RANKS = {
    "seatcount_rank_in_route_doj": lambda: average_rank(F.col(SEATS_COL), JOURNEY_KEYS),
    "searchcount_rank_in_route_doj": lambda: average_rank(
        F.col(SEARCHES_COL), JOURNEY_KEYS
    ),
}
ROUTE_RANKS = {
    "seatcount_rank_by_route": lambda: average_rank(F.col(SEATS_COL), ROUTE_KEYS)
}
SAME_DAY_MEASURES = {
    "seatcount_mean_by_route_doi": lambda: _same_day_aggregate(F.avg(SEATS_COL)),
    "seatcount_std_by_route_doi": lambda: _same_day_aggregate(F.stddev(SEATS_COL)),
    "seatcount_median_by_route_doi": lambda: _same_day_aggregate(F.median(SEATS_COL)),
    "searchcount_mean_by_route_doi": lambda: _same_day_aggregate(F.avg(SEARCHES_COL)),
    "searchcount_std_by_route_doi": lambda: _same_day_aggregate(F.stddev(SEARCHES_COL)),
}
ROLLING_MEASURES = {
    "seatcount_rolling_mean_3": lambda: _rolling_stat(SEATS_COL, 3, _mean),
    "seatcount_rolling_std_3": lambda: _rolling_stat(SEATS_COL, 3, _std),
    "seatcount_rolling_max_3": lambda: _rolling_stat(SEATS_COL, 3, F.greatest),
    "seatcount_rolling_min_3": lambda: _rolling_stat(SEATS_COL, 3, F.least),
    "searchcount_rolling_mean_3": lambda: _rolling_stat(SEARCHES_COL, 3, _mean),
    "searchcount_rolling_std_3": lambda: _rolling_stat(SEARCHES_COL, 3, _std),
    "seatcount_volatility_3": lambda: _rolling_stat(SEATS_COL, 3, _volatility),
    "searchcount_volatility_3": lambda: _rolling_stat(SEARCHES_COL, 3, _volatility),
}
ROLLING_QUANTILES = {
    "seatcount_rolling_median_5": lambda: _rolling_stat(
        SEATS_COL, 5, _order_statistic(2)
    ),
    "seatcount_rolling_q80_5": lambda: _rolling_stat(SEATS_COL, 5, _order_statistic(3)),
}
# These map to the count column to rank across all snapshots with the same lead day.
LEAD_DAY_RANKS = {
    "seatcount_rank_by_dbd": SEATS_COL,
    "searchcount_rank_by_dbd": SEARCHES_COL,
}

_CURVE_WINDOW_MEASURES = (
    VELOCITY_MEASURES
    | GROWTH_MEASURES
    | LAG_MEASURES
    | CONVERSION_MEASURES
    | RUNNING_MEAN_MEASURES
)
_ROUTE_WINDOW_MEASURES = ROLLING_MEASURES | ROLLING_QUANTILES
RANK_MEASURES = [*JOURNEY_RANKS, *ROUTE_RANKS, *LEAD_DAY_RANKS]
MEASURES = [
    *COUNT_COLS,
    *_CURVE_WINDOW_MEASURES,
    *SAME_DAY_MEASURES,
    *_ROUTE_WINDOW_MEASURES,
    *RANK_MEASURES,
]

# Lead day thresholds; a journey's snapshots are counted on both sides of each.
LEAD_THRESHOLDS = (18, 21, 28, 35)
SNAPSHOT_COUNT_COLUMNS = [
    f"bookings_{side}_{days}d"
    for side in ("within", "after")
    for days in LEAD_THRESHOLDS
]


def with_measures(
    snapshots_df: DataFrame,
    measures: Sequence[str] = tuple(MEASURES),
    num_partitions: int = 1,
) -> DataFrame:
    """Add the named measures to snapshots, repartitioning to ``num_partitions`` if needed.

    All windows share one shuffle. Families that need their own sort are computed first, while rows
    are narrow, and lag-based measures share one set of lag columns.
    """
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"Unknown measures: {sorted(unknown)}")
    output_cols = [
        *snapshots_df.columns,
        *(name for name in measures if name not in COUNT_COLS),
    ]
    count_cols = [
        count_col for count_col in COUNT_COLS if count_col in snapshots_df.columns
    ]

    def filter_requested(family: dict) -> dict:
        return {
            name: definition for name, definition in family.items() if name in measures
        }

    def add_measures(df: DataFrame, family: dict) -> DataFrame:
        return df.withColumns(
            {
                name: build_expr()
                for name, build_expr in filter_requested(family).items()
            }
        )

    if filter_requested(LEAD_DAY_RANKS):
        snapshots_df = with_average_ranks(
            materialise(snapshots_df), ["dbd"], filter_requested(LEAD_DAY_RANKS)
        )
    if filter_requested(ROUTE_RANKS | SAME_DAY_MEASURES | _ROUTE_WINDOW_MEASURES):
        snapshots_df = repartition_if_needed(
            snapshots_df.repartition(*ROUTE_KEYS), num_partitions, *ROUTE_KEYS
        )
    elif filter_requested(JOURNEY_RANKS | _CURVE_WINDOW_MEASURES):
        snapshots_df = repartition_if_needed(
            snapshots_df, num_partitions, *JOURNEY_KEYS
        )
    snapshots_df = add_measures(
        snapshots_df, ROUTE_RANKS | JOURNEY_RANKS | SAME_DAY_MEASURES
    )
    if filter_requested(_ROUTE_WINDOW_MEASURES):
        route_window = Window.partitionBy(*ROUTE_KEYS).orderBy("doj", "doi")
        snapshots_df = snapshots_df.withColumns(
            _lag_columns(count_cols, "route", route_window, 4)
        )
    if filter_requested(_CURVE_WINDOW_MEASURES):
        curve_window = booking_curve_window()
        last_known = {
            f"{count_col}_last_known": last_non_null(F.col(count_col), curve_window, 1)
            for count_col in count_cols
        }
        snapshots_df = add_measures(
            snapshots_df.withColumns(
                _lag_columns(count_cols, "curve", curve_window, 3) | last_known
            ),
            _CURVE_WINDOW_MEASURES,
        )
    return add_measures(snapshots_df, _ROUTE_WINDOW_MEASURES).select(*output_cols)


def _lag_columns(
    count_cols: list[str], scope: str, window: WindowSpec, max_lag: int
) -> dict[str, Column]:
    return {
        f"{count_col}_{scope}_lag{offset}": F.lag(count_col, offset).over(window)
        for count_col in count_cols
        for offset in range(1, max_lag + 1)
    }


def enrich_snapshots(
    ledger_df: DataFrame,
    measures: Sequence[str] = tuple(MEASURES),
    attributes: Sequence[str] = tuple(REGION_COLS),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Build the input table for profiles: each snapshot's key, lead day, attributes and measures."""
    snapshots_df = snapshots(ledger_df, [*attributes, *COUNT_COLS, "dbd"], horizon)
    num_partitions = estimate_partition_count(ledger_df.count(), len(measures))
    return with_measures(snapshots_df, measures, num_partitions).select(
        *SNAPSHOT_KEYS, "dbd", *attributes, *measures
    )


def count_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Compute ``SNAPSHOT_COUNT_COLUMNS`` per journey; thresholds are inclusive on both sides."""
    dbd = F.col("dbd")
    conditions = [dbd <= days for days in LEAD_THRESHOLDS] + [
        dbd >= days for days in LEAD_THRESHOLDS
    ]
    count_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in zip(SNAPSHOT_COUNT_COLUMNS, conditions)
    ]
    return snapshots_df.groupBy(*JOURNEY_KEYS).agg(*count_exprs)


def latest_with_seats(column: str, condition: Column | None = None) -> Column:
    """Aggregate ``column`` to its value in the latest snapshot with a seat count that meets ``condition``."""
    is_eligible = (
        F.col(SEATS_COL).isNotNull()
        if condition is None
        else condition & F.col(SEATS_COL).isNotNull()
    )
    return F.max_by(column, F.when(is_eligible, F.col("doi")))


def compute_horizon_positions(snapshots_df: DataFrame) -> DataFrame:
    """Return each journey's latest booking position and mean booking velocity."""
    measures_df = with_measures(
        snapshots_df, ["seatcount_diff", "booking_conversion_rate"]
    )
    return measures_df.groupBy(*JOURNEY_KEYS).agg(
        latest_with_seats("dbd").alias("horizon_dbd"),
        latest_with_seats(SEATS_COL).alias("horizon_seats"),
        latest_with_seats(SEARCHES_COL).alias("horizon_searches"),
        latest_with_seats("booking_conversion_rate").alias("conversion"),
        F.avg("seatcount_diff").alias("mean_velocity"),
    )
