"""Calendar, holiday and route timeline features derived from a journey's travel date."""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.columns import ROUTE_KEYS
from seatcast.functions import dates

MAX_HOLIDAY_DISTANCE_DAYS = 365
NEARBY_DAYS = 3

# Interaction features, each mapped to the columns it multiplies.
CALENDAR_INTERACTIONS = {
    "day_of_year_squared": ["day_of_year"] * 2,
    "day_of_year_cubed": ["day_of_year"] * 3,
    "week_squared": ["week"] * 2,
    "month_squared": ["month"] * 2,
    "month_weekday_interaction": ["month", "weekday"],
    "quarter_week_interaction": ["quarter", "week"],
    "month_weekday_seasonal_interaction": ["month_sin", "weekday_sin"],
    "month_weekday_seasonal_interaction_cos": ["month_cos", "weekday_cos"],
    "week_day_seasonal_interaction": ["week_sin", "day_sin"],
}
HOLIDAY_INTERACTIONS = {
    "holiday_weekday_interaction": ["is_holiday", "weekday"],
    "holiday_month_interaction": ["is_holiday", "month"],
    "holiday_quarter_interaction": ["is_holiday", "quarter"],
    "upcoming_holiday_weekday": ["holidays_next_3_days", "weekday"],
}
CATEGORY_INTERACTIONS = {
    "src_region_month_seasonal": ["srcid_region_encoded", "month_sin"],
    "dest_region_month_seasonal": ["destid_region_encoded", "month_cos"],
    "src_tier_weekday_seasonal": ["srcid_tier_encoded", "weekday_sin"],
}
# Year progress features, each mapped to (date part column, periods per year).
PROGRESS_FEATURES = {
    "year_progress": ("day_of_year", 365),
    "week_progress": ("week", 52),
}
# Default holiday feature values for dates with no holiday within MAX_HOLIDAY_DISTANCE_DAYS.
HOLIDAY_DEFAULTS = {
    "is_holiday": 0,
    "days_to_next_holiday": MAX_HOLIDAY_DISTANCE_DAYS,
    "days_to_prev_holiday": MAX_HOLIDAY_DISTANCE_DAYS,
    "holidays_next_3_days": 0,
    "holidays_prev_3_days": 0,
}

CALENDAR_FEATURES = [
    *dates.DATE_PARTS,
    *dates.CYCLICAL_COLS,
    *CALENDAR_INTERACTIONS,
    *PROGRESS_FEATURES,
]
HOLIDAY_FEATURES = [*HOLIDAY_DEFAULTS, *HOLIDAY_INTERACTIONS]
TIMELINE_FEATURES = [
    "days_since_route_start",
    "days_until_route_end",
    "days_since_route_start_sqrt",
    "days_until_route_end_sqrt",
    "route_timeline_position",
]


def _interaction_columns(interactions: dict[str, list[str]]) -> dict[str, Column]:
    return {
        name: reduce(mul, map(F.col, columns)) for name, columns in interactions.items()
    }


def _holiday_dates(calendar_df: DataFrame) -> DataFrame:
    """Return the distinct non-null holiday dates.

    There is at most one row per day, so any table keyed by these dates is safe to broadcast.
    """
    return calendar_df.select("holiday_date").dropna().distinct()


def with_calendar(journeys_df: DataFrame) -> DataFrame:
    """Add ``CALENDAR_FEATURES``."""
    doj = F.col("doj")
    progress_cols = {
        name: F.col(part) / per_year
        for name, (part, per_year) in PROGRESS_FEATURES.items()
    }
    date_parts_df = journeys_df.withColumns(
        {**dates.parts(doj), **dates.encode_cyclical_features(doj)}
    )
    return date_parts_df.withColumns(
        {**_interaction_columns(CALENDAR_INTERACTIONS), **progress_cols}
    )


def with_holiday_flag(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add ``is_holiday``: 1 if the travel date is in the holiday calendar, else 0."""
    flags_df = _holiday_dates(calendar_df).select(
        F.col("holiday_date").alias("doj"), F.lit(1).cast("long").alias("is_holiday")
    )
    return df.join(F.broadcast(flags_df), "doj", "left").fillna({"is_holiday": 0})


def with_holidays(journeys_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add ``HOLIDAY_FEATURES``, computed once per date and broadcast-joined to the journeys.

    Holiday distances and nearby holiday counts exclude the travel date itself.
    """
    days_ahead = F.col("ahead")
    offsets = F.explode(
        F.sequence(F.lit(-MAX_HOLIDAY_DISTANCE_DAYS), F.lit(MAX_HOLIDAY_DISTANCE_DAYS))
    )
    holiday_features_df = (
        _holiday_dates(calendar_df)
        .select("holiday_date", offsets.alias("ahead"))
        .groupBy(F.date_sub("holiday_date", days_ahead).alias("doj"))
        .agg(
            F.count_if(days_ahead == 0).alias("is_holiday"),
            F.min(F.when(days_ahead > 0, days_ahead))
            .cast("long")
            .alias("days_to_next_holiday"),
            F.min(F.when(days_ahead < 0, -days_ahead))
            .cast("long")
            .alias("days_to_prev_holiday"),
            F.count_if(days_ahead.between(1, NEARBY_DAYS)).alias(
                "holidays_next_3_days"
            ),
            F.count_if(days_ahead.between(-NEARBY_DAYS, -1)).alias(
                "holidays_prev_3_days"
            ),
        )
    )
    return (
        journeys_df.join(F.broadcast(holiday_features_df), "doj", "left")
        .fillna(HOLIDAY_DEFAULTS)
        .withColumn("weekday", dates.weekday(F.col("doj")))
        .withColumns({"month": F.month("doj"), "quarter": F.quarter("doj")})
        .withColumns(_interaction_columns(HOLIDAY_INTERACTIONS))
    )


def with_timeline(journeys_df: DataFrame) -> DataFrame:
    """Add ``TIMELINE_FEATURES`` to deduplicated journeys (at most one row per route and day)."""
    route_window = Window.partitionBy(*ROUTE_KEYS)
    days_since = F.datediff("doj", F.min("doj").over(route_window))
    days_until = F.datediff(F.max("doj").over(route_window), "doj")
    exprs = [
        days_since,
        days_until,
        F.sqrt(days_since),
        F.sqrt(days_until),
        days_since / (days_since + days_until + 1),
    ]
    return journeys_df.withColumns(dict(zip(TIMELINE_FEATURES, exprs)))


def with_category_interactions(journeys_df: DataFrame) -> DataFrame:
    """Add ``CATEGORY_INTERACTIONS``. The input must already have the encoded category columns."""
    cyclical_df = journeys_df.withColumns(dates.encode_cyclical_features(F.col("doj")))
    return cyclical_df.withColumns(_interaction_columns(CATEGORY_INTERACTIONS))
