"""DuckDB reference queries for the feature engineering jobs with their default settings."""

from seatcast.plans.shared_sql import (
    CURVE_WINDOW,
    IS_HOLIDAY,
    JOURNEYS,
    LABELS,
    SNAPSHOTS,
    each,
)

ONE_FEATURE_PER_FAMILY = f"""
WITH {SNAPSHOTS}, {JOURNEYS}, {LABELS}, per_journey AS (
  SELECT srcid, destid, doj, last(seats ORDER BY doi) AS last_seats, avg(step) AS mean_step,
         max(seats) AS peak
  FROM (SELECT *, seats - lag(seats) OVER curve AS step FROM snapshots WINDOW {CURVE_WINDOW}) GROUP BY ALL
), followed AS (
  SELECT *, if(count(peak) OVER week = 7, avg(peak) OVER week, NULL) AS rolled,
         lag(peak) OVER history AS lagged
  FROM per_journey
  WINDOW history AS (PARTITION BY srcid, destid ORDER BY doj), week AS (history ROWS 6 PRECEDING)
)
SELECT srcid, destid, doj, final_seatcount, {IS_HOLIDAY} AS is_holiday,
       (doj - min(doj) OVER (PARTITION BY srcid, destid))::INT AS days_since_route_start,
       last_seats AS trans_cumsum_seatcount_last, mean_step AS trans_seatcount_diff_mean,
       (SELECT median(searches) FROM snapshots s WHERE s.srcid = j.srcid AND s.doj = j.doj)
         AS src_doj_cumsum_searchcount_median,
       (SELECT avg(seats / (1 + searches)) FROM snapshots s
        WHERE s.srcid = j.srcid AND s.destid = j.destid AND isodow(s.doj) = isodow(j.doj))
         AS route_weekday_booking_conversion_rate_mean,
       (SELECT avg(seats) FROM snapshots s
        WHERE s.srcid = j.srcid AND s.destid = j.destid AND dbd < 18)
         AS route_dbd_cumsum_seatcount_mean_dbd_15_18,
       rolled AS cumsum_seatcount_max_7d_mean, lagged AS cumsum_seatcount_max_lag1
FROM journeys j
LEFT JOIN labels USING (srcid, destid, doj) LEFT JOIN followed USING (srcid, destid, doj)
"""

_BLOCK_TEMPLATE = """
SELECT '{0}' AS grain, concat_ws('_', {1}) AS group_key, count(seats) AS count, avg(seats) AS mean,
       stddev(seats) AS std, max(seats) AS max, {2} AS built_in_run
FROM snapshots GROUP BY {1}"""
_BLOCK_SPECS = [
    ("route", "srcid, destid", 1),
    ("src", "srcid", 1),
    ("dest", "destid", 2),
    ("doj", "doj", 2),
    ("trans", "srcid, destid, doj", 2),
]

SEAT_BLOCKS = (
    f"WITH {SNAPSHOTS} {each(_BLOCK_TEMPLATE, *_BLOCK_SPECS, joined_by=' UNION ALL ')}"
)
