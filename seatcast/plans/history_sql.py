"""DuckDB reference queries for the route history jobs."""

from seatcast.plans.shared_sql import CURVE_WINDOW, JOURNEYS, SNAPSHOTS, each

_SERIES = f"""
{SNAPSHOTS}, per_journey AS (
  SELECT srcid, destid, doj, measure, avg(x) AS mean, stddev(x) AS std, min(x) AS min,
         max(x) AS max, median(x) AS median
  FROM snapshots UNPIVOT INCLUDE NULLS (x FOR measure IN (cumsum_seatcount, cumsum_searchcount))
  GROUP BY ALL
), series AS (
  FROM per_journey UNPIVOT INCLUDE NULLS (value FOR stat IN (mean, std, min, max, median))
)"""
_HISTORY_WINDOW = "PARTITION BY srcid, destid, measure, stat ORDER BY doj"
_ROLLING_TEMPLATE = f"""
SELECT * EXCLUDE (value), {{0}} AS window_size,
       if(count(value) OVER frame = {{0}}, avg(value) OVER frame, NULL) AS rolling_mean,
       if(count(value) OVER frame = {{0}}, stddev(value) OVER frame, NULL) AS rolling_std,
       if(count(value) OVER frame = {{0}}, max(value) OVER frame, NULL) AS rolling_max,
       if(count(value) OVER frame = {{0}}, min(value) OVER frame, NULL) AS rolling_min
FROM series WINDOW frame AS ({_HISTORY_WINDOW} ROWS {{0}} - 1 PRECEDING)"""
_PCT_CHANGE_TEMPLATE = (
    "(value - lag(value, {0}) OVER history) / lag(value, {0}) OVER history AS pct{0}"
)

ROLLING_BANK = f"""
WITH {_SERIES}
{each(_ROLLING_TEMPLATE, 2, 3, 5, 7, 10, 14, 21, 30, 60, 90, 180, joined_by=" UNION ALL ")}
"""

LAG_BANK = f"""
WITH {_SERIES}
SELECT *, {each("lag(value, {0}) OVER history AS lag{0}", *range(1, 11))}
FROM series WINDOW history AS ({_HISTORY_WINDOW})
"""

CHANGE_BANK = f"""
WITH {_SERIES}, filled AS (
  SELECT * REPLACE (last_value(value IGNORE NULLS) OVER ({_HISTORY_WINDOW}) AS value)
  FROM series WHERE stat IN ('mean', 'std', 'min')
)
SELECT * EXCLUDE (value), {each(_PCT_CHANGE_TEMPLATE, *range(1, 11))} FROM filled WINDOW history AS ({_HISTORY_WINDOW})
"""

RECENT_PACE = f"""
WITH {SNAPSHOTS}, {JOURNEYS}, speeds AS (
  SELECT srcid, destid, doj, avg(step) AS mean_velocity
  FROM (SELECT *, seats - lag(seats) OVER curve AS step FROM snapshots WINDOW {CURVE_WINDOW}) GROUP BY ALL
), positions AS (
  SELECT srcid, destid, doj, dbd AS horizon_dbd, seats AS horizon_seats,
         seats / (1 + searches) AS conversion
  FROM snapshots WHERE seats IS NOT NULL
  QUALIFY doi = max(doi) OVER (PARTITION BY srcid, destid, doj)
)
SELECT *, horizon_seats / nullif(recent_mean, 0) AS pace
FROM (FROM journeys LEFT JOIN positions USING (srcid, destid, doj)
      LEFT JOIN speeds USING (srcid, destid, doj)) j,
     (SELECT if(count(*) = 7, avg(seats), NULL) AS recent_mean
      FROM (SELECT p.horizon_seats AS seats FROM positions p
            WHERE p.srcid = j.srcid AND p.destid = j.destid AND p.doj < j.doj
            ORDER BY p.doj DESC LIMIT 7))
"""
