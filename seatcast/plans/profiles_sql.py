"""DuckDB SQL reference queries for the exact profile jobs."""

from seatcast.functions.keys import LEAD_BIN_NAMES
from seatcast.plans.curves_sql import GROWTH
from seatcast.plans.shared_sql import (
    CURVE_WINDOW,
    IS_HOLIDAY,
    JOURNEYS,
    LEAD_BIN,
    SNAPSHOTS,
    each,
)

_PERIODS = f"""
strftime(doj, '%Y%m%d')::INT AS day_number, month(doj) AS month, isodow(doj) AS weekday,
{IS_HOLIDAY} AS is_holiday, year(doj) * 100 + week(doj) AS year_week,
year(doj) * 100 + month(doj) AS year_month"""
_QUANTILE_TEMPLATE = "list_sort(list(value))[floor((count(value) - 1) * {0} / 100 + 0.5)::INT + 1] AS q{0}"
_STATISTICS = f"""
count(value) AS count, coalesce(sum(value), 0) AS sum, avg(value) AS mean, stddev(value) AS std,
min(value) AS min, max(value) AS max, median(value) AS median,
first(value ORDER BY doj, srcid, destid, doi) AS first,
last(value ORDER BY doj, srcid, destid, doi) AS last, {each(_QUANTILE_TEMPLATE, 2, 5, 20, 80, 95, 98)}"""
_UNIQUE_ROUTES = "count(DISTINCT (srcid, destid)) AS unique_routes"


def _unpivot_measures_sql(*derived_measures: str) -> str:
    return f"""{SNAPSHOTS}, measured AS (
  SELECT *, {_PERIODS}, {LEAD_BIN} AS dbd_bin, seats / (1 + searches) AS booking_conversion_rate,
         seats - lag(seats) OVER curve AS seatcount_diff,
         searches - lag(searches) OVER curve AS searchcount_diff,
         seatcount_diff - (lag(seats) OVER curve - lag(seats, 2) OVER curve)
           AS seatcount_acceleration
  FROM snapshots WINDOW {CURVE_WINDOW}
), long AS (
  FROM measured UNPIVOT INCLUDE NULLS
    (value FOR measure IN (cumsum_seatcount, cumsum_searchcount, {", ".join(derived_measures)}))
)"""


def _union_grains_sql(**slot_by_grain: str) -> str:
    select_template = "SELECT '{}' AS grain, {}::INT AS slot, * FROM long"
    return each(select_template, *slot_by_grain.items(), joined_by=" UNION ALL ")


_ROUTE_GRAINS = _union_grains_sql(
    route="0",
    route_month="month",
    route_weekday="weekday",
    route_is_holiday="is_holiday",
    route_year_week="year_week",
    route_year_month="year_month",
)
_CITY_GRAINS = _union_grains_sql(
    src="0",
    src_doj="day_number",
    source_month="month",
    source_weekday="weekday",
    dest="0",
    dest_doj="day_number",
    dest_month="month",
    dest_weekday="weekday",
)
_REGION_GRAINS = _union_grains_sql(
    src_dest_region="0",
    src_dest_region_is_holiday="is_holiday",
    src_dest_region_doj="day_number",
    src_dest_region_year_week="year_week",
    src_dest_region_year_month="year_month",
)

JOURNEY_PROFILES = f"""
WITH {_unpivot_measures_sql("seatcount_diff", "searchcount_diff", "booking_conversion_rate")}
SELECT srcid, destid, doj, measure, {_STATISTICS} FROM long GROUP BY ALL
"""

ROUTE_PROFILES = f"""
WITH {_unpivot_measures_sql("booking_conversion_rate")}
SELECT grain, srcid, destid, slot, measure, {_STATISTICS} FROM ({_ROUTE_GRAINS}) GROUP BY ALL
"""

LEAD_BIN_PROFILES = f"""
WITH {_unpivot_measures_sql("booking_conversion_rate")}
SELECT srcid, destid, dbd_bin, measure, {_STATISTICS} FROM long GROUP BY ALL
"""

CITY_PROFILES = f"""
WITH {_unpivot_measures_sql("booking_conversion_rate")}
SELECT grain, if(grain LIKE 'dest%', destid, srcid) AS city, slot, measure, {_UNIQUE_ROUTES}, {_STATISTICS}
FROM ({_CITY_GRAINS}) GROUP BY ALL
"""

REGION_PROFILES = f"""
WITH {_unpivot_measures_sql("booking_conversion_rate")}
SELECT grain, srcid_region, destid_region, slot, measure, {_UNIQUE_ROUTES}, {_STATISTICS}
FROM ({_REGION_GRAINS}) WHERE srcid_region IS NOT NULL AND destid_region IS NOT NULL GROUP BY ALL
"""

TRAVEL_DATE_PROFILES = f"""
WITH {_unpivot_measures_sql("seatcount_diff", "seatcount_acceleration")}
SELECT doj, measure, {_UNIQUE_ROUTES}, {_STATISTICS} FROM long GROUP BY ALL
"""

SNAPSHOT_COUNTS = f"""
WITH {SNAPSHOTS}
SELECT srcid, destid, doj,
       {each("count(*) FILTER (dbd <= {0}) AS bookings_within_{0}d", 18, 21, 28, 35)},
       {each("count(*) FILTER (dbd >= {0}) AS bookings_after_{0}d", 18, 21, 28, 35)}
FROM snapshots GROUP BY ALL
"""

GROWTH_PROFILES = f"""
SELECT srcid, destid, doj, count(g) AS count, count(*) FILTER (isnan(g)) AS nan_count,
       count(*) FILTER (isinf(g)) AS inf_count, coalesce(sum(g), 0) AS sum,
       sum(g) / count(g) AS mean, min(g) AS min,
       coalesce(max(g) FILTER (NOT isnan(g)), max(g)) AS max,
       avg(g) FILTER (isfinite(g)) AS finite_mean
FROM (SELECT *, seatcount_growth_rate AS g FROM ({GROWTH})) GROUP BY ALL
"""

_GRAIN_KEYS = {
    "route": "srcid, destid",
    "src": "srcid",
    "dest": "destid",
    "doj": "doj",
    "trans": "srcid, destid, doj",
    "src_dest_region": "srcid_region, destid_region",
    "src_dest_region_is_holiday": "srcid_region, destid_region, is_holiday",
    "src_dest_region_doj": "srcid_region, destid_region, doj",
    "src_dest_region_year_week": "srcid_region, destid_region, year_week",
    "src_dest_region_year_month": "srcid_region, destid_region, year_month",
    "route_year_week": "srcid, destid, year_week",
    "src_doj": "srcid, doj",
    "dest_doj": "destid, doj",
    "route_month": "srcid, destid, month",
    "route_weekday": "srcid, destid, weekday",
    "route_is_holiday": "srcid, destid, is_holiday",
    "source_month": "srcid, month",
    "dest_month": "destid, month",
    "source_weekday": "srcid, weekday",
    "dest_weekday": "destid, weekday",
    "route_year_month": "srcid, destid, year_month",
}
_GRAIN_JOIN_TEMPLATE = """
LEFT JOIN (SELECT {1}, avg(seats) AS {0}_cumsum_seatcount_mean FROM dated GROUP BY ALL)
USING ({1})"""

GRAIN_MEANS = f"""
WITH {SNAPSHOTS}, {JOURNEYS}, dated AS (SELECT *, {_PERIODS} FROM snapshots), located AS (
  SELECT *, {_PERIODS} FROM journeys
  LEFT JOIN (SELECT DISTINCT srcid, destid, srcid_region, destid_region FROM booking_ledger)
  USING (srcid, destid)
)
SELECT * EXCLUDE (day_number, month, weekday, is_holiday, year_week, year_month)
FROM (FROM located {each(_GRAIN_JOIN_TEMPLATE, *_GRAIN_KEYS.items(), joined_by="")})
"""

_BIN_JOIN_TEMPLATE = """
LEFT JOIN (SELECT srcid, destid, count(seats) AS route_dbd_cumsum_seatcount_count_{0},
                  avg(seats) AS route_dbd_cumsum_seatcount_mean_{0},
                  max(seats) AS route_dbd_cumsum_seatcount_max_{0}
           FROM binned WHERE dbd_bin = '{0}' GROUP BY ALL) USING (srcid, destid)"""

LEAD_BIN_COLUMNS = f"""
WITH {SNAPSHOTS}, {JOURNEYS}, binned AS (SELECT *, {LEAD_BIN} AS dbd_bin FROM snapshots)
FROM journeys {each(_BIN_JOIN_TEMPLATE, *LEAD_BIN_NAMES, joined_by="")}
"""

_KNOWN_STATS_TEMPLATE = """
(SELECT count(seats) AS {0}_count, avg(seats) AS {0}_mean, stddev(seats) AS {0}_std,
        max(seats) AS {0}_max
 FROM snapshots s WHERE s.doi <= j.doj - 15 AND s.srcid = j.srcid {1})"""

KNOWN_AT_HORIZON = f"""
WITH {SNAPSHOTS}, {JOURNEYS}
FROM journeys j, {each(_KNOWN_STATS_TEMPLATE, ("route", "AND s.destid = j.destid"), ("src", ""))}
"""

_KNOWN_VALUES_TEMPLATE = """
SELECT j.srcid, j.destid, j.doj, '{0}' AS grain, measure, sorted
FROM asking j LEFT JOIN (
  SELECT {1}, cutoff, measure, list_sort(list(value)) AS sorted
  FROM (SELECT DISTINCT {1}, cutoff FROM asking) JOIN long USING ({1})
  WHERE doi <= cutoff AND value IS NOT NULL GROUP BY ALL
) USING ({1}, cutoff, measure)"""
_NEAREST_RANK_TEMPLATE = "sorted[floor((count - 1) * {0} / 100 + 0.5)::INT + 1] AS q{0}"

QUANTILES_AT_HORIZON = f"""
WITH {_unpivot_measures_sql("booking_conversion_rate")}, {JOURNEYS}, last_of_day AS (
  SELECT srcid, destid, doi, srcid_region, destid_region FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY srcid, destid, doi ORDER BY doj DESC) = 1
), asking AS (
  SELECT j.*, srcid_region, destid_region,
         unnest(['cumsum_seatcount', 'cumsum_searchcount', 'booking_conversion_rate']) AS measure
  FROM (SELECT *, {_PERIODS}, doj - 15 AS cutoff FROM journeys) j
  ASOF LEFT JOIN last_of_day s ON s.srcid = j.srcid AND s.destid = j.destid AND s.doi <= j.cutoff
)
SELECT srcid, destid, doj, grain, measure, coalesce(len(sorted), 0) AS count,
       (sorted[(count + 1) // 2] + sorted[count // 2 + 1]) / 2 AS median,
       {each(_NEAREST_RANK_TEMPLATE, 2, 5, 20, 80, 95, 98)}
FROM ({each(_KNOWN_VALUES_TEMPLATE, *_GRAIN_KEYS.items(), joined_by=" UNION ALL ")})
"""
