"""DuckDB reference queries for the per-snapshot jobs."""

from seatcast.plans.shared_sql import (
    CURVE_WINDOW,
    IS_HOLIDAY,
    LEAD_BIN,
    SNAPSHOTS,
    each,
)

_KEY = "srcid, destid, doj, doi"
_DIFFS = f"""
{SNAPSHOTS}, steps AS (
  SELECT *, seats - lag(seats) OVER curve AS seatcount_diff,
         searches - lag(searches) OVER curve AS searchcount_diff,
         last_value(seats IGNORE NULLS) OVER curve AS filled_seats,
         last_value(searches IGNORE NULLS) OVER curve AS filled_searches
  FROM snapshots WINDOW {CURVE_WINDOW}
)"""
_RANK_TEMPLATE = """
if({1} IS NULL, NULL, rank() OVER (PARTITION BY {2} ORDER BY {1} NULLS LAST)
                      + (count(*) OVER (PARTITION BY {2}, {1}) - 1) / 2) AS {0}"""
_RANK_SPECS = [
    ("seatcount_rank_in_route_doj", "seats", "srcid, destid, doj"),
    ("searchcount_rank_in_route_doj", "searches", "srcid, destid, doj"),
    ("seatcount_rank_by_route", "seats", "srcid, destid"),
    ("seatcount_rank_by_dbd", "seats", "dbd"),
    ("searchcount_rank_by_dbd", "searches", "dbd"),
]
_ROLLING_TEMPLATE = "if(count({2}) OVER frame = 3, {1}({2}) OVER frame, NULL) AS {0}"
_ROLLING_SPECS = [
    ("seatcount_rolling_mean_3", "avg", "seats"),
    ("seatcount_rolling_std_3", "stddev", "seats"),
    ("seatcount_rolling_max_3", "max", "seats"),
    ("seatcount_rolling_min_3", "min", "seats"),
    ("searchcount_rolling_mean_3", "avg", "searches"),
    ("searchcount_rolling_std_3", "stddev", "searches"),
]

TAGGED_SNAPSHOTS = f"""
WITH {SNAPSHOTS}
SELECT {_KEY}, dbd, cumsum_seatcount, cumsum_searchcount, {LEAD_BIN} AS dbd_bin,
       isodow(doj)::INT AS weekday, month(doj)::INT AS month, week(doj)::INT AS week,
       year(doj)::INT AS year, {IS_HOLIDAY} AS is_holiday
FROM snapshots
"""

VELOCITY = f"""
WITH {_DIFFS}
SELECT {_KEY}, seatcount_diff, searchcount_diff,
       seatcount_diff - lag(seatcount_diff) OVER curve AS seatcount_acceleration,
       searchcount_diff - lag(searchcount_diff) OVER curve AS searchcount_acceleration,
       searchcount_diff / (abs(seatcount_diff) + 1) AS search_seat_diff_ratio,
       seatcount_acceleration / (abs(searchcount_acceleration) + 1) AS booking_search_accel_ratio
FROM steps WINDOW {CURVE_WINDOW}
"""

GROWTH = f"""
WITH {_DIFFS}
SELECT {_KEY},
       (filled_seats - lag(filled_seats) OVER curve) / lag(filled_seats) OVER curve
         AS seatcount_growth_rate,
       (filled_searches - lag(filled_searches) OVER curve) / lag(filled_searches) OVER curve
         AS searchcount_growth_rate,
       seatcount_growth_rate * searchcount_growth_rate AS growth_synergy_score
FROM steps WINDOW {CURVE_WINDOW}
"""

LAGS = f"""
WITH {SNAPSHOTS}
SELECT {_KEY}, {each("lag(seats, {0}) OVER curve AS seatcount_lag{0}", 1, 2, 3)},
       {each("lag(searches, {0}) OVER curve AS searchcount_lag{0}", 1, 2)},
       seatcount_lag1 / (seats + 1) AS seatcount_ratio_prev,
       searchcount_lag1 / (searches + 1) AS searchcount_ratio_prev
FROM snapshots WINDOW {CURVE_WINDOW}
"""

CONVERSION = f"""
WITH {_DIFFS}
SELECT {_KEY}, seats / (1 + searches) AS booking_conversion_rate,
       seats / (dbd + 1) AS booking_intensity_per_day,
       searches / (dbd + 1) AS search_intensity_per_day,
       booking_intensity_per_day * booking_conversion_rate AS efficiency_score,
       (seatcount_diff - lag(seatcount_diff) OVER curve) * booking_conversion_rate AS momentum_score
FROM steps WINDOW {CURVE_WINDOW}
"""

RUNNING_MEANS = f"""
WITH {_DIFFS}
SELECT {_KEY},
       if(seatcount_diff IS NULL, NULL,
          sum(seatcount_diff) OVER curve / (1 + count(searchcount_diff) OVER curve))
         AS seatcount_diff_cummean,
       if(searchcount_diff IS NULL, NULL,
          sum(searchcount_diff) OVER curve / (1 + count(seatcount_diff) OVER curve))
         AS searchcount_diff_cummean
FROM steps WINDOW {CURVE_WINDOW}
"""

SAME_DAY_STATISTICS = f"""
WITH {SNAPSHOTS}
SELECT {_KEY}, avg(seats) OVER peers AS seatcount_mean_by_route_doi,
       stddev(seats) OVER peers AS seatcount_std_by_route_doi,
       median(seats) OVER peers AS seatcount_median_by_route_doi,
       avg(searches) OVER peers AS searchcount_mean_by_route_doi,
       stddev(searches) OVER peers AS searchcount_std_by_route_doi
FROM snapshots WINDOW peers AS (PARTITION BY srcid, destid, doi)
"""

RANKS = f"WITH {SNAPSHOTS} SELECT {_KEY}, {each(_RANK_TEMPLATE, *_RANK_SPECS)} FROM snapshots"

ROLLING_STATISTICS = f"""
WITH {SNAPSHOTS}
SELECT {_KEY}, {each(_ROLLING_TEMPLATE, *_ROLLING_SPECS)},
       seatcount_rolling_std_3 / (seatcount_rolling_mean_3 + 1) AS seatcount_volatility_3,
       searchcount_rolling_std_3 / (searchcount_rolling_mean_3 + 1) AS searchcount_volatility_3
FROM snapshots WINDOW frame AS (PARTITION BY srcid, destid ORDER BY doj, doi ROWS 2 PRECEDING)
"""

ROLLING_QUANTILES = f"""
WITH {SNAPSHOTS}, framed AS (
  SELECT *, if(count(seats) OVER frame = 5, list_sort(list(seats) OVER frame), NULL) AS five
  FROM snapshots WINDOW frame AS (PARTITION BY srcid, destid ORDER BY doj, doi ROWS 4 PRECEDING)
)
SELECT {_KEY}, five[3] AS seatcount_rolling_median_5, five[4] AS seatcount_rolling_q80_5 FROM framed
"""

_FAMILIES = [VELOCITY, GROWTH, LAGS, CONVERSION, RUNNING_MEANS, SAME_DAY_STATISTICS]
_FAMILIES += [ROLLING_STATISTICS, ROLLING_QUANTILES, RANKS]

ALL_MEASURES = f"""
FROM (SELECT DISTINCT {_KEY}, dbd, srcid_region, destid_region, cumsum_seatcount, cumsum_searchcount
      FROM booking_ledger WHERE dbd >= 15)
{each("JOIN ({}) USING (srcid, destid, doj, doi)", *_FAMILIES, joined_by=" ")}
"""
