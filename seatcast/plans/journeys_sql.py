"""DuckDB SQL reference queries for the journey jobs."""

from seatcast.plans.shared_sql import JOURNEYS, LABELS, each

_VOCABULARY = """
vocabulary AS (
  SELECT kind, value, (row_number() OVER (PARTITION BY kind ORDER BY value) - 1)::INT AS code
  FROM (SELECT 'region' AS kind, srcid_region AS value FROM booking_ledger
        UNION SELECT 'tier', srcid_tier FROM booking_ledger)
  WHERE value IS NOT NULL
)"""
_CODE_TEMPLATE = "(SELECT code FROM vocabulary WHERE kind = '{1}' AND value = {0}_{1}) AS {0}_{1}_encoded"
_ENDPOINT_ATTRIBUTES = [
    ("srcid", "region"),
    ("destid", "region"),
    ("srcid", "tier"),
    ("destid", "tier"),
]
_CYCLICAL_ENCODINGS = each(
    "sin(2 * 3.14159e0 * {0} / {1}) AS {0}_sin, cos(2 * 3.14159e0 * {0} / {1}) AS {0}_cos",
    *{"day": 31, "month": 12, "weekday": 7, "week": 52}.items(),
)

STACKED_JOURNEYS = """
SELECT doj, srcid, destid, final_seatcount, srcid || '_' || destid AS route, 0 AS is_test
FROM labelled_journeys
UNION ALL SELECT doj, srcid, destid, NULL, srcid || '_' || destid, 1 FROM scoring_journeys
"""

TIME_SPLITS = f"""
WITH {LABELS}
SELECT * EXCLUDE (latest),
       CASE WHEN doj < latest - 120 THEN 'train' WHEN doj < latest - 60 THEN 'val'
            ELSE 'holdout' END AS split,
       split <> 'holdout' AS in_refit, latest - 120 AS val_start, latest - 60 AS holdout_start
FROM (SELECT *, max(doj) OVER () AS latest FROM labels)
"""

CATEGORY_CODES = f"""
WITH {_VOCABULARY}
SELECT kind, value, code, code IS NULL AS unseen
FROM vocabulary
FULL JOIN (SELECT 'region' AS kind, destid_region AS value FROM booking_ledger
           UNION SELECT 'tier', destid_tier FROM booking_ledger) USING (kind, value)
WHERE value IS NOT NULL
"""

ROUTE_ATTRIBUTES = f"""
WITH {JOURNEYS}, {_VOCABULARY}
FROM journeys
LEFT JOIN (SELECT DISTINCT srcid, destid, {each(_CODE_TEMPLATE, *_ENDPOINT_ATTRIBUTES)} FROM booking_ledger)
USING (srcid, destid)
"""

CATEGORY_SEASONS = f"""
WITH {JOURNEYS}, {_VOCABULARY}
SELECT *, srcid_region_encoded * sin(2 * 3.14159e0 * month(doj) / 12) AS src_region_month_seasonal,
       destid_region_encoded * cos(2 * 3.14159e0 * month(doj) / 12) AS dest_region_month_seasonal,
       srcid_tier_encoded * sin(2 * 3.14159e0 * isodow(doj) / 7) AS src_tier_weekday_seasonal
FROM journeys
LEFT JOIN (SELECT DISTINCT srcid, destid, {each(_CODE_TEMPLATE, *_ENDPOINT_ATTRIBUTES[:3])} FROM booking_ledger)
USING (srcid, destid)
"""

HOLIDAY_CLOSENESS = f"""
WITH {JOURNEYS}, gaps AS (
  SELECT DISTINCT srcid, destid, doj, holiday_date - doj AS gap
  FROM journeys LEFT JOIN holiday_calendar ON holiday_date BETWEEN doj - 365 AND doj + 365
)
SELECT srcid, destid, doj, count(*) FILTER (gap = 0) AS is_holiday,
       coalesce(min(gap) FILTER (gap > 0), 365) AS days_to_next_holiday,
       coalesce(min(-gap) FILTER (gap < 0), 365) AS days_to_prev_holiday,
       count(*) FILTER (gap BETWEEN 1 AND 3) AS holidays_next_3_days,
       count(*) FILTER (gap BETWEEN -3 AND -1) AS holidays_prev_3_days,
       is_holiday * isodow(doj) AS holiday_weekday_interaction,
       is_holiday * month(doj) AS holiday_month_interaction,
       is_holiday * quarter(doj) AS holiday_quarter_interaction,
       holidays_next_3_days * isodow(doj) AS upcoming_holiday_weekday
FROM gaps GROUP BY srcid, destid, doj
"""

CALENDAR_PARTS = f"""
WITH {JOURNEYS}, parts AS (
  SELECT *, isodow(doj)::INT AS weekday, month(doj)::INT AS month, day(doj)::INT AS day,
         quarter(doj)::INT AS quarter, week(doj)::INT AS week, dayofyear(doj)::INT AS day_of_year,
         year(doj)::INT AS year
  FROM journeys
)
SELECT *, {_CYCLICAL_ENCODINGS} FROM parts
"""

CALENDAR_PRODUCTS = f"""
SELECT srcid, destid, doj, (day_of_year ** 2)::INT AS day_of_year_squared,
       (day_of_year ** 3)::INT AS day_of_year_cubed, week * week AS week_squared,
       month * month AS month_squared, month * weekday AS month_weekday_interaction,
       quarter * week AS quarter_week_interaction,
       month_sin * weekday_sin AS month_weekday_seasonal_interaction,
       month_cos * weekday_cos AS month_weekday_seasonal_interaction_cos,
       week_sin * day_sin AS week_day_seasonal_interaction,
       day_of_year / 365 AS year_progress, week / 52 AS week_progress
FROM ({CALENDAR_PARTS})
"""

ROUTE_TIMELINE = f"""
WITH {JOURNEYS}, spans AS (
  SELECT *, (doj - min(doj) OVER route)::INT AS since, (max(doj) OVER route - doj)::INT AS until
  FROM journeys WINDOW route AS (PARTITION BY srcid, destid)
)
SELECT srcid, destid, doj, since AS days_since_route_start, until AS days_until_route_end,
       sqrt(since) AS days_since_route_start_sqrt, sqrt(until) AS days_until_route_end_sqrt,
       since / (since + until + 1) AS route_timeline_position
FROM spans
"""
