"""DuckDB reference queries for the audit jobs."""

from seatcast.plans.shared_sql import JOURNEYS

LEDGER_FAULTS = """
WITH counted AS (SELECT *, count(*) AS copies FROM booking_ledger GROUP BY ALL),
compared AS (
  SELECT *, cumsum_seatcount < lag(cumsum_seatcount IGNORE NULLS) OVER curve AS seats_fell,
         cumsum_searchcount < lag(cumsum_searchcount IGNORE NULLS) OVER curve AS searches_fell
  FROM counted WINDOW curve AS (PARTITION BY srcid, destid, doj ORDER BY doi)
)
SELECT srcid, destid, sum(copies)::BIGINT AS total_rows, total_rows - count(*) AS repeated_rows,
       count(DISTINCT doj) AS journeys,
       count(*) FILTER (cumsum_seatcount + cumsum_searchcount IS NULL) AS null_count_rows,
       count(*) FILTER (dbd <> doj - doi) AS dbd_mismatches,
       count(*) FILTER (seats_fell) AS seat_drops, count(*) FILTER (searches_fell) AS search_drops,
       count(DISTINCT (srcid_region, destid_region, srcid_tier, destid_tier)) AS attribute_sets
FROM compared GROUP BY srcid, destid
"""

JOURNEY_COVERAGE = f"""
WITH {JOURNEYS}, booked AS (
  SELECT srcid, destid, doj, count(*) AS n, count(*) FILTER (dbd >= 15) AS visible,
         min(dbd) FILTER (dbd >= 15) AS nearest_dbd
  FROM (SELECT DISTINCT * FROM booking_ledger) GROUP BY ALL
), keyed AS (
  SELECT srcid, destid, doj, count(DISTINCT route_key) AS keys FROM scoring_journeys GROUP BY ALL
)
SELECT srcid, destid, doj, listed IS NOT NULL AS in_labelled,
       final_seatcount IS NOT NULL AS has_label, coalesce(keys, 0) AS route_keys,
       coalesce(n, 0) AS ledger_rows, coalesce(visible, 0) AS horizon_rows, nearest_dbd
FROM (FROM journeys UNION SELECT srcid, destid, doj FROM booked)
LEFT JOIN booked USING (srcid, destid, doj)
LEFT JOIN keyed USING (srcid, destid, doj)
LEFT JOIN (SELECT DISTINCT *, true AS listed FROM labelled_journeys) USING (srcid, destid, doj)
"""
