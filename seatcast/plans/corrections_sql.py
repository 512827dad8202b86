"""DuckDB reference queries for the correction jobs, written as full rebuilds."""

from seatcast.plans.shared_sql import LATEST_UPDATES, each

CORRECTED_LEDGER = f"""
WITH {LATEST_UPDATES}
SELECT srcid, destid, doj, doi, srcid_region, destid_region, srcid_tier, destid_tier,
       cumsum_seatcount, cumsum_searchcount, dbd, update_id
FROM (FROM newest UNION ALL BY NAME
      SELECT DISTINCT * FROM booking_ledger ANTI JOIN newest USING (srcid, destid, doj, doi))
"""

_ROLLING_TEMPLATE = """
if(count(seat_mean) OVER (history ROWS {0} - 1 PRECEDING) = {0},
   avg(seat_mean) OVER (history ROWS {0} - 1 PRECEDING), NULL) AS seat_mean_{0}d_mean"""

SEAT_TRENDS = f"""
SELECT *, lag(seat_mean) OVER history AS seat_mean_lag1, {each(_ROLLING_TEMPLATE, 7, 30)}
FROM (SELECT srcid, destid, doj, count(*) AS snapshots, avg(cumsum_seatcount) AS seat_mean
      FROM ({CORRECTED_LEDGER}) WHERE dbd >= 15 GROUP BY ALL)
WINDOW history AS (PARTITION BY srcid, destid ORDER BY doj)
"""
