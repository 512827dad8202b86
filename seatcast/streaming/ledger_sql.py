"""DuckDB reference queries for the ledger streams' output after all input is processed."""

from seatcast.plans.curves_sql import VELOCITY
from seatcast.plans.shared_sql import LATEST_UPDATES, SNAPSHOTS

HORIZON_LEDGER = f"""
WITH {SNAPSHOTS}
SELECT srcid, destid, doj, doi, dbd, cumsum_seatcount, cumsum_searchcount,
       srcid || '_' || destid AS route, seats / (1 + searches) AS booking_conversion_rate,
       seats / (dbd + 1) AS booking_intensity_per_day
FROM snapshots
"""

APPLIED_UPDATES = f"""
WITH {LATEST_UPDATES}
SELECT srcid, destid, doj, doi, srcid_region, destid_region, srcid_tier, destid_tier,
       cumsum_seatcount, cumsum_searchcount, dbd, update_id, coalesce(action, 'inserted') AS action
FROM newest
LEFT JOIN (SELECT DISTINCT srcid, destid, doj, doi, 'replaced' AS action FROM booking_ledger)
USING (srcid, destid, doj, doi)
"""

HORIZON_POSITIONS = f"""
WITH {SNAPSHOTS}
SELECT srcid, destid, doj, min(doi) OVER journey AS first_doi, max(doi) OVER journey AS last_doi,
       dbd, cumsum_seatcount, cumsum_searchcount, max(seats) OVER journey AS max_seats
FROM snapshots WINDOW journey AS (PARTITION BY srcid, destid, doj) QUALIFY doi = last_doi
"""

CURVE_SPEEDS = f"""
SELECT srcid, destid, doj, doi, seatcount_diff, searchcount_diff, seatcount_acceleration
FROM ({VELOCITY})
"""

ORIGIN_WEEKS = f"""
WITH {SNAPSHOTS}
SELECT srcid, date_trunc('week', doi)::DATE AS week_start, count(*) AS snapshots,
       count(DISTINCT destid) AS unique_routes, avg(seats) AS seat_mean, stddev(seats) AS seat_std,
       max(seats) AS seat_max, avg(searches) AS search_mean
FROM snapshots GROUP BY ALL
"""
