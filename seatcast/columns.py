"""Column names and keys shared by all tables.

``doj`` is the travel date, ``doi`` the snapshot date and ``dbd`` the days before departure.
"""

ROUTE_KEYS = ["srcid", "destid"]
JOURNEY_KEYS = [*ROUTE_KEYS, "doj"]
SNAPSHOT_KEYS = [*JOURNEY_KEYS, "doi"]

REGION_COLS = ["srcid_region", "destid_region"]
ATTRIBUTE_COLS = [*REGION_COLS, "srcid_tier", "destid_tier"]

SEATS_COL = "cumsum_seatcount"
SEARCHES_COL = "cumsum_searchcount"
COUNT_COLS = [SEATS_COL, SEARCHES_COL]
LABEL_COL = "final_seatcount"

# Forecasts are made this many days before travel; exclude later snapshots to avoid data leakage.
HORIZON_DAYS = 15
SEED = 42
