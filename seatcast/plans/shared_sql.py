"""DuckDB CTEs and SQL expressions shared by the ``*_sql`` modules."""

SNAPSHOTS = """
snapshots AS (
  SELECT DISTINCT *, cumsum_seatcount AS seats, cumsum_searchcount AS searches
  FROM booking_ledger WHERE dbd >= 15
)"""

JOURNEYS = """
journeys AS (
  SELECT srcid, destid, doj FROM labelled_journeys
  UNION SELECT srcid, destid, doj FROM scoring_journeys
)"""

LABELS = """
labels AS (
  SELECT DISTINCT srcid, destid, doj, final_seatcount
  FROM labelled_journeys WHERE final_seatcount IS NOT NULL
)"""

PREDICTIONS = """
predictions AS (SELECT DISTINCT * FROM member_predictions WHERE isfinite(prediction))"""

LATEST_UPDATES = """
newest AS (
  SELECT * FROM ledger_updates
  QUALIFY row_number() OVER (
    PARTITION BY srcid, destid, doj, doi ORDER BY issued_at DESC, update_id DESC) = 1
)"""

MATRIX_CELLS = """
split_matrix AS (
  SELECT *, CASE WHEN final_seatcount IS NULL THEN 'score' WHEN doj < latest - 120 THEN 'train'
                 WHEN doj < latest - 60 THEN 'val' ELSE 'holdout' END AS split
  FROM (SELECT *, max(doj) FILTER (final_seatcount IS NOT NULL) OVER () AS latest
        FROM stored_matrix)
), cells AS (
  FROM split_matrix UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^f[0-9]+$')))
)"""

Z_SCORES = """
scales AS (
  SELECT feature, count(value) AS n, bool_and(isfinite(value)) AS finite,
         min(value) = max(value) AS flat, avg(value) FILTER (isfinite(value)) AS mean,
         stddev(value) FILTER (isfinite(value)) AS std
  FROM cells GROUP BY feature
), scores AS (
  SELECT row_id, split, final_seatcount AS label, feature,
         CASE WHEN value IS NULL OR n < 2 THEN NULL WHEN NOT finite THEN 'nan'::DOUBLE
              WHEN flat THEN 0 ELSE (value - mean) / (std + 1e-8) END AS z,
         if(isfinite(z), z, 0) AS model_input
  FROM cells JOIN scales USING (feature)
)"""

IS_HOLIDAY = (
    "coalesce(doj IN (SELECT holiday_date FROM holiday_calendar), false)::BIGINT"
)

LEAD_BIN = """
CASE WHEN dbd >= 45 THEN 'dbd_45_plus' WHEN dbd >= 31 THEN 'dbd_31_45'
     WHEN dbd >= 26 THEN 'dbd_26_31' WHEN dbd >= 21 THEN 'dbd_21_26'
     WHEN dbd >= 18 THEN 'dbd_18_21' ELSE 'dbd_15_18' END"""

CURVE_WINDOW = "curve AS (PARTITION BY srcid, destid, doj ORDER BY doi)"


def each(template: str, *items, joined_by: str = ", ") -> str:
    """Format the template with each item and join the results; tuples are unpacked as arguments."""
    return joined_by.join(
        template.format(*item) if isinstance(item, tuple) else template.format(item)
        for item in items
    )
