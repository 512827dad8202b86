"""Brute-force DuckDB reference queries for the exact nearest-neighbour jobs (small tables only)."""

from seatcast.plans.shared_sql import MATRIX_CELLS, Z_SCORES

CONTEXT_SUMMARIES = f"""
WITH {MATRIX_CELLS}, {Z_SCORES}, points AS (
  SELECT row_id, label, list(model_input ORDER BY feature) AS vector FROM scores GROUP BY ALL
), nearest AS (
  SELECT q.row_id, c.row_id AS other, c.label, list_distance(q.vector, c.vector) AS distance
  FROM points q LEFT JOIN points c ON c.label IS NOT NULL WHERE q.label IS NULL
  QUALIFY row_number() OVER (PARTITION BY q.row_id ORDER BY distance, other) <= 4096
)
SELECT row_id, count(other) AS context_rows,
       first(other ORDER BY distance, other) AS nearest_row_id, min(distance) AS nearest_distance,
       max(distance) AS radius, avg(label) AS context_mean
FROM nearest GROUP BY row_id
"""

HOLDOUT_PREDICTIONS = f"""
WITH {MATRIX_CELLS}, {Z_SCORES}, places AS (
  SELECT feature, row_number() OVER (ORDER BY importance DESC, feature) AS place
  FROM feature_ranking SEMI JOIN scales USING (feature)
), points AS (
  SELECT row_id, split, label, tier, list(model_input ORDER BY place) AS vector
  FROM scores JOIN (SELECT *, unnest([10, 20, 30, 60]) AS tier FROM places) USING (feature)
  WHERE place <= tier GROUP BY ALL
), nearest AS (
  SELECT q.row_id, q.tier, q.label, c.label AS seen, list_distance(q.vector, c.vector) AS distance
  FROM points q LEFT JOIN points c ON c.tier = q.tier AND c.split IN ('train', 'val')
  WHERE q.split = 'holdout'
  QUALIFY row_number() OVER (PARTITION BY q.row_id, q.tier ORDER BY distance, c.row_id) <= 20
)
SELECT row_id, tier, label,
       sum(seen / (distance + 1e-8)) / sum(1 / (distance + 1e-8)) AS prediction,
       avg(prediction) OVER (PARTITION BY row_id) AS ensemble
FROM nearest GROUP BY row_id, tier, label
"""
