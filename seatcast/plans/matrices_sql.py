"""DuckDB SQL reference queries for the feature matrix and ranking jobs."""

from seatcast.operators.rankings import DENY_LIST
from seatcast.plans.shared_sql import MATRIX_CELLS, Z_SCORES, each

_RANKED = """
ranked AS (
  SELECT (row_number() OVER (ORDER BY importance DESC, feature))::INT AS rank, feature, importance
  FROM feature_ranking
)"""
_NON_FEATURE_COLUMNS = "'doj', 'route', 'final_seatcount', 'srcid', 'destid', 'year'"

BEST_FEATURES = f"WITH {_RANKED} FROM ranked WHERE rank <= 6000"

FEATURE_TIERS = f"""
WITH {_RANKED}, offered AS (SELECT *, unnest([1000, 2000, 3000, 6000]) AS tier FROM ranked)
SELECT 'context' AS stage, tier, feature,
       (row_number() OVER (PARTITION BY tier ORDER BY rank))::INT AS position
FROM offered WHERE feature NOT IN ({_NON_FEATURE_COLUMNS}) QUALIFY position <= tier
UNION ALL
SELECT 'trees', tier, feature, (row_number() OVER (PARTITION BY tier ORDER BY rank))::INT
FROM offered
WHERE rank <= tier AND feature NOT IN ({_NON_FEATURE_COLUMNS}, 'day_of_year', 'week', {each("'{}'", *DENY_LIST)})
"""

PROJECTED_MATRIX = f"""
WITH {_RANKED}, {MATRIX_CELLS}
SELECT row_id, doj, srcid || '_' || destid AS route, final_seatcount, srcid, destid,
       list(feature ORDER BY rank) AS feature_names, list(value ORDER BY rank) AS feature_values
FROM cells JOIN ranked USING (feature) WHERE rank <= 1000 GROUP BY ALL
"""

MODEL_INPUTS = f"""
WITH {MATRIX_CELLS}
SELECT row_id, split, final_seatcount AS label,
       list(CASE WHEN isfinite(value) THEN value WHEN isinf(value) THEN sign(value) * 1e6 ELSE 0 END
            ORDER BY feature) AS features,
       (count(*) - count(*) FILTER (isfinite(value)))::INT AS replaced
FROM cells GROUP BY ALL
"""

STANDARD_SCORES = f"""
WITH {MATRIX_CELLS}, {Z_SCORES} SELECT row_id, feature, z, model_input FROM scores
"""

KEYED_ROWS = """
SELECT row_id, doj, srcid, destid, route_key
FROM stored_matrix LEFT JOIN scoring_journeys USING (doj, srcid, destid)
WHERE final_seatcount IS NULL
"""

FEATURE_SHIFTS = f"""
WITH {MATRIX_CELLS}, levels AS (
  SELECT feature, split, count(*) AS n, avg(value) AS mean, stddev(value) AS std,
         nullif(corr(value, final_seatcount), 'nan'::DOUBLE) AS r
  FROM cells WHERE isfinite(value) GROUP BY ALL
)
SELECT feature, coalesce(t.n, 0) AS train_count, coalesce(v.n, 0) AS val_count,
       t.mean AS train_mean, v.mean AS val_mean, (v.mean - t.mean) / nullif(t.std, 0) AS shift,
       t.r AS train_corr, v.r AS val_corr
FROM (SELECT DISTINCT feature FROM cells)
LEFT JOIN (FROM levels WHERE split = 'train') t USING (feature)
LEFT JOIN (FROM levels WHERE split = 'val') v USING (feature)
"""
