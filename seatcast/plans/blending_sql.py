"""DuckDB reference queries for the blending jobs."""

from seatcast.plans.shared_sql import each

_PAIRS = """
pairs AS (
  SELECT route_key, x.final_seatcount AS a, y.final_seatcount AS b, 0.75e0 * a AS a_weighted,
         0.25e0 * b AS b_weighted, a_weighted + b_weighted AS blend,
         greatest(round_even(blend, 0), 0) AS published
  FROM forecast_a x JOIN forecast_b y USING (route_key)
)"""
_RANK_TEMPLATE = "rank() OVER (ORDER BY {0}) + (count(*) OVER (PARTITION BY {0}) - 1) / 2 AS rank_{0}"
_SERIES_TEMPLATE = """
SELECT '{0}' AS series, count(*) AS count, min({0})::DOUBLE AS min, max({0})::DOUBLE AS max,
       avg({0}) AS mean, stddev({0}) AS std
FROM pairs"""

BLEND = (
    f"WITH {_PAIRS} SELECT route_key, published::BIGINT AS final_seatcount FROM pairs"
)

_KEY_COUNTS = """
SELECT route_key, (SELECT count(*) FROM forecast_a f WHERE f.route_key = k.route_key) AS rows_a,
       (SELECT count(*) FROM forecast_b f WHERE f.route_key = k.route_key) AS rows_b,
       route_key IN (SELECT route_key FROM scoring_journeys) AS required
FROM (SELECT route_key FROM forecast_a UNION SELECT route_key FROM forecast_b
      UNION SELECT route_key FROM scoring_journeys) k
"""
KEY_PROBLEMS = f"""
SELECT *, CASE WHEN rows_a + rows_b = 0 THEN 'missing_both' WHEN rows_a = 0 THEN 'missing_a'
               WHEN rows_b = 0 THEN 'missing_b' ELSE 'repeated' END AS problem
FROM ({_KEY_COUNTS}) WHERE route_key IS NOT NULL AND NOT (rows_a = 1 AND rows_b = 1)
"""

AGREEMENT = f"""
WITH {_PAIRS}
SELECT count(*) AS pairs, sqrt(avg((a - b) ** 2)) AS rmse,
       nullif(corr(a, b), 'nan'::DOUBLE) AS pearson,
       nullif(corr(rank_a, rank_b), 'nan'::DOUBLE) AS spearman
FROM (SELECT *, {each(_RANK_TEMPLATE, "a", "b")} FROM pairs)
"""

SERIES_SUMMARY = f"""
WITH {_PAIRS}
{each(_SERIES_TEMPLATE, "a", "b", "a_weighted", "b_weighted", "blend", "published", joined_by=" UNION ALL ")}
"""

PREVIEW = f"""
WITH {_PAIRS}
SELECT (row_number() OVER (ORDER BY route_key, a, b))::INT AS position, route_key, a, b,
       round_even(blend, 0)::BIGINT AS blend
FROM pairs QUALIFY position <= 10
"""
