"""DuckDB reference queries for the ensemble jobs."""

from seatcast.plans.shared_sql import IS_HOLIDAY, LABELS, PREDICTIONS

_AVERAGES = f"""
{LABELS}, {PREDICTIONS}, roster AS (
  SELECT experiment, stage, weight, count(*) OVER (PARTITION BY stage) AS size FROM experiments
), averages AS (
  SELECT stage, phase, srcid, destid, doj, count(*)::INT AS members, count(*) = size AS complete,
         if(complete, avg(prediction), NULL) AS mean_prediction,
         if(complete, sum(coalesce(weight, 1 / size) * prediction), NULL) AS weighted_prediction
  FROM predictions JOIN roster USING (experiment) GROUP BY stage, phase, srcid, destid, doj, size
), scored AS (
  SELECT *, mean_prediction - final_seatcount AS error
  FROM averages JOIN labels USING (srcid, destid, doj) WHERE complete
)"""
_SCORES = """
count(*) FILTER (phase = 'val') AS val_rows, count(*) FILTER (phase = 'holdout') AS holdout_rows,
sqrt(avg((prediction - final_seatcount) ** 2) FILTER (phase = 'val')) AS val_rmse,
sqrt(avg((prediction - final_seatcount) ** 2) FILTER (phase = 'holdout')) AS holdout_rmse"""
_RANKING_RMSE = "if(stage = 'trees', val_rmse, holdout_rmse)"
_RANK_IN_STAGE = f"row_number() OVER (PARTITION BY stage ORDER BY {_RANKING_RMSE} NULLS LAST, experiment)"

LEADERBOARD = f"""
WITH {LABELS}, {PREDICTIONS}, scores AS (
  SELECT experiment, stage, model_type, feature_config,
         coalesce(len(features), 0)::INT AS feature_count, {_SCORES}
  FROM experiments
  LEFT JOIN (FROM predictions JOIN labels USING (srcid, destid, doj)) USING (experiment)
  GROUP BY ALL
)
SELECT *, ({_RANK_IN_STAGE})::INT AS place FROM scores
"""

ACCURACY_GATE = f"""
WITH {LABELS}, errors AS (
  SELECT *, if(phase = 'holdout' AND isfinite(prediction), prediction - final_seatcount, NULL) AS e
  FROM (SELECT DISTINCT * FROM member_predictions) LEFT JOIN labels USING (srcid, destid, doj)
)
SELECT experiment, count(e) AS scored_rows,
       count(*) FILTER (phase = 'holdout') - count(e) AS skipped_rows,
       sqrt(avg(e * e)) AS holdout_rmse, coalesce(holdout_rmse <= 600, false) AS passed
FROM errors GROUP BY experiment
"""

STAGE_AVERAGES = f"WITH {_AVERAGES} FROM averages"

AVERAGE_AGAINST_BEST = f"""
WITH {_AVERAGES}, scores AS (
  SELECT stage, experiment, {_SCORES},
         sqrt(avg(error ** 2) FILTER (phase = 'val')) AS ensemble_val_rmse,
         sqrt(avg(error ** 2) FILTER (phase = 'holdout')) AS ensemble_holdout_rmse
  FROM roster
  LEFT JOIN (FROM predictions JOIN scored USING (phase, srcid, destid, doj))
  USING (stage, experiment)
  GROUP BY ALL
)
SELECT stage, val_rows AS val_journeys, holdout_rows AS holdout_journeys, ensemble_val_rmse,
       ensemble_holdout_rmse, if({_RANKING_RMSE} IS NULL, NULL, experiment) AS best_experiment,
       val_rmse AS best_val_rmse, holdout_rmse AS best_holdout_rmse
FROM scores QUALIFY {_RANK_IN_STAGE} = 1
"""

MEAN_GAIN_SHARES = """
WITH members AS (FROM experiments WHERE stage = 'trees'), shares AS (
  SELECT experiment, entry.feature, sum(if(entry.gain > 0, entry.gain, 0)) AS gain,
         gain / nullif(sum(gain) OVER (PARTITION BY experiment), 0) AS share
  FROM (SELECT experiment, unnest(features) AS entry FROM members)
  WHERE entry.feature IS NOT NULL GROUP BY experiment, entry.feature
)
SELECT feature, count(*)::INT AS members,
       coalesce(sum(share), 0) / (SELECT count(*) FROM members) AS importance
FROM shares GROUP BY feature
"""

PUBLISHED_FORECASTS = f"""
WITH {_AVERAGES}, keyed AS (
  SELECT DISTINCT stage, route_key, mean_prediction, floor(mean_prediction) + 0.5 AS half
  FROM averages JOIN scoring_journeys USING (srcid, destid, doj) WHERE complete AND phase = 'score'
)
SELECT stage, route_key, mean_prediction,
       round_even(greatest(if(abs(mean_prediction - half) <= 1e-9, half, mean_prediction), 0), 0)
         ::BIGINT AS final_seatcount
FROM keyed
"""

MEMBER_AGREEMENT = f"""
WITH {PREDICTIONS}
SELECT a.experiment AS experiment_a, b.experiment AS experiment_b, count(*) AS journeys,
       sqrt(avg((a.prediction - b.prediction) ** 2)) AS rmse,
       nullif(corr(a.prediction, b.prediction), 'nan'::DOUBLE) AS pearson
FROM predictions a JOIN predictions b USING (phase, srcid, destid, doj)
WHERE phase = 'holdout' AND a.experiment < b.experiment GROUP BY ALL
"""

ERRORS_BY_SEGMENT = f"""
WITH {_AVERAGES}, segments AS (
  SELECT error, 0::BIGINT AS "all", srcid, isodow(doj) AS weekday, {IS_HOLIDAY} AS is_holiday
  FROM scored WHERE stage = 'trees' AND phase = 'holdout'
)
SELECT dimension, segment, count(*) AS journeys, avg(error) AS bias, sqrt(avg(error ** 2)) AS rmse
FROM segments UNPIVOT (segment FOR dimension IN ("all", srcid, weekday, is_holiday)) GROUP BY ALL
"""

BLEND_SWEEP = f"""
WITH {_AVERAGES}, blends AS (
  SELECT phase, t.final_seatcount AS label, greatest(t.mean_prediction, 0) AS trees,
         greatest(c.mean_prediction, 0) AS context, unnest(range(0, 101, 5))::INT AS tree_percent
  FROM scored t JOIN scored c USING (phase, srcid, destid, doj)
  WHERE t.stage = 'trees' AND c.stage = 'context' AND phase IN ('val', 'holdout')
)
SELECT phase, tree_percent, count(*) AS journeys,
       sqrt(avg(((tree_percent * trees + (100 - tree_percent) * context) / 100 - label) ** 2))
         AS rmse
FROM blends GROUP BY ALL
"""

PICKUP_ERRORS = f"""
WITH {LABELS}, seen AS (
  SELECT *, (SELECT arg_max(cumsum_seatcount, doi) FROM booking_ledger b
             WHERE b.srcid = j.srcid AND b.destid = j.destid AND b.doj = j.doj
               AND dbd >= horizon AND cumsum_seatcount IS NOT NULL) AS seats
  FROM (SELECT *, doj < (SELECT max(doj) FROM labels) - 60 AS past,
               unnest([15, 18, 21, 28, 35]) AS horizon FROM labels) j
), forecasts AS (
  SELECT *, avg(final_seatcount) FILTER (past) OVER (PARTITION BY horizon) AS fallback,
         seats + avg(final_seatcount - seats) FILTER (past)
                   OVER (PARTITION BY horizon, srcid, destid) AS rule
  FROM seen
)
SELECT horizon, count(*) AS journeys, count(*) - count(rule) AS fallbacks,
       sqrt(avg((coalesce(rule, fallback) - final_seatcount) ** 2)) AS rmse,
       sqrt(avg((fallback - final_seatcount) ** 2)) AS mean_label_rmse
FROM forecasts WHERE NOT past GROUP BY horizon
"""
