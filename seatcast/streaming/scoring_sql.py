"""DuckDB reference query for the error monitor's output after all labels are processed."""

from seatcast.plans.shared_sql import LABELS, PREDICTIONS

WEEKLY_ERRORS = f"""
WITH {LABELS}, {PREDICTIONS}
SELECT experiment, phase, date_trunc('week', doj)::DATE AS week_start, count(*) AS journeys,
       avg(prediction - final_seatcount) AS bias,
       sqrt(avg((prediction - final_seatcount) ** 2)) AS rmse, rmse > 600 AS alert
FROM predictions JOIN labels USING (srcid, destid, doj) GROUP BY experiment, phase, week_start
"""
