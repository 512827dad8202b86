"""Compare every job that has a SQL equivalent against DuckDB, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from seatcast.plans import (
    audits,
    audits_sql,
    history,
    history_sql,
    journeys,
    journeys_sql,
    matrices,
    matrices_sql,
)
from seatcast.streaming import ledger, ledger_sql, scoring, scoring_sql
from tests.support import assert_same_rows, run_sql

SQL_EQUIVALENTS = {
    audits.ledger_audit: audits_sql.LEDGER_FAULTS,
    audits.journey_coverage_audit: audits_sql.JOURNEY_COVERAGE,
    journeys.stack_journeys: journeys_sql.STACKED_JOURNEYS,
    journeys.category_codes: journeys_sql.CATEGORY_CODES,
    journeys.journey_route_attributes: journeys_sql.ROUTE_ATTRIBUTES,
    journeys.temporal_split: journeys_sql.TIME_SPLITS,
    journeys.holiday_features: journeys_sql.HOLIDAY_CLOSENESS,
    journeys.calendar_parts_cycles: journeys_sql.CALENDAR_PARTS,
    journeys.calendar_interactions: journeys_sql.CALENDAR_PRODUCTS,
    journeys.route_timeline: journeys_sql.ROUTE_TIMELINE,
    journeys.category_seasonality: journeys_sql.CATEGORY_SEASONS,
    history.history_rolling_bank: history_sql.ROLLING_BANK,
    history.history_lag_bank: history_sql.LAG_BANK,
    history.history_change_bank: history_sql.CHANGE_BANK,
    history.journey_vs_recent_history: history_sql.RECENT_PACE,
    matrices.keep_best_features: matrices_sql.BEST_FEATURES,
    matrices.feature_tiers: matrices_sql.FEATURE_TIERS,
    matrices.matrix_project_store: matrices_sql.PROJECTED_MATRIX,
    matrices.matrix_model_inputs: matrices_sql.MODEL_INPUTS,
    matrices.matrix_zscore: matrices_sql.STANDARD_SCORES,
    matrices.recover_route_keys: matrices_sql.KEYED_ROWS,
    matrices.feature_shift_screen: matrices_sql.FEATURE_SHIFTS,
    ledger.stream_ledger_ingest: ledger_sql.HORIZON_LEDGER,
    ledger.stream_apply_updates: ledger_sql.APPLIED_UPDATES,
    ledger.stream_horizon_state: ledger_sql.HORIZON_POSITIONS,
    ledger.stream_curve_velocity: ledger_sql.CURVE_SPEEDS,
    ledger.stream_origin_week_profile: ledger_sql.ORIGIN_WEEKS,
    scoring.stream_error_monitor: scoring_sql.WEEKLY_ERRORS,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. Small jobs mostly wait, so they run concurrently."""

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("job", SQL_EQUIVALENTS, ids=lambda job: job.__name__)
def test_job_matches_sql(results, request, job, tables):
    expected = run_sql(request.getfixturevalue(tables), SQL_EQUIVALENTS[job])
    assert_same_rows(results[job, tables].result(), expected)
