"""Tests for the metrics and artifacts that jobs write alongside their results."""

from collections import Counter

import pytest

from seatcast.plans import journeys
from seatcast.sources.tables import Outputs
from seatcast.streaming.ledger_sql import APPLIED_UPDATES


@pytest.fixture
def report(spark, tmp_path):
    def read_metrics(name: str) -> dict:
        metrics = Outputs(spark, tmp_path).document(f"reports/{name}").read()
        assert metrics.pop("reported_at")
        return metrics

    return read_metrics


def test_split_sizes_report_matches_row_counts(spark, awkward_dir, tmp_path, report):
    rows = journeys.temporal_split(spark, awkward_dir, tmp_path).collect()
    assert report("split_sizes") == Counter(row.split for row in rows)
