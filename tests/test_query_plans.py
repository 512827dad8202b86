"""Tests for the physical plan properties that jobs depend on at scale."""

import re

import pytest

from seatcast.plans import history, journeys


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job) -> str:
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_partitionings(plan: str) -> list[str]:
    return re.findall(r"Arguments: (\w+partitioning|SinglePartition)", plan)


@pytest.mark.parametrize(
    "job, count",
    [
        (history.history_rolling_bank, 2),
        (history.history_change_bank, 2),
    ],
)
def test_windows_and_aggregates_share_shuffles(plan_of, job, count):
    assert get_shuffle_partitionings(plan_of(job)) == ["hashpartitioning"] * count


@pytest.mark.parametrize("job", [journeys.holiday_features])
def test_lookups_avoid_cross_joins_single_partitions_and_python_udfs(plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow", plan_of(job)
    )
