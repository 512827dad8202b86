"""Tests for job resource usage: shuffles, broadcasts, disk usage and per-task input size."""

import re
import time
from pathlib import Path

import pytest

from seatcast import runtime
from seatcast.operators import curves
from seatcast.sources.dataset import Dataset
from tests.support import assert_same_rows

HISTORY_FEATURES = ["cumsum_seatcount_max_7d_mean", "cumsum_seatcount_max_lag1"]


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*")
    }


def assert_shuffle_files_are_cleaned_up(spark) -> None:
    files_before = list_shuffle_files(spark)
    df = runtime.materialise(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - files_before and df.count() == 1000


def test_shuffle_files_are_removed_after_write(spark):
    original_setting = spark.conf.get(runtime._SHUFFLE_CLEANUP_KEY)
    with runtime.passing_shuffles(spark):
        assert_shuffle_files_are_cleaned_up(spark)
    assert spark.conf.get(runtime._SHUFFLE_CLEANUP_KEY) == original_setting


def assert_windows_are_batched(ledger, feature: str, monkeypatch) -> None:
    expected = curves.enrich_snapshots(ledger, [feature])
    monkeypatch.setattr(runtime, "SORTED_VALUES", ledger.count())
    actual = curves.enrich_snapshots(ledger, [feature])
    assert actual.rdd.getNumPartitions() == 1 + runtime.KEY_VALUES
    assert_same_rows(actual, expected)


def test_route_window_partitions_scale_with_ledger_size(
    spark, awkward_dir, monkeypatch
):
    ledger = Dataset(spark, awkward_dir).ledger
    assert_windows_are_batched(ledger, "seatcount_rolling_mean_3", monkeypatch)


def test_curve_window_partitions_scale_with_ledger_size(
    spark, awkward_dir, monkeypatch
):
    assert_windows_are_batched(
        Dataset(spark, awkward_dir).ledger, "seatcount_diff", monkeypatch
    )
