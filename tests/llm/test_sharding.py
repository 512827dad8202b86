"""Tests for k-d tree sharding: size balance, locality, slot numbering and group co-location."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from seatcast.llm import jobs
from seatcast.llm.sharding import assign_shards, write_shards
from tests.llm.support import with_conflicting_columns

ROWS = "doc_id long, size long, x double, tag string"


def assert_slots_are_contiguous(pdf):
    for _, shard in pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_square_grid_is_split_into_quadrants(spark, tmp_path):
    rows = [(20 * x + y, 1, x, 1000 * y) for x in range(20) for y in range(20)]
    grid = spark.createDataFrame(rows, "doc_id long, size long, x int, y int")
    sharded = assign_shards(grid, F.col("size"), ["x", "y"], target_bytes=100)
    assert all(
        row.shard == 2 * (row.x >= 10) + (row.y >= 10_000) for row in sharded.collect()
    )
    assert "Python" not in sharded._jdf.queryExecution().executedPlan().toString()

    write_shards(sharded, f"{tmp_path}/shards")
    [file] = (tmp_path / "shards" / "shard=3").glob("*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == list(range(100))


def test_shards_stay_balanced_with_skewed_group_nulls_and_duplicates(spark):
    rng = random.Random(0)
    x_values = [None, float("nan"), float("inf"), 1.0, 2.0]
    rows = [
        (n, rng.randrange(100), rng.choice(x_values), f"g{n // 3}") for n in range(1000)
    ]
    rows += [(7, 50, 1.0, "hot")] * 500 + [(None, None, None, None)] * 3
    df = with_conflicting_columns(
        spark.createDataFrame(rows, ROWS), "shard", "row", "row_id", "weight"
    )

    def shard_by_tag(docs):
        return assign_shards(
            docs, F.col("size"), ["x", "tag"], shards=5, group=F.col("tag")
        )

    sharded = shard_by_tag(df)
    result = sharded.toPandas()
    sizes = result.groupby("shard")["size"].sum()
    assert len(result) == len(rows) and set(result.row) == {"x"}
    assert list(sizes.index) == [0, 1, 2, 3, 4]
    assert (sizes - sizes.mean()).abs().max() <= 300
    assert set(result[result.tag != "hot"].groupby("tag").shard.nunique()) == {1}
    assert_slots_are_contiguous(result)
    columns = ["doc_id", "shard", "slot"]
    resharded = shard_by_tag(df.repartition(7))
    assert Counter(resharded.select(columns).collect()) == Counter(
        sharded.select(columns).collect()
    )


def test_matches_reference_kd_tree_without_python_udfs(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        return original_write(writer, *args, **kwargs)

    def reference_shards(rows: list[tuple], num_shards: int) -> list[set]:
        if num_shards == 1:
            return [{row[0] for row in rows}]
        axis = 2 + (np.ptp(rows, axis=0) / np.ptp(input_rows, axis=0))[2:].argmax()
        rows = sorted(rows, key=lambda row: row[axis])
        sizes = np.array([row[1] for row in rows])
        num_left = num_shards // 2
        split = np.count_nonzero(
            sizes.cumsum() - sizes / 2 < sizes.sum() * num_left / num_shards
        )
        return reference_shards(rows[:split], num_left) + reference_shards(
            rows[split:], num_shards - num_left
        )

    rng = random.Random(1)
    input_rows = [
        (n, rng.randint(1, 99), rng.gauss(0, 1), rng.expovariate(9)) for n in range(500)
    ]
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    df = spark.createDataFrame(input_rows, "doc_id long, size long, x double, y double")
    result = assign_shards(df, F.col("size"), ["x", "y"], shards=6).toPandas()
    assert [
        set(shard.doc_id) for _, shard in result.groupby("shard")
    ] == reference_shards(input_rows, 6)
    assert len(plans) > 9 and not re.search("Python|Pandas|Arrow", " ".join(plans))


@pytest.mark.parametrize("groups", [[39] * 5, [95, 60, 60]])
def test_groups_that_fit_are_colocated_and_shards_stay_balanced(spark, groups):
    tags = [f"group {n}" for n, size in enumerate(groups) for _ in range(size)]
    rows = [(n, 1, float(n), tags[n] if n < len(tags) else str(n)) for n in range(400)]
    df = spark.createDataFrame(rows, ROWS)
    result = assign_shards(
        df, F.col("size"), ["x"], shards=4, group=F.col("tag")
    ).toPandas()
    assert set(result.groupby("tag").shard.nunique()) == {1}
    assert list(result.groupby("shard")["size"].sum()) == [100] * 4


def test_handles_few_rows_oversized_row_and_empty_input(spark):
    df = spark.createDataFrame([(1, 10**12, 0.0, "a"), (2, 1, 1.0, "a")], ROWS)
    result = assign_shards(df, F.col("size"), ["x"], shards=2).collect()
    assert sorted((row.doc_id, row.shard, row.slot) for row in result) == [
        (1, 0, 0),
        (2, 1, 0),
    ]
    assert (
        assign_shards(df.limit(0), F.col("size"), ["x"], shards=2)
        .select("slot")
        .isEmpty()
    )


def test_job_balances_bytes_and_colocates_duplicates(spark, model_dir):
    result = jobs.shard_documents(spark, model_dir).toPandas()
    sizes = result.groupby("shard")["size"].sum()
    assert len(result) == 1000 and list(sizes.index) == list(range(8))
    assert (sizes / sizes.mean()).between(0.95, 1.05).all()
    assert set(result.groupby("text_crc32").shard.nunique()) == {1}
    assert_slots_are_contiguous(result)
