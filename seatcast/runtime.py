"""Helpers for scratch storage, lineage truncation and concurrent Spark job submission."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatcast.sources import files

# Target number of values sorted per task, and the per-row key overhead measured in values.
SORTED_VALUES, KEY_VALUES = 8_000_000, 16
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="seatcast-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/seatcast-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared scratch directory that is deleted when the application exits."""
    scratch_dir = new_scratch_path(spark)
    files.create_scratch(spark, scratch_dir)
    return scratch_dir


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty shared scratch directory and delete it when the ``with`` block exits."""
    scratch_dir = create_scratch_dir(spark)
    try:
        yield scratch_dir
    finally:
        files.delete_scratch(spark, scratch_dir)


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action for the duration of a ``with`` block.

    Otherwise, shuffle files remain until garbage collection and accumulate on disk across steps.
    """
    if (previous_value := spark.conf.get(_SHUFFLE_CLEANUP_KEY)) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialise(rows: DataFrame, options: dict | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet files, kept until the application exits, and read it back.

    The copy survives executor loss and has a known size. In a join, Spark broadcasts it if it is
    small, and otherwise shuffles it in a way that allows skewed partitions to be split.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.option("parquet.enable.dictionary", False).options(
        **options or {}
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_default_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all cores, ahead of work that is expensive for its input size."""
    return rows.repartition(get_default_partition_count(rows.sparkSession), *keys)


def estimate_partition_count(rows: int, width: int) -> int:
    """Estimate the partitions needed to sort ``rows`` rows of ``width`` values in bounded memory."""
    return math.ceil(rows * (width + KEY_VALUES) / SORTED_VALUES)


def repartition_if_needed(
    rows: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Repartition by key if ``num_partitions`` exceeds the default parallelism.

    By default, Spark never exceeds the session's shuffle partition count and coalesces partitions
    by compressed size, so the amount sorted per task would grow with the data.
    """
    needs_repartition = (
        num_partitions > rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartition(num_partitions, *keys) if needs_repartition else rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as scores or feature gains."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, limit: int = 8
) -> list:
    """Apply an action to each item on up to ``limit`` threads and return results in input order."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
