"""DataFrame helpers shared by the corpus operators: staging, result joins and running totals."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.runtime import create_scratch_dir
from seatcast.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of this setting's previous values, with one entry per write in progress.
_active_writes: dict[SparkSession, list[str]] = {}
_active_writes_lock = threading.Lock()
# Scratch directories staged by the current step of run_staged_steps.
_staged_paths: ContextVar[list[str]] = ContextVar("staged")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files on completion, while any thread is staging."""
    with _active_writes_lock:
        _active_writes.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _active_writes_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _active_writes[spark].pop())


def stage(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back to truncate its lineage.

    The staged table survives executor loss, so upstream shuffle files are deleted immediately. In
    a join it is a plain scan, which lets Spark split skewed partitions.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    _staged_paths.get([]).append(scratch_dir)
    path = f"{scratch_dir}/rows"
    with _enable_shuffle_cleanup(spark):
        rows.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def run_staged_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply steps in sequence, passing each the staged output of the previous step.

    Once a step's output is staged, its intermediate tables and the previous output are deleted.
    """
    scratch_dirs = []
    for step in steps:
        token = _staged_paths.set(scratch_dirs)
        try:
            rows = stage(step(rows))
        finally:
            _staged_paths.reset(token)
        while len(scratch_dirs) > 1:
            files.delete_scratch(rows.sparkSession, scratch_dirs.pop(0))
    return rows


def utf8_bytes(col_name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name), F.lit("")).cast("binary")


def digest(content: Column) -> Column:
    """Return a 16-byte MD5 digest, which is wide enough to distinguish all texts in a corpus."""
    return F.unhex(F.md5(content))


def get_temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, rows.columns)))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = get_temp_column_name(rows)
    rows = rows.withColumn(temp_col, struct_col)
    new_columns = {
        field: F.col(temp_col)[field] for field in rows.schema[temp_col].dataType.names
    }
    return rows.withColumns(new_columns).drop(temp_col)


def left_join_null_safe(
    rows: DataFrame, results: DataFrame, **keys: Column
) -> DataFrame:
    """Left-join the non-key columns of ``results``, matching its key columns against ``keys``.

    Null keys match each other. Unmatched rows get nulls.
    """
    temp_col = get_temp_column_name(rows)
    left_keys = {f"{temp_col}own_{name}": key for name, key in keys.items()}
    right_keys = {f"{temp_col}{name}": F.col(name) for name in keys}
    values = F.struct(*(name for name in results.columns if name not in keys))
    lookup_df = results.withColumns(right_keys).select(
        *right_keys, values.alias(temp_col)
    )
    join_conditions = [
        F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left_keys, right_keys)
    ]
    joined_df = rows.withColumns(left_keys).join(lookup_df, join_conditions, "left")
    return with_struct_fields(joined_df, F.col(temp_col)).drop(
        temp_col, *left_keys, *right_keys
    )


def stage_with_row_ids(rows: DataFrame, **derived_columns: Column) -> DataFrame:
    """Stage each row as a ``row`` struct, with a unique ``row_id`` and the derived columns.

    Duplicate rows get distinct ids. Reading only the derived columns prunes the wide struct.
    """
    return stage(
        rows.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("row_id"),
            *(column.alias(name) for name, column in derived_columns.items()),
        )
    )


def join_results_by_row_id(staged_df: DataFrame, results: DataFrame) -> DataFrame:
    """Join ``results`` on ``row_id`` to the original rows of a ``stage_with_row_ids`` table."""
    result_cols = [name for name in results.columns if name != "row_id"]
    original_cols = [
        name
        for name in staged_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    joined_df = staged_df.select("row", "row_id").join(results, "row_id")
    return joined_df.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *result_cols
    )


def with_running_total(
    rows: DataFrame, group_col: str, order: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``through``: the running total of ``weight`` per group, including this row and its ties.

    Groups may be of any size, but the group key must not be null. Rows are range-partitioned and
    each partition is summed separately. At most one group continues into each partition, so the
    broadcast table of carried-over sums has no more rows than there are partitions.
    """
    partitioned_df = rows.repartitionByRange(group_col, *order)
    partitioned_df = stage(partitioned_df.withColumn("part", F.spark_partition_id()))
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("part", group_col)
        .agg(F.sum(weight).alias("carried"))
        .withColumn("carried", F.sum("carried").over(preceding_window))
        .dropna()
    )
    partition_window = Window.partitionBy("part", group_col).orderBy(*order)
    return (
        partitioned_df.withColumn("through", F.sum(weight).over(partition_window))
        .join(F.broadcast(offsets_df), ["part", group_col], "left")
        .withColumn("through", F.col("through") + F.zeroifnull("carried"))
        .drop("part", "carried")
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func(batch, bounds)`` to batches of complete groups, many small groups at a time.

    Group ``i`` spans rows ``bounds[i]`` to ``bounds[i + 1]``. The keys must be integers, and the
    caller must already have split any group that is too large for a task.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            key_values = np.stack(
                [batch[key].to_numpy().astype(np.int64) for key in keys]
            )
            group_starts = np.flatnonzero(
                np.r_[True, (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)]
            )
            if len(group_starts) > 1:
                yield from func(batch.slice(0, group_starts[-1]), group_starts)
            pending = [batch.slice(group_starts[-1])]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    # An explicit count stops AQE from coalescing partitions that are small but slow to process.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_df = rows.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, *order
    )
    return grouped_df.mapInArrow(process_partition, schema)
