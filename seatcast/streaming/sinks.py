"""Streaming sinks that write to stored tables and can restart from a checkpoint.

Without a trigger ``interval``, a query processes the available files and stops. With one, such as
``"5 minutes"``, it keeps running. No query uses a watermark, because snapshots can arrive months
late and must still be included, so state is kept on disk in RocksDB.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from seatcast.sources.tables import Outputs

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONF = {
    f"{STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set in the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _run_query(
    writer: DataStreamWriter, out: Outputs, name: str, interval: str | None
) -> None:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(out.spark, ROCKSDB_STATE_CONF):
        query = writer.option(
            "checkpointLocation", out.path(f"checkpoints/{name}")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable,
    out: Outputs,
    name: str,
    interval: str | None = None,
) -> None:
    """Pass each micro-batch's new or updated rows to ``batch_fn``, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, _: batch_fn(df)
    )
    _run_query(writer, out, name, interval)


def append(
    stream: DataFrame, out: Outputs, name: str, interval: str | None = None
) -> DataFrame:
    """Append each row exactly once to a Parquet directory and return its full contents."""
    _run_query(
        stream.writeStream.format("parquet").option("path", out.path(name)),
        out,
        name,
        interval,
    )
    return out.spark.read.schema(stream.schema).parquet(out.path(name))


def upsert(
    stream: DataFrame,
    out: Outputs,
    name: str,
    key: list[str],
    interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, upsert it by ``key``, and return the full table."""
    table = out.keyed_table(name, key)
    run_foreach_batch(
        stream, lambda df: table.upsert(transform(df)), out, name, interval
    )
    if not table.exists():
        table.replace(transform(out.spark.createDataFrame([], stream.schema)))
    return table.read()
