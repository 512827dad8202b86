"""Stream deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deduped = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from deduped.to_batches()


def deduplicate_stream(stream: DataFrame, key: list[str]) -> DataFrame:
    """Return one row per key, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that owns the key. Dropping
    exact duplicates map-side first prevents a frequently resent row from causing skew.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates(key)
