"""Read and write a corpus as binary token files, ordered by document id.

A directory holds the token files (see ``token_format``) and the Parquet table ``index``, which
records each ``file`` with its global token offset ``start``, ``n_tokens`` and ``n_documents``.
Every task attempt writes to unique file names, and the index is written last from the results of
the successful attempts. Orphaned files that are not in the index, such as those left by a lost
executor, are never read.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm.arrays import iter_weighted_slices
from seatcast.llm.frames import with_running_total, stage
from seatcast.llm.token_format import TokenReader, TokenWriter
from seatcast.llm.tokenizing import Encoder, Vocabulary
from seatcast.runtime import spread
from seatcast.sources import files

TOKENS_PER_FILE = 1 << 27
_TEXT_BYTES_AT_ONCE = 4 << 20
_TOKEN_BATCH_SIZE = 1 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    file_tokens: int = TOKENS_PER_FILE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, write the token files to a new ``path`` and return the index.

    Each text is encoded in full and followed by the end-of-document token; a null or empty text
    produces only that token. Documents are sorted by ascending integer id, nulls last, with ties
    broken by text hash. Duplicate rows are all written. A document never spans two files, so a
    file may exceed ``file_tokens`` by a few megabytes of text or by one long document. Other
    columns are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{path}/index"):
        raise FileExistsError(f"{path} already holds token files")
    # Python workers reuse broadcast values across tasks, preserving the encoder's word cache.
    uri = files.to_uri(spark, path)
    encoder_cache = spark.sparkContext.broadcast([])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoder_cache.value:
            encoder_cache.value.append(Encoder(vocabulary))
        (fs, directory), chunks = files.resolve_uri_in_task(uri), _encode_batches(
            batches, *encoder_cache.value
        )
        fs.create_dir(directory)
        for file_idx, (partition_id, *first_chunk) in enumerate(chunks):
            file_name = (
                f"tokens-{partition_id:06d}-{file_idx:04d}-{uuid.uuid4().hex[:8]}.s8b"
            )
            with fs.open_output_stream(f"{directory}/{file_name}") as stream:
                writer = TokenWriter(stream)
                for _, *documents in chain([(partition_id, *first_chunk)], chunks):
                    writer.add(*documents)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            counts = {
                "n_tokens": [writer.n_tokens],
                "n_documents": [writer.n_documents],
            }
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "serial": [file_idx],
                    "file": [file_name],
                    **counts,
                }
            )

    schema = "task long, serial long, file string, n_tokens long, n_documents long"
    written_files = stage(
        _range_partition_docs(docs, id_col, text_col).mapInArrow(
            write_partition, schema
        )
    )
    files_with_totals = with_running_total(
        written_files.withColumn("corpus", F.lit(0)),
        "corpus",
        ["task", "serial"],
        F.col("n_tokens"),
    )
    start = (F.col("through") - F.col("n_tokens")).alias("start")
    files_with_totals.select("file", start, "n_tokens", "n_documents").write.parquet(
        f"{path}/index"
    )
    return spark.read.parquet(f"{path}/index")


def _range_partition_docs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Range-partition and sort the documents, adding the partition id as ``task``.

    A unique tiebreaker allows even identical rows to be split across partitions.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
        F.xxhash64(text_col).alias("text_hash"),
        F.monotonically_increasing_id().alias("serial"),
    )
    sort_keys = F.asc_nulls_last("id"), "text_hash", "serial"
    # An explicit count stops Spark from coalescing partitions that are small but slow to encode.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = rows.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return partitioned.select(F.spark_partition_id().alias("task"), "id", "text")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple]:
    """Yield (partition id, document ids, lengths, token ids) per few megabytes of text."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in (
            batch[rows]
            for rows in iter_weighted_slices(text_sizes, _TEXT_BYTES_AT_ONCE)
        ):
            yield chunk["task"][0].as_py(), chunk["id"], *encoder.documents(
                chunk["text"]
            )


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read the documents from a directory written by ``write_tokens``.

    Each row has ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` (CRC-32 of
    the token ids as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``. A missing
    or corrupt file raises an error.
    """
    uri = files.to_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = files.resolve_uri_in_task(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{directory}/{entry['file']}") as file:
                yield from _documents(TokenReader(file), entry["start"], with_ids)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    index = spread(spark.read.parquet(f"{path}/index").select("file", "start"), "file")
    return index.mapInArrow(
        read_partition, f"{schema}, ids array<long>" if with_ids else schema
    )


def _documents(
    reader: TokenReader, base_offset: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(reader.starts)
    for chunk in iter_weighted_slices(lengths, _TOKEN_BATCH_SIZE):
        starts = reader.starts[chunk.start : chunk.stop + 1]
        ids, offsets = (
            reader.ids(starts[0], starts[-1]).astype("<u4"),
            (starts - starts[0]).tolist(),
        )
        columns = {
            "doc_id": reader.doc_ids[chunk],
            "start": base_offset + starts[:-1],
            "n_tokens": lengths[chunk],
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
        yield pa.record_batch(columns)
