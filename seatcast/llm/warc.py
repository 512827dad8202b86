"""WARC I/O: a writer that deduplicates payloads and a reader that recovers from corrupt data.

Both use Spark's built-in file sources, so they work on any file system that Spark supports and
a retried task leaves no partial file behind.
"""

import gzip
import hashlib
import logging
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatcast.llm import warc_format
from seatcast.llm.frames import stage, utf8_bytes
from seatcast.runtime import map_concurrently, union_by_name
from seatcast.sources import files

log = logging.getLogger(__name__)

PAGE_ID_HEADER = "Page-ID"
RECORDS_PER_FILE = 5_000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 8 << 20
_STREAMED_SUFFIXES = (".gz", ".warc")
_LINE_END = "\r\n"
_SCAN_SCHEMA = (
    "path string, offset long, length long, problem string, record_type string, record_id string,"
    " target_uri string, headers map<string, string>, payload_bytes long, payload_digest string,"
    " payload binary"
)


def write_warc(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    records_per_file: int = RECORDS_PER_FILE,
    compression_level: int = 1,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write each row as one gzip-compressed record to a new directory of ``.warc.gz`` files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: one row with the largest id becomes
    the ``response`` and the others become ``revisit`` records that refer to it. Null ids sort
    lowest, and duplicate rows each get a record. Null HTML is written as an empty payload, a null
    URL becomes ``about:blank``, and non-null ids are stored in the ``Page-ID`` header.
    """
    hashed_df = pages_df.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(url_col), F.lit("about:blank")).alias("url"),
        F.unhex(F.sha1(utf8_bytes(html_col))).alias("sha1"),
        F.length(utf8_bytes(html_col)).alias("bytes"),
        utf8_bytes(html_col).alias("payload"),
    )
    records_df = _deduplicate_payloads(
        hashed_df.where(F.col("bytes") >= min_revisit_bytes)
    )
    if min_revisit_bytes > 0:
        small_pages_df = hashed_df.where(F.col("bytes") < min_revisit_bytes)
        small_pages_df = small_pages_df.withColumn(
            "serial", F.monotonically_increasing_id()
        )
        records_df = records_df.unionByName(small_pages_df)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _strip_trailing_zero(_build_gzip_member(row, date, compression_level))
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members_df = records_df.mapInArrow(encode_batches, "member binary").select(
        F.col("member").cast("string")
    )
    members_df.write.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    _rename_to_warc_gz(pages_df.sparkSession, path)


def _deduplicate_payloads(df: DataFrame) -> DataFrame:
    """Keep the payload on one row per digest, and give all other rows a ``serial`` instead.

    Payloads are aggregated map-side, so a heavily duplicated one is shuffled only once per task.
    """
    responses_df = df.groupBy("sha1").agg(
        F.max(F.struct("id", "url", "bytes", "payload")).alias("row")
    )
    metadata_df = stage(
        df.drop("payload").withColumn("serial", F.monotonically_increasing_id())
    )
    response_keys_df = metadata_df.groupBy("sha1").agg(
        F.max(F.struct("id", "url", "serial")).alias("row")
    )
    revisits_df = metadata_df.join(
        response_keys_df.select("row.serial"), "serial", "left_anti"
    )
    return responses_df.select("sha1", "row.*").unionByName(
        revisits_df, allowMissingColumns=True
    )


def _make_record_id(sha1: bytes, serial: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{sha1.hex()}/{serial}').urn}>"


def _build_gzip_member(row: dict, date: str, compression_level: int) -> bytes:
    is_revisit = row["payload"] is None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(row["sha1"], row["serial"]),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(row["sha1"], None) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{warc_format.encode_base32(row['sha1'])}",
        PAGE_ID_HEADER: row["id"],
        "Content-Type": "application/http;msgtype=response",
    }
    return warc_format.member(
        headers,
        _HTTP_HEADER_TEMPLATE % row["bytes"] + (row["payload"] or b""),
        compression_level,
    )


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the final zero byte, which Spark's text writer restores as the line separator.

    This is the most significant byte of the gzip size field. It is non-zero for members of 16 MB
    or more uncompressed, so an empty member is appended to those first.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _rename_to_warc_gz(spark: SparkSession, directory: str) -> None:
    def rename_file(name: str) -> None:
        files.rename(
            spark,
            f"{directory}/{name}",
            f"{directory}/{name.removesuffix('.txt')}.warc.gz",
        )

    map_concurrently(
        spark,
        rename_file,
        [n for n in files.list_dir(spark, directory) if n.endswith(".txt")],
    )


@dataclass(frozen=True)
class WarcReadResult:
    """Valid records and corrupt byte ranges, both located by ``path, offset, length``.

    ``records`` has ``record_type, record_id, target_uri, headers``, and the ``payload`` as stored
    with its ``payload_bytes`` and base32 SHA-1 ``payload_digest``. ``gaps`` lists the quarantined
    byte ranges, with the first error in each as ``problem``.
    """

    records: DataFrame
    gaps: DataFrame


def read_warc(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    max_member_bytes: int = warc_format.MAX_MEMBER_BYTES,
) -> WarcReadResult:
    """Read all valid records from the plain or gzipped archives at a path, and log corrupt data.

    A record is valid if its gzip checksum, version line, mandatory headers, length and digest are
    correct. After a failure the reader resumes at the next valid gzip member or plain record.
    A member that decompresses to more than ``max_member_bytes`` is quarantined as a possible gzip
    bomb, and a plain record that declares a larger size is reported as having a wrong length.

    Files named ``*.gz`` or ``*.warc`` are streamed, one task per file, and may be of any size.
    Their offsets exclude a leading byte order mark. Any other file must fit in a task's memory.
    Empty files and directories yield no rows, a non-WARC file is reported as a single gap, and
    records are not deduplicated.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, parts in _group_parts_by_file(batches):
            for row in _scan_file(file_path, parts, max_member_bytes):
                rows.append(row if with_payloads else row | {"payload": None})
                buffered_bytes += row.get("payload_bytes", 0) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    scanned_df = stage(
        _read_file_parts(spark, path).mapInArrow(scan_batches, _SCAN_SCHEMA)
    )
    gaps_df = scanned_df.where("problem IS NOT NULL").select(
        "path", "offset", "length", "problem"
    )
    gap_count, quarantined_bytes = gaps_df.agg(F.count("*"), F.sum("length")).first()
    if gap_count:
        log.warning(
            "Quarantined %d bytes in %d gaps of %s", quarantined_bytes, gap_count, path
        )
    return WarcReadResult(scanned_df.where("problem IS NULL").drop("problem"), gaps_df)


def _read_file_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's raw bytes as consecutive ``file_path, file_size, part`` rows in one task."""
    file_name = F.col("_metadata.file_name")
    metadata_cols = ["_metadata.file_path", "_metadata.file_size"]
    line = F.concat(F.col("value").cast("binary"), F.lit(_LINE_END.encode()))
    whole_files_df = spark.read.format("binaryFile").load(path)
    streamed_dfs = []
    for suffix in _STREAMED_SUFFIXES:
        streamed_dfs.append(
            _read_raw_lines(spark, path, suffix).select(
                *metadata_cols, line.alias("part")
            )
        )
        whole_files_df = whole_files_df.where(~file_name.endswith(suffix))
    return union_by_name(
        [
            *streamed_dfs,
            whole_files_df.select(*metadata_cols, F.col("content").alias("part")),
        ]
    )


def _read_raw_lines(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read matching files with Hadoop's passthrough codec to avoid decompression and splitting."""
    codec_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        # The shaded Hadoop client bundled with Spark reads the option from this key.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
    }
    reader = spark.read.options(**codec_options)
    return reader.text(path, lineSep=_LINE_END, pathGlobFilter=f"*{suffix}")


def _group_parts_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each file's path and parts, dropping the final line separator if the file had none."""

    def iter_parts(rows: Iterator[dict], remaining_bytes: int) -> Iterator[bytes]:
        for row in rows:
            yield row["part"][:remaining_bytes]
            remaining_bytes -= len(row["part"])

    rows = (row for batch in batches for row in batch.to_pylist())
    for (file_path, file_size), file_rows in groupby(
        rows, itemgetter("file_path", "file_size")
    ):
        yield file_path, iter_parts(file_rows, file_size)


def _scan_file(
    path: str, parts: Iterable[bytes], max_member_bytes: int
) -> Iterator[dict]:
    for offset, length, records, problem in warc_format.scan_with_recovery(
        parts, max_member_bytes
    ):
        location = {"path": path, "offset": offset, "length": length}
        if problem:
            yield location | {"problem": problem}
        for headers, payload in records:
            yield location | {
                "record_type": headers["warc-type"],
                "record_id": headers["warc-record-id"],
                "target_uri": headers.get("warc-target-uri"),
                "headers": headers,
                "payload_bytes": len(payload),
                "payload_digest": warc_format.encode_base32(
                    hashlib.sha1(payload).digest()
                ),
                "payload": payload,
            }


def extract_captured_pages(records_df: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the size and digest of its full payload.

    Columns: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``. A revisit
    takes its size and digest from the referenced response, and that page's id as ``refers_to``.
    All three are null if the response is missing.
    """
    pages_df = records_df.where(
        F.col("record_type").isin("response", "revisit")
    ).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias("stored_in"),
        F.col("target_uri").alias("url"),
        "record_type",
        "payload_bytes",
        "payload_digest",
    )
    original_agg = F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
        "original"
    )
    originals_df = (
        pages_df.where("record_type = 'response'")
        .groupBy("stored_in")
        .agg(original_agg)
    )
    return pages_df.join(stage(originals_df), "stored_in", "left").select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
        "url",
    )
