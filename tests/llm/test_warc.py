"""Tests for WARC writing and error recovery, using synthetic pages and deliberate corruption."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import accumulate, chain, repeat

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatcast.llm import jobs, warc, warc_format
from tests.llm.support import measure_peak_memory, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def record(record_id: int, compressed: bool = True) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-01",
    }
    member = warc_format.member(headers, generate_text(30, record_id).encode(), level=6)
    return member if compressed else gzip.decompress(member)


def get_record_ids(segments):
    return [
        int(r.headers["warc-record-id"])
        for segment in segments
        for r in segment.records
    ]


@given(st.booleans(), st.integers(0, 2500), st.integers(0, 400), st.binary(max_size=30))
def test_scan_recovers_all_records_outside_corrupted_range(
    compressed, start, num_removed, inserted
):
    records = [record(record_id, compressed) for record_id in range(8)]
    original = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    data = original[:start] + inserted + original[start + num_removed :]
    segments = list(warc_format.scan_with_recovery([data]))

    boundaries = list(accumulate((segment.length for segment in segments), initial=0))
    assert [segment.offset for segment in segments] == boundaries[:-1] and boundaries[
        -1
    ] == len(data)
    payloads = {r.payload for segment in segments for r in segment.records}
    intact_ids = [
        n
        for n in range(8)
        if offsets[n + 1] <= start or offsets[n] >= start + num_removed
    ]
    assert {generate_text(30, n).encode() for n in intact_ids} <= payloads
    assert payloads <= {generate_text(30, n).encode() for n in range(8)}


MALFORMED_RECORDS = {
    "corrupt gzip member": record(1)[:-6] + b"??" + record(1)[-4:],
    "no version line": b"noise \x1f\x8b\x08 WARC/1.0\r\n noise",
    "malformed header": record(1, False)[:45],
    "malformed length": record(1, False).replace(b"Length: ", b"Length: -"),
    "wrong length": record(1, False).replace(b"Length: ", b"Length: 99"),
    "wrong block digest": record(1, False)[:-5] + b"!\r\n\r\n",
    "oversized gzip member": gzip.compress(bytes(10_000)),
}


@pytest.mark.parametrize("problem", MALFORMED_RECORDS)
def test_malformed_record_is_reported_as_gap_with_reason(problem):
    data = record(0) + MALFORMED_RECORDS[problem] + record(2, False) + record(3)
    segments = list(warc_format.scan_with_recovery([data], max_member_bytes=5000))
    assert get_record_ids(segments) == [0, 2, 3]
    assert segments[1] == (len(record(0)), len(MALFORMED_RECORDS[problem]), [], problem)


@given(
    st.lists(
        st.sampled_from([*MALFORMED_RECORDS.values(), record(0), record(2, False)]),
        max_size=8,
    ),
    st.integers(1, 300),
)
def test_scan_is_independent_of_chunk_size(records, chunk_size):
    data = b"".join(records)
    chunks = [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]
    expected = list(warc_format.scan_with_recovery([data], 5000))
    assert list(warc_format.scan_with_recovery(chunks, 5000, read_ahead=1)) == expected


def test_scan_skips_long_gap_with_bounded_memory():
    chunks = chain([record(0)], repeat(bytes(1 << 16), 500), [record(1)])
    segments = []
    peak_bytes = measure_peak_memory(
        lambda: segments.extend(warc_format.scan_with_recovery(chunks))
    )
    assert get_record_ids(segments) == [0, 1] and segments[1].length == 500 << 16
    assert peak_bytes < 4 * warc_format.READ_AHEAD_BYTES


def test_files_larger_than_a_partition_are_read_losslessly(spark, tmp_path):
    noise = b"\r\r\n\n\r" + random.Random(0).randbytes(200_000) + b"\r"
    body = b"".join(record(n, n % 2 == 0) + noise * (n % 40 == 0) for n in range(200))
    endings = {
        "a.warc.gz": b"",
        "b.warc.gz": b"\r\n",
        "c d.warc": b"\r",
        "e.warc": b"",
        "f": b"?",
    }
    for name, ending in endings.items():
        (tmp_path / name).write_bytes(body + ending)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        result = warc.read_warc(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    segments = [
        s
        for ending in endings.values()
        for s in warc_format.scan_with_recovery([body + ending])
    ]
    expected_gaps = Counter(
        (s.offset, s.length, s.problem) for s in segments if s.problem
    )
    assert Counter(result.gaps.drop("path").collect()) == expected_gaps
    id_counts = Counter(int(row.record_id) for row in result.records.collect())
    assert id_counts == dict.fromkeys(range(200), len(endings))


def test_reader_returns_records_and_gaps_from_all_files(spark, tmp_path, caplog):
    contents = {
        "cut.warc.gz": record(0) + record(1)[:50],
        "whole.warc.gz": gzip.compress(record(2, False) + record(2, False)),
        "noise.warc": b"no archive",
        "empty.warc": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    result = warc.read_warc(spark, str(tmp_path))
    records = sorted(result.records.select("record_id", "payload").collect())
    assert records == [(str(n), generate_text(30, n).encode()) for n in (0, 2, 2)]
    assert sorted(
        (gap.path.rpartition("/")[2], *gap[1:]) for gap in result.gaps.collect()
    ) == [
        ("cut.warc.gz", len(record(0)), 50, "unfinished gzip member"),
        ("noise.warc", 0, 10, "no version line"),
    ]
    assert "60 bytes in 2 gaps" in caplog.text


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    nested_warc = record(7, False).decode()
    large_payload = "é" * (9 << 20)
    responses = [
        (9, "u", "same"),
        (3, None, ""),
        (4, "a\r\nb", nested_warc),
        (5, "u", large_payload),
    ]
    responses += [(None, "u", "no id")]
    revisits = [(1, "v", "same"), (9, "u", "same"), (None, "u", "same"), (2, "u", None)]
    rows = [(*row, "x") for row in responses + revisits]
    output_dir = tmp_path / "warc"
    warc.write_warc(
        spark.createDataFrame(rows, f"{PAGES_SCHEMA}, payload string"), str(output_dir)
    )

    result = warc.read_warc(spark, str(output_dir))
    response_rows = result.records.where("record_type = 'response'").collect()
    assert sorted(row.payload.decode() for row in response_rows) == sorted(
        row[2] for row in responses
    )
    assert {row.target_uri for row in response_rows} == {"u", "about:blank", "a%0D%0Ab"}
    expected = [
        (n, len(text.encode()), sha1(text), "response", None)
        for n, _, text in responses
    ]
    expected += [
        (n, len(t or ""), sha1(t), "revisit", 9 if t else 3) for n, _, t in revisits
    ]
    pages = warc.extract_captured_pages(result.records).drop("url")
    assert Counter(pages.collect()) == Counter(expected)
    assert result.records.select("record_id").distinct().count() == len(rows)
    assert result.gaps.isEmpty()
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Target-URI") == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, "u", "ab" if n < 2 else "abc") for n in range(4)], PAGES_SCHEMA
    )
    warc.write_warc(pages, f"{tmp_path}/warc", min_revisit_bytes=3, records_per_file=1)
    result = warc.extract_captured_pages(
        warc.read_warc(spark, f"{tmp_path}/warc").records
    )
    assert [row.refers_to for row in result.orderBy("page_id").collect()] == [
        None,
        None,
        3,
        None,
    ]


def test_handles_empty_input(spark, tmp_path):
    warc.write_warc(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/warc")
    assert (
        warc.extract_captured_pages(
            warc.read_warc(spark, f"{tmp_path}/warc").records
        ).collect()
        == []
    )


def test_job_round_trips_all_sample_pages(spark, sample_dir):
    pages = jobs.table(spark, sample_dir, "pages").collect()
    expected = [
        (n, len(html.encode()), sha1(html), "response", None, url)
        for n, url, html in pages
    ]
    assert sorted(jobs.archive_pages(spark, sample_dir).collect()) == sorted(expected)
