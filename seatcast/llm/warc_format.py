"""Byte-level WARC record serialisation, validation and recovery from corrupt data."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

MAX_MEMBER_BYTES = 256 << 20
READ_AHEAD_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 1 << 14
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_RE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_START_MARKER_RE = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_RE.pattern)
_FOLDED_LINE_RE = re.compile(r"\r\n[ \t]+")
_CONTROL_CHAR_RE = re.compile(r"[\x00-\x1f\x7f]")
_MANDATORY_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")


class CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation."""


class TruncatedRecordError(CorruptRecordError):
    """Raised when validation fails but could still succeed with more input."""


class WarcRecord(NamedTuple):
    """A validated record with lower-case header names."""

    headers: dict[str, str]
    payload: bytes


class FileSegment(NamedTuple):
    """A byte range of a file, with its parsed records and first validation error, if any."""

    offset: int
    length: int
    records: list[WarcRecord]
    problem: str | None = None


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32, the conventional encoding in WARC headers."""
    return base64.b32encode(digest).decode()


def member(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a gzip member, omitting null headers and escaping control codes."""
    integrity_headers = {
        "WARC-Block-Digest": f"sha1:{encode_base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (headers | integrity_headers).items()
        if value is not None
    ]
    escaped_lines = (
        _CONTROL_CHAR_RE.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    header_bytes = "\r\n".join(["WARC/1.1", *escaped_lines]).encode()
    return gzip.compress(
        header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, level, mtime=0
    )


def _check_digest(digest_header: str | None, content: bytes, digest_type: str) -> None:
    """Raise on a digest mismatch. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        if expected != actual.hex() and expected.rstrip("=") != encode_base32(
            actual
        ).lower().rstrip("="):
            raise CorruptRecordError(f"wrong {digest_type} digest")


def _parse_record_at(data: bytes, offset: int, max_bytes: int) -> FileSegment:
    """Parse and validate the uncompressed record at ``offset``."""
    if not (version_match := _VERSION_LINE_RE.match(data, offset)):
        raise CorruptRecordError("no version line")
    header_end = data.find(_HEADER_TERMINATOR, offset, offset + _MAX_HEADER_BYTES)
    if header_end < 0:
        raise TruncatedRecordError("unfinished header")
    header_text = _FOLDED_LINE_RE.sub(
        " ", data[version_match.end() : header_end].decode(errors="replace")
    )
    fields = [line.partition(":") for line in header_text.split("\r\n")]
    names = [name.strip().lower() for name, _, _ in fields]
    if not all(colon for _, colon, _ in fields) or any(
        names.count(n) != 1 for n in _MANDATORY_HEADERS
    ):
        raise CorruptRecordError("malformed header")
    headers = {name: value.strip() for name, (_, _, value) in zip(names, fields)}
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("malformed length")

    start = header_end + len(_HEADER_TERMINATOR)
    end = start + int(headers["content-length"])
    if end - start <= max_bytes and len(data) < end + len(_HEADER_TERMINATOR):
        raise TruncatedRecordError("wrong length")
    if end - start > max_bytes or not data.startswith(_HEADER_TERMINATOR, end):
        raise CorruptRecordError("wrong length")
    payload = block = data[start:end]
    _check_digest(headers.get("warc-block-digest"), block, "block")
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_HEADER_TERMINATOR)[2]
    if headers["warc-type"] != "revisit" and "warc-block-digest" not in headers:
        _check_digest(headers.get("warc-payload-digest"), payload, "payload")
    return FileSegment(
        offset, end + len(_HEADER_TERMINATOR) - offset, [WarcRecord(headers, payload)]
    )


def _decompress_gzip_member(
    data: bytes, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := data[offset : offset + _READ_BYTES]):
            raise TruncatedRecordError("unfinished gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("oversized gzip member")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _read_member_or_record(data: bytes, offset: int, max_bytes: int) -> FileSegment:
    """Read the gzip member or plain record at ``offset``. Nested members are not supported."""
    if not data.startswith(_GZIP_MAGIC, offset):
        return _parse_record_at(data, offset, max_bytes)
    content, end = _decompress_gzip_member(data, offset, max_bytes)
    segments = list(
        _scan_segments(
            _ReadBuffer([content], READ_AHEAD_BYTES), _parse_record_at, max_bytes
        )
    )
    records = [record for segment in segments for record in segment.records]
    problem = next((segment.problem for segment in segments if segment.problem), None)
    return FileSegment(offset, end - offset, records, problem)


class _ReadBuffer:
    """A sliding buffer over a file's parts. ``at`` is the read position within ``data``."""

    def __init__(self, parts: Iterable[bytes], read_ahead: int):
        self._parts = iter(parts)
        self._read_ahead = read_ahead
        self._forgotten = 0
        self.data, self.at = b"", 0

    @property
    def offset(self) -> int:
        return self._forgotten + self.at

    @property
    def unread(self) -> int:
        return len(self.data) - self.at

    def widen(self) -> bool:
        """Discard consumed bytes and at least double the unread data. Return False at EOF."""
        new_parts = []
        bytes_read = 0
        target_bytes = max(self.unread, self._read_ahead)
        for part in self._parts:
            new_parts.append(part)
            if (bytes_read := bytes_read + len(part)) >= target_bytes:
                break
        if bytes_read:
            self.data = b"".join([self.data[self.at :], *new_parts])
            self._forgotten, self.at = self.offset, 0
        return bytes_read > 0

    def skip_to_next_start(self) -> None:
        """Advance to the next gzip member or version line, or to EOF if there is none."""
        self.at += 1
        while not (match := _START_MARKER_RE.search(self.data, self.at)):
            self.at = max(self.at, len(self.data) - _MAX_START_MARKER_BYTES)
            if not self.widen():
                break
        self.at = match.start() if match else len(self.data)


def _scan_segments(
    buffer: _ReadBuffer,
    read_segment: Callable[[bytes, int, int], FileSegment],
    max_bytes: int,
) -> Iterator[FileSegment]:
    gap = None
    while buffer.unread or buffer.widen():
        try:
            segment = read_segment(buffer.data, buffer.at, max_bytes)
        except CorruptRecordError as error:
            max_lookahead = (
                max_bytes + _MAX_HEADER_BYTES
                if type(error) is TruncatedRecordError
                else _MAX_START_MARKER_BYTES
            )
            if buffer.unread >= max_lookahead or not buffer.widen():
                gap = gap or FileSegment(buffer.offset, 0, [], str(error))
                buffer.skip_to_next_start()
            continue
        if gap:
            yield gap._replace(length=buffer.offset - gap.offset)
        yield segment._replace(offset=buffer.offset)
        buffer.at, gap = buffer.at + segment.length, None
    if gap:
        yield gap._replace(length=buffer.offset - gap.offset)


def scan_with_recovery(
    parts: Iterable[bytes],
    max_member_bytes: int = MAX_MEMBER_BYTES,
    read_ahead: int = READ_AHEAD_BYTES,
) -> Iterator[FileSegment]:
    """Yield segments covering the whole file in order, however it is split into ``parts``.

    After a validation failure, scanning resumes at the next valid gzip member or plain record, and
    the skipped bytes form one segment with a ``problem``. A valid gzip member with corrupt content
    also has a ``problem``, along with any records that could be recovered from it.

    Parts are fetched ``read_ahead`` bytes at a time, or more if needed to finish a longer record.
    """
    return _scan_segments(
        _ReadBuffer(parts, read_ahead), _read_member_or_record, max_member_bytes
    )
