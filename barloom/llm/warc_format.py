"""Serialize and parse WARC 1.1 records, recovering valid records from corrupt archives."""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Spark cannot hold a larger value.
MAX_VALUE_BYTES = (1 << 31) - 1

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RESYNC_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_PATTERN.pattern)
_FIELD_PATTERN = re.compile(r"([\w.-]+):[ \t]*(.*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_HEADER_LINES_PATTERN = re.compile(rb"(?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)*+")
_INFLATE_CHUNK_BYTES = 1 << 14
_MAX_BUFFERED_BYTES = 1 << 26


class Record(NamedTuple):
    """A valid record. In a compressed archive, ``start`` and ``end`` are the offsets of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    """Header values keyed by lowercase name."""
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range that is not a valid record, with the first validation check that failed."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(ValueError):
    def __init__(self, reason: str, required_bytes: float = math.inf):
        """The record may still be valid once ``required_bytes`` bytes from its start are available."""
        super().__init__(reason)
        self.needs = required_bytes


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize one record, adding its content length and block digest to the headers."""
    headers = headers | {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    return b"".join(["\r\n".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def compress_gzip_member(data: bytes, level: int = zlib.Z_DEFAULT_COMPRESSION) -> bytes:
    return zlib.compress(data, level, _GZIP_WBITS)


def parse_archive(
    data: bytes, max_member_bytes: int = MAX_VALUE_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a plain or gzipped archive, which together cover every byte.

    After a failed check, parsing resumes at the next gzip member or version line that passes all
    checks. Members, headers and blocks may be of any size. To guard against decompression bombs,
    lower ``max_member_bytes``: a record that decompresses to more is reported as a corrupt range.
    """
    position, corrupt_range = 0, None
    while position < len(data):
        try:
            if data.startswith(_GZIP_MAGIC, position):
                parsed = _read_gzip_member(data, position, max_member_bytes)
            else:
                record = _parse_record(data, position)
                parsed = record.end, [record]
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(
                position, len(data), str(error)
            )
            resync_match = _RESYNC_PATTERN.search(data, position + 1)
            position = resync_match.start() if resync_match else len(data)
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=position)
        corrupt_range, (position, items) = None, parsed
        yield from items
    if corrupt_range:
        yield corrupt_range


def _read_gzip_member(
    data: bytes, start: int, max_bytes: int
) -> tuple[int, Iterable[Record | CorruptRange]]:
    """Validate a whole gzip member, then parse it. A member too large to buffer is decompressed again while parsing."""
    buffered, size = [], 0
    for chunk, end in _inflate_chunks(data, start):
        size += len(chunk)
        if size <= _MAX_BUFFERED_BYTES:
            buffered.append(chunk)
    chunks = (
        iter(buffered)
        if size <= _MAX_BUFFERED_BYTES
        else (chunk for chunk, _ in _inflate_chunks(data, start))
    )
    return end, (
        item._replace(start=start, end=end)
        for item in _parse_member_stream(chunks, size, max_bytes)
    )


def _inflate_chunks(data: bytes, position: int) -> Iterator[tuple[bytes, int]]:
    """Yield a gzip member's decompressed chunks, each with the current offset in the archive."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        chunk = data[position : position + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("truncated_member")
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("bad_member") from error
        position += len(chunk)
        yield decompressed, position - len(decompressor.unused_data)


def _parse_member_stream(
    chunks: Iterator[bytes], remaining: int, max_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges in a member's ``remaining`` bytes, growing the buffer to fit each record."""
    buffer = bytearray()
    target_size = _INFLATE_CHUNK_BYTES
    in_corrupt_range = False
    while remaining:
        while len(buffer) < min(target_size, remaining):
            buffer += next(chunks)
        try:
            record = _parse_record(buffer, 0)
            if record.end > max_bytes:
                raise _CorruptRecordError("oversized_member")
        except _CorruptRecordError as error:
            if len(buffer) < error.needs <= min(remaining, max_bytes):
                target_size = max(error.needs, 2 * len(buffer))
                continue
            if not in_corrupt_range:
                yield CorruptRange(
                    0,
                    0,
                    (
                        "oversized_member"
                        if max_bytes < error.needs <= remaining
                        else str(error)
                    ),
                )
            resync_match, in_corrupt_range = _VERSION_PATTERN.search(buffer, 1), True
            # Keep the end of the buffer, which may hold a partial version line.
            consumed = (
                resync_match.start()
                if resync_match
                else max(len(buffer) - len(b"WARC/1.1\r"), 1)
            )
        else:
            yield record
            consumed, in_corrupt_range = record.end, False
        del buffer[:consumed]
        remaining = remaining - consumed
        target_size = _INFLATE_CHUNK_BYTES


def _parse_record(data: bytes | bytearray, start: int) -> Record:
    version = _VERSION_PATTERN.match(data, start)
    if not version:
        raise _CorruptRecordError("no_version_line")
    headers_end = _HEADER_LINES_PATTERN.match(data, version.end()).end()
    if not data.startswith(b"\r\n", headers_end):
        raise _CorruptRecordError(
            "bad_headers",
            math.inf if data.find(b"\n", headers_end) >= 0 else len(data) + 1 - start,
        )
    headers = _parse_headers(
        data[version.end() : headers_end].decode(errors="replace").removesuffix("\r\n")
    )
    block_start = headers_end + len(b"\r\n")
    block_end = block_start + int(headers["content-length"])
    if not data.startswith(_DOUBLE_CRLF, block_end):
        raise _CorruptRecordError("bad_length", block_end + len(_DOUBLE_CRLF) - start)
    record = Record(
        start,
        block_end + len(_DOUBLE_CRLF),
        headers,
        bytes(data[block_start:block_end]),
    )
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], record.block)
    elif "warc-payload-digest" in headers and headers["warc-type"] != "revisit":
        _check_digest(headers["warc-payload-digest"], record.payload)
    return record


def _parse_headers(text: str) -> dict[str, str]:
    fields = [
        _FIELD_PATTERN.fullmatch(line)
        for line in _LINE_FOLD_PATTERN.sub(" ", text).split("\r\n")
    ]
    if not all(fields):
        raise _CorruptRecordError("bad_headers")
    names = [field[1].lower() for field in fields]
    headers = dict(zip(names, (field[2].rstrip() for field in fields)))
    # A required header appears twice when a truncated record runs into the next one.
    if any(names.count(name) != 1 for name in _REQUIRED_HEADERS) or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptRecordError("bad_headers")
    return headers


def _check_digest(declared_digest: str, content: bytes) -> None:
    """Verify ``content`` against a base32 or hexadecimal digest. Unknown algorithms are not checked."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise _CorruptRecordError("bad_digest")
