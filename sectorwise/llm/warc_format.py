"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 6
_RECORD_END = b"\r\n\r\n"
_FEED_BYTES = 1 << 13
_READ_BYTES = 1 << 20
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A record from the gzip member at ``offset``. Header names are lowercase. Corrupt records have ``error`` set."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


class _FramingError(ValueError):
    """Raised when a member lacks a valid header, a block of the declared length or a record terminator."""


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(digest_header: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest header into its algorithm and value. A malformed value is returned as empty."""
    algorithm, _, value = digest_header.lower().replace("-", "").partition(":")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(value.upper() + "=" * (-len(value) % 8))
    except (TypeError, ValueError):
        return algorithm, b""


def make_member(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the block's digest and length and omitting headers set to None."""
    headers = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + _RECORD_END, _GZIP_LEVEL, mtime=0
    )


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the stream's current position."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _FEED_BYTES
            )
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise zlib.error("the member is cut off")
        return 0

    def end(self) -> int:
        """Return the stream offset just past the member. Only valid once the member has been fully read."""
        return self._stream.tell() - len(self._inflater.unused_data)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    Corruption is always reported in ``error``: 'bad_digest' for a block or payload digest mismatch, and 'bad_framing'
    or 'bad_gzip' for an unreadable member. Reading resumes at the next member.
    """
    offset = 0
    while stream.read(1):
        stream.seek(offset)
        member = _GzipMemberReader(stream)
        reader = io.BufferedReader(member)
        try:
            has_more = reader.peek(1)
            while has_more:
                headers, block = _read_frame(reader)
                # Peek ahead so that zlib verifies the member's checksum before its last record is yielded.
                has_more = reader.peek(1)
                yield _verify_record(offset, headers, block)
            offset = member.end()
        except (zlib.error, _FramingError) as exc:
            yield Record(
                offset,
                {},
                None,
                "bad_framing" if isinstance(exc, _FramingError) else "bad_gzip",
            )
            offset = _find_next_member(stream, offset + 1)
        stream.seek(offset)


def _read_frame(reader: io.BufferedReader) -> tuple[dict[str, str], bytes]:
    if not reader.readline(_READ_BYTES).startswith(b"WARC/"):
        raise _FramingError
    headers, name = {}, None
    while (line := reader.readline(_READ_BYTES).decode(errors="replace")) not in (
        "\r\n",
        "\n",
    ):
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
        else:
            raise _FramingError
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise _FramingError

    # Content-Length is untrusted, so read the block incrementally instead of allocating it up front.
    parts = []
    remaining = int(headers["content-length"])
    while remaining and (part := reader.read(min(remaining, _READ_BYTES))):
        parts.append(part)
        remaining -= len(part)
    if reader.read(len(_RECORD_END)) != _RECORD_END:
        raise _FramingError
    return headers, b"".join(parts)


def _matches(digest_header: str | None, data: bytes) -> bool:
    algorithm, expected = parse_digest(digest_header) if digest_header else (None, b"")
    return (
        algorithm not in _ALGORITHMS
        or hashlib.new(algorithm, data).digest() == expected
    )


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    """Verify digests and extract the payload (the block minus any HTTP header). Revisits store only its digest."""
    is_valid = _matches(headers.get("warc-block-digest"), block)
    payload = None
    if headers.get("warc-type") != "revisit":
        payload = block
        if headers.get("content-type", "").startswith("application/http"):
            blank_line = re.search(rb"\n\r?\n", block)
            payload = block[blank_line.end() :] if blank_line else b""
        is_valid &= _matches(headers.get("warc-payload-digest"), payload)
    return Record(offset, headers, payload, None if is_valid else "bad_digest")


def _find_next_member(stream: BinaryIO, offset: int) -> int:
    """Return the position of the next gzip magic bytes at or after ``offset``, or the end of the stream."""
    while True:
        stream.seek(offset)
        data = stream.read(_FEED_BYTES)
        if _GZIP_MAGIC in data:
            return offset + data.index(_GZIP_MAGIC)
        if len(data) < _FEED_BYTES:
            return offset + len(data)
        offset += len(data) - len(_GZIP_MAGIC) + 1
