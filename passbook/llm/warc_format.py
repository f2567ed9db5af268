"""Encode and parse WARC 1.1 records (ISO 28500:2017), compressed individually to allow random access by offset."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A gzip member ends with its uncompressed size in little-endian order, so below 16 MiB its last byte is zero.
LAST_BYTE = "\0"
_MAX_MEMBER_BYTES = 2**24 - 1

_BLANK_LINE = b"\r\n\r\n"


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, or several if it reaches 16 MiB. Fields set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    starts = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        gzip.compress(record[start : start + _MAX_MEMBER_BYTES], level, mtime=0)
        for start in starts
    )


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_BLANK_LINE)[2]


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and content block of each record in a plain or gzipped archive."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(_GzipMemberReader(archive))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected the start of a record, not {line[:40]!r}.")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(
                f"Record {fields.get('warc-record-id')} is cut short or has no length."
            )
        yield fields, block


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. ``gzip.GzipFile`` would copy 128 kB for each small member."""

    def __init__(self, archive: bytes) -> None:
        self._archive = memoryview(archive)
        self._position = 0
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while self._position < len(self._archive):
            decoder = self._member or zlib.decompressobj(zlib.MAX_WBITS | 16)
            chunk = self._archive[self._position : self._position + len(buffer)]
            data = decoder.decompress(chunk, len(buffer))
            self._position += len(chunk) - len(
                decoder.unused_data if decoder.eof else decoder.unconsumed_tail
            )
            self._member = None if decoder.eof else decoder
            if data:
                buffer[: len(data)] = data
                return len(data)
        if self._member:
            raise ValueError("The last gzip member is cut short.")
        return 0
