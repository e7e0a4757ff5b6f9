"""Read and write individual Web ARChive (WARC) 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"

# Bytes read and decompressed at a time during a scan. Must be large enough for a record's header.
_READ_CHUNK_BYTES = 64 << 10

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    fields: Mapping[str, object], payload: bytes, with_payload: bool
) -> bytes:
    """Serialize an HTML response record as a gzip member, omitting fields whose value is None."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (len(payload), payload if with_payload else b"")
    )
    content_fields = {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    all_fields = {**fields, **content_fields}.items()
    lines = (f"{name}: {value}" for name, value in all_fields if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        _BLANK_LINE.join([header, block, b""]), zlib.Z_BEST_SPEED, _GZIP_WBITS
    )


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return an uncompressed record's header fields and its content block's start and end."""
    header_size = data.find(_BLANK_LINE)
    header = data[:header_size].decode(errors="replace")
    version, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    start = header_size + len(_BLANK_LINE)
    size = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or min(header_size, size) < 0:
        raise ValueError("not a complete WARC record")
    return fields, start, start + size


def parse_record(data: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Parse a record into its fields (keyed by lowercase name), HTTP headers if any, and payload.

    The record may be uncompressed or gzipped. An HTTP payload is returned as sent, without
    decoding. Raises ``ValueError`` if the record is corrupt.
    """
    try:
        data = (
            zlib.decompress(data, _GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
        )
    except zlib.error as error:
        raise ValueError(f"the record cannot be decompressed: {error}") from error
    fields, start, end = _parse_header(data)
    if end > len(data):
        raise ValueError("not a complete WARC record")
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, data[start:end]
    http_headers, _, payload = data[start:end].partition(_BLANK_LINE)
    return fields, http_headers.decode("latin-1"), payload


def _scan_gzip_member(
    file: pa.NativeFile, offset: int, end: int
) -> tuple[bytes, int, int]:
    """Return a gzip member's first decompressed bytes, decompressed size and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    size = 0
    while not decompressor.eof:
        chunk = decompressor.unconsumed_tail
        if not chunk:
            chunk = file.read_at(min(_READ_CHUNK_BYTES, end - offset), offset)
            offset += len(chunk)
        if not chunk:
            raise ValueError("the last record is cut short")
        decompressed = decompressor.decompress(chunk, _READ_CHUNK_BYTES)
        prefix += decompressed[: _READ_CHUNK_BYTES - len(prefix)]
        size += len(decompressed)
    return prefix, size, offset - len(decompressor.unused_data)


def iter_records(
    file: pa.NativeFile, offset: int, end: int
) -> Iterator[tuple[dict, int, int]]:
    """Yield the fields, offset and length of each record in a byte range, using bounded memory."""
    while offset < end:
        if file.read_at(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC:
            prefix, size, next_offset = _scan_gzip_member(file, offset, end)
            fields, _, block_end = _parse_header(prefix)
            if size > block_end + len(_BLANK_LINE):
                raise ValueError("its records are not compressed one by one")
        else:
            fields, _, block_end = _parse_header(
                file.read_at(min(_READ_CHUNK_BYTES, end - offset), offset)
            )
            next_offset = min(offset + block_end + len(_BLANK_LINE), end)
        yield fields, offset, next_offset - offset
        offset = next_offset
