"""List and read ZIP archive members using range reads, without extracting the archive."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, offset))


# ZIP format records and constants. The struct layouts skip unused fields.
_END = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 1 << 20


class Member(NamedTuple):
    """A ZIP archive member, with its compression ``method`` and the byte range of its data."""

    name: str
    method: int
    start: int
    size: int


def _read_central_directory(file: pa.NativeFile) -> bytes:
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment can also contain the signature. Find the record whose comment ends at EOF.
    eocd_offset = tail.rfind(_END.signature, 0, max(len(tail) - _END.size + 4, 0))
    while eocd_offset >= 0 and eocd_offset + _END.size + _END.unpack(tail, eocd_offset)[
        2
    ] != len(tail):
        eocd_offset = tail.rfind(_END.signature, 0, eocd_offset)
    if eocd_offset < 0:
        raise ValueError("not a complete ZIP file")
    size, start, _ = _END.unpack(tail, eocd_offset)
    locator_offset = eocd_offset - _ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_LOCATOR.signature, locator_offset
    ):
        size, start = _ZIP64_END.read(
            file, *_ZIP64_LOCATOR.unpack(tail, locator_offset)
        )
    return file.read_at(size, start)


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Return the sizes and offset, reading overflowed values from the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return list(values)


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in the central directory. Raise ``ValueError`` if it cannot be read."""
    directory = _read_central_directory(file)
    offset = 0
    while offset < len(directory):
        fields = _ENTRY.unpack(directory, offset)
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        name_end = offset + _ENTRY.size + name_size
        name = directory[name_end - name_size : name_end].decode(errors="replace")
        if flags & 1:
            raise ValueError(f"{name} is encrypted")
        extra = directory[name_end : name_end + extra_size]
        _, compressed_size, header_offset = _resolve_zip64_values(
            (file_size, compressed_size, header_offset), extra
        )
        start = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_offset))
        )
        yield Member(name, method, start, compressed_size)
        offset = name_end + extra_size + comment_size


def _decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Yield decompressed chunks of bounded size, handling concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
            else:
                chunk = decompressor.unconsumed_tail
    yield decompressor.flush()


def iter_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may itself be a ``.gz`` file."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unsupported compression method {member.method}"
        )
    end = member.start + member.size
    offsets = range(member.start, end, _CHUNK_BYTES)
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset) for offset in offsets
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line
