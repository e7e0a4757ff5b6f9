"""Decode a raw HTTP response into page text."""

from __future__ import annotations

import codecs
import re
import zlib

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = r"""charset\s*=\s*["']?\s*([\w.:-]+)"""

# Number of leading bytes that browsers scan for a charset declaration.
_PRESCAN_BYTES = 1024

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Charsets that browsers decode with a superset encoding.
_ENCODING_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
}


def _get_header(headers: str, name: str) -> str:
    """Return all values of the named header, lowercased and joined with commas."""
    return ",".join(re.findall(rf"^{name}:(.*)", headers.lower(), re.MULTILINE))


def _decode_chunked(data: bytes) -> bytes:
    # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    if not _CHUNK_SIZE.match(data):
        return data
    chunks, offset = [], 0
    while offset < len(data) and (size_match := _CHUNK_SIZE.match(data, offset)):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(data[size_match.end() : offset])
    raise ValueError("the chunked body is cut short")


def _decompress(data: bytes, encoding: str, max_bytes: int) -> bytes:
    if not data or encoding != "deflate" and not data.startswith(b"\x1f\x8b"):
        return data
    # Servers send "deflate" both with and without the required zlib header.
    is_raw_deflate = encoding == "deflate" and (
        data[0] & 0x0F != 8 or int.from_bytes(data[:2]) % 31
    )
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else 32 + zlib.MAX_WBITS
    )
    try:
        body = decompressor.decompress(data, max_bytes + 1)
    except zlib.error as error:
        raise ValueError(f"the body cannot be decompressed: {error}") from error
    if len(body) > max_bytes:
        raise ValueError(f"the body expands to more than {max_bytes} bytes")
    if not decompressor.eof:
        raise ValueError("the compressed body is cut short")
    return body


def _decode_body(headers: str, payload: bytes, max_bytes: int) -> bytes:
    encodings = f"{_get_header(headers, 'content-encoding')},{_get_header(headers, 'transfer-encoding')}"
    for encoding in reversed(re.findall(r"[\w-]+", encodings)):
        if encoding == "chunked":
            payload = _decode_chunked(payload)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            payload = _decompress(payload, encoding, max_bytes)
        elif encoding != "identity":
            raise ValueError(f"the coding {encoding} is not supported")
    return payload


def decode_page_text(headers: str, payload: bytes, max_bytes: int) -> str:
    """Decode an HTTP payload to text, given the response's status line and headers.

    Supports chunked, gzip and deflate encodings. Charset precedence is the byte order mark, the
    Content-Type header, a ``<meta>`` tag, UTF-8 if the bytes are valid, and finally Windows-1252.
    Raises ``ValueError`` for a corrupt body, an unsupported content or transfer encoding, or a
    decompressed size above ``max_bytes``.
    """
    body = _decode_body(headers, payload, max_bytes)
    prefix = body[:_PRESCAN_BYTES].decode("latin-1").lower()
    charset_labels = [
        *[
            charset
            for bom, charset in _BYTE_ORDER_MARKS.items()
            if body.startswith(bom)
        ],
        *re.findall(_CHARSET, _get_header(headers, "content-type")),
        # Ignore UTF-16 declarations: a <meta> tag readable as single-byte text cannot be UTF-16.
        *[
            name
            for name in re.findall(f"<meta[^>]*?{_CHARSET}", prefix)
            if "utf-16" not in name
        ],
    ]
    for label in charset_labels:
        try:
            charset = codecs.lookup(label).name
            return body.decode(_ENCODING_OVERRIDES.get(charset, charset), "replace")
        except (LookupError, UnicodeError):
            continue
    try:
        return body.decode()
    except UnicodeDecodeError:
        return body.decode("cp1252", "replace")
