"""Tests for decoding HTTP response bodies: chunked transfer, compression and charsets."""

from __future__ import annotations

import gzip
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tvmeasure.llm.http_responses import decode_page_text

MAX_BYTES = 1 << 16

CODINGS = [
    ("identity", bytes),
    ("GZIP", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda body: zlib.compress(body, wbits=-zlib.MAX_WBITS)),
    ("deflate, gzip", lambda body: gzip.compress(zlib.compress(body))),
]


def encode_chunked(body: bytes, chunk_size: int) -> bytes:
    chunks = [
        *(
            body[offset : offset + chunk_size]
            for offset in range(0, len(body), chunk_size)
        ),
        b"",
    ]
    return b"".join(
        b"%X;name=value\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks
    )


@settings(deadline=None, database=None)
@given(st.text().map("<p>{}".format), st.sampled_from(CODINGS), st.integers(1, 40))
def test_decodes_chunked_and_compressed_bodies(text, coding, chunk_size):
    content_encoding, encode = coding
    head = f"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\ncontent-encoding: {content_encoding}"
    assert (
        decode_page_text(
            head, encode_chunked(encode(text.encode()), chunk_size), MAX_BYTES
        )
        == text
    )


@pytest.mark.parametrize("body", ["", "<p>plain"])
def test_accepts_body_already_decoded_by_crawler(body):
    head = "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
    assert decode_page_text(head, body.encode(), MAX_BYTES) == body


@pytest.mark.parametrize(
    ("declared", "text", "charset"),
    [
        ("", "é€", "utf-8"),
        ("", "é€", "cp1252"),
        ("; charset=iso-8859-1", "é€", "cp1252"),
        ("; charset=iso-8859-1", "é€", "utf-16"),
        ('; charset="KOI8-R"', "<meta charset=utf-8>мир", "koi8-r"),
        ("; charset=unheard-of", "<META CHARSET='Shift_JIS'>世界", "shift_jis"),
        ("; charset=base64", "<meta charset=utf-16>é", "utf-8"),
    ],
)
def test_detects_charset(declared, text, charset):
    assert (
        decode_page_text(
            f"Content-Type: text/html{declared}", text.encode(charset), MAX_BYTES
        )
        == text
    )


# These payloads are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("head", "payload", "problem"),
    [
        ("Transfer-Encoding: chunked", b"FFFFFFFFFFFFFFFF\r\nshort", "cut short"),
        ("Content-Encoding: gzip", gzip.compress(b"text")[:-4], "cut short"),
        ("Content-Encoding: gzip", b"\x1f\x8bnonsense", "cannot be decompressed"),
        ("Content-Encoding: gzip", gzip.compress(bytes(MAX_BYTES + 1)), "expands"),
        ("Content-Encoding: br", b"text", "not supported"),
    ],
    ids=["chunk", "cut", "nonsense", "bomb", "coding"],
)
def test_undecodable_body_raises_descriptive_error(head, payload, problem):
    with pytest.raises(ValueError, match=problem):
        decode_page_text(head, payload, MAX_BYTES)
