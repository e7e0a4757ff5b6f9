"""Test lossless web archive round trips and compatibility with stdlib zipfile and gzip."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tvmeasure.llm import archive_writer, queries
from tvmeasure.llm.archive_reader import (
    decode_pages,
    find_archives,
    locate_records,
    read_records,
    resolve_revisits,
)
from tvmeasure.llm.archive_writer import write_archives
from tvmeasure.llm.warc_records import iter_records
from tvmeasure.llm.zip_directory import list_members, iter_member_lines
from tvmeasure.sources.scratch import stage

PAGES_SCHEMA = "page_id long, url string, html string"

ROWS = [
    *[
        (page_id, "http://a.example/", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ],
    (10, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nPK\x05\x06"),
    (11, "http://é.example/a b\r\nWARC-Type: revisit", prose(1, 100_000)),
    *[(page_id, f"http://b.example/{page_id}", "copy") for page_id in range(20, 60)],
    (59, "http://b.example/59", "copy"),
    (None, "", "copy"),
]


def test_sample_pages_match_reference(spark, small):
    def build_expected_row(page_id: int, html: str) -> tuple:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return page_id, len(html.encode()), digest, "response", None

    rows = read_sample_rows(small, "pages", "page_id", "html")
    assert collect_row_counts(queries.archived_pages(spark, small)) == Counter(
        build_expected_row(*row) for row in rows
    )


@pytest.mark.parametrize("least", [0, 4])
def test_edge_cases_round_trip(spark, tmp_path, no_broadcasts, least):
    folder = tmp_path / "web archives é"
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, ROWS)
    ).repartition(2)
    archives_df = write_archives(
        pages_df, str(folder), min_revisit_bytes=least, archive_bytes=3000
    )
    assert archives_df.count() > 2 and sum(
        row.records for row in archives_df.collect()
    ) == len(ROWS)

    expected = Counter()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        canonical_id = max(
            i or 0 for i, _, other_html in ROWS if (other_html or "") == (html or "")
        )
        is_revisit = page_id != canonical_id and len(payload) >= least
        expected[
            page_id,
            payload,
            *(("revisit", canonical_id) if is_revisit else ("response", None)),
        ] += 1
    records_df = read_records(
        locate_records(find_archives(spark, str(folder))), range_bytes=1000
    )
    resolved_df = resolve_revisits(records_df)
    assert (
        collect_row_counts(
            resolved_df, "page_id", "payload", "record_type", "refers_to"
        )
        == expected
    )

    stored_copies = 0
    for path in folder.glob("*.wacz"):
        with zipfile.ZipFile(path) as zip_file:
            for resource in json.loads(zip_file.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(zip_file.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
            stored_copies += gzip.decompress(
                zip_file.read("archive/data.warc.gz")
            ).count(b"copy")
    assert stored_copies == 2


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 10])
def test_reads_central_directory_with_and_without_zip64(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    content = b"a line\n" * 400_000 + b"last"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.writestr("stored é", content)
        zip_file.writestr("deflated", content, zipfile.ZIP_DEFLATED)
        zip_file.writestr(
            "parts.gz", gzip.compress(content[:99]) + gzip.compress(content[99:])
        )
        zip_file.comment = b"PK\x05\x06" * 9
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 10)
    reader = pa.BufferReader(buffer.getvalue())
    actual = {
        member.name: b"\n".join(iter_member_lines(reader, member))
        for member in list_members(reader)
    }
    assert actual == dict.fromkeys(["stored é", "deflated", "parts.gz"], content)
    with pytest.raises(ValueError, match="not a complete ZIP"):
        list(list_members(pa.BufferReader(buffer.getvalue()[:-50])))


def test_reads_only_selected_records_and_reports_corruption(spark, tmp_path):
    valid_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    # Deliberately corrupted for the test.
    bad_digest_record = valid_record.replace(
        b"Content", b"WARC-Payload-Digest: sha1:%b\r\nContent" % (b"A" * 32)
    )
    records = {
        "good": valid_record,
        "cut": gzip.compress(valid_record)[:-12],
        "changed": bad_digest_record,
    }
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as zip_file:
        for name, record in records.items():
            entry = {
                "url": name,
                "filename": name,
                "offset": "3",
                "length": str(len(record)),
            }
            index = f"!meta\n{name} 2020 {json.dumps(entry)}".encode()
            zip_file.writestr(f"archive/{name}", b"..." + record)
            zip_file.writestr(f"indexes/{name}.cdx.gz", gzip.compress(index))
    locations_df = locate_records(find_archives(spark, str(tmp_path)))
    assert collect_row_counts(
        read_records(locations_df.filter("url = 'good'")), "payload"
    ) == Counter([(b"hi",)])
    assert (
        read_records(locations_df, strict=False).filter("error IS NOT NULL").count()
        == 2
    )
    with pytest.raises(Exception, match="other.wacz at"):
        read_records(locations_df).collect()


def test_empty_table(spark, tmp_path):
    archives_df = write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    records_df = resolve_revisits(read_records(locate_records(archives_df)))
    assert records_df.collect() == decode_pages(records_df).collect() == []


def make_warc_record(
    url: str, status_and_headers: str, body: bytes, record_type: str = "response"
) -> bytes:
    """Build a synthetic WARC record that mimics a third-party crawler's output."""
    block = f"HTTP/1.1 {status_and_headers}\r\n\r\n".encode() + body
    return (
        (
            f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{url}>\r\nWARC-Target-URI: {url}\r\n"
            f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
        ).encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_sequential_scan_finds_every_record(pack):
    bodies = [
        b"",
        random.Random(1).randbytes(200_000),
        bytes(1 << 20),
        make_warc_record("in", "200", b""),
    ]
    records = [
        pack(make_warc_record(str(n), "200 OK", body)) for n, body in enumerate(bodies)
    ]
    data = b"".join([b"before", *records, b"after"])
    scanned_records = iter_records(
        pa.BufferReader(data), len("before"), len(data) - len("after")
    )
    assert [
        data[offset : offset + length] for _, offset, length in scanned_records
    ] == records


def test_sequential_scan_rejects_multi_record_and_truncated_gzip_members():
    record = make_warc_record("a", "200 OK", b"text")
    invalid_inputs = {
        "one by one": gzip.compress(record * 2),
        "cut short": gzip.compress(record)[:-3],
    }
    for expected_error, data in invalid_inputs.items():
        with pytest.raises(ValueError, match=expected_error):
            list(iter_records(pa.BufferReader(data), 0, len(data)))


def test_decodes_pages_from_third_party_archive_without_index(spark, tmp_path):
    status_and_headers = "200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip"
    body = gzip.compress("<p>déjà</p>".encode("latin-1"))
    records = [
        make_warc_record("page", status_and_headers, body),
        make_warc_record(
            "again", status_and_headers, b"", "revisit\r\nWARC-Refers-To: <page>"
        ),
        make_warc_record(
            "orphan", status_and_headers, b"", "revisit\r\nWARC-Refers-To: <elsewhere>"
        ),
        make_warc_record("cut", status_and_headers, body[:-9]),
        make_warc_record("gone", "404 Not Found\r\nContent-Type: text/html", b"gone"),
        make_warc_record(
            "logo", "200 OK\r\nContent-Type: image/png\r\nLink: a.html", b"..."
        ),
    ]
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as zip_file:
        zip_file.writestr("a.warc.gz", b"".join(map(gzip.compress, records[:3])))
        zip_file.writestr("b.warc", b"".join(records[3:]))
    # Deliberately corrupted for the test.
    (tmp_path / "broken.wacz").write_bytes((tmp_path / "crawl.wacz").read_bytes()[:-30])

    archives_df = find_archives(spark, str(tmp_path))
    pages_df = decode_pages(
        resolve_revisits(read_records(locate_records(archives_df, strict=False)))
    )
    pages_by_url = {row.url: row for row in pages_df.collect()}
    assert pages_by_url.keys() == {"page", "again", "orphan", "cut", None}
    assert pages_by_url["page"].html == pages_by_url["again"].html == "<p>déjà</p>"
    assert len({row.page_id for row in pages_by_url.values()}) == len(pages_by_url)
    for url, expected_error in {
        "orphan": "not read",
        "cut": "cut short",
        None: "broken.wacz",
    }.items():
        assert (
            pages_by_url[url].html is None and expected_error in pages_by_url[url].error
        )
    with pytest.raises(Exception, match="broken.wacz"):
        locate_records(archives_df).collect()


def test_task_retries_commit_each_record_exactly_once(spark, tmp_path, monkeypatch):
    def stage_with_simulated_retry(df):
        df.collect()
        return stage(df)

    monkeypatch.setattr(archive_writer, "stage", stage_with_simulated_retry)
    write_archives(create_df(spark, PAGES_SCHEMA, ROWS[:6]).coalesce(2), str(tmp_path))
    assert list(tmp_path.glob("*.draft"))
    assert locate_records(find_archives(spark, str(tmp_path))).count() == 6
