"""Write pages to ZIP-packaged web archives (WACZ) with payload deduplication."""

from __future__ import annotations

import hashlib
import json
import string
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.llm.corpus import text_or_empty
from tvmeasure.llm.warc_records import REVISIT_PROFILE, format_record, payload_digest
from tvmeasure.llm.words import split_batches
from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.files import create_qualified_dir, locate_in_task
from tvmeasure.sources.scratch import stage

_WARC_FILENAME = "data.warc.gz"
_TEMP_SUFFIX = ".draft"
_ARCHIVES_SCHEMA = "path string, records long"

# Cap the records per archive because its index is sorted in memory.
_MAX_RECORDS = 100_000


def _sanitize_url(url: str | None) -> str:
    """Percent-encode URL characters that would break a WARC header or an index line."""
    return quote(url or "about:blank", safe=string.punctuation)


def _surt_key(target_uri: str) -> str:
    """Return the SURT index sort key: the URL with its scheme removed and host labels reversed."""
    host, _, rest = (
        target_uri.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    )
    return f"{','.join(reversed(host.split('.')))})/{rest}"


def _record_id(page: dict, content_hash: bytes) -> str:
    digest = hashlib.sha256(
        f"{page['page_id']} {page['url']}".encode() + content_hash
    ).digest()
    return f"<urn:uuid:{UUID(bytes=digest[:16], version=4)}>"


def _build_record(row: dict, date: str) -> tuple[bytes, dict]:
    """Build the serialized WARC record and the index entry for a row."""
    page, original = row["page"], row["original"]
    target_uri = _sanitize_url(page["url"])
    digest = f"sha1:{payload_digest(row['payload'])}"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, row["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, row["content"])
        fields["WARC-Refers-To-Target-URI"] = _sanitize_url(original["url"])
        fields["WARC-Refers-To-Date"] = date
    entry = {
        "url": target_uri,
        "mime": "warc/revisit" if original else "text/html",
        "digest": digest,
    }
    return format_record(fields, row["payload"], with_payload=not original), entry


def _write_archive(
    path: str, rows: Iterator[dict], captured_at: datetime, max_bytes: int
) -> int:
    """Write rows until the input is exhausted or the archive is full; return the record count."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index, resources = [], []
    pages = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}]

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            record, entry = _build_record(row, date)
            entry |= {
                "status": 200,
                "filename": _WARC_FILENAME,
                "offset": offset,
                "length": len(record),
            }
            index.append(
                f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n".encode()
            )
            pages.append({"url": entry["url"], "ts": date})
            offset += len(record)
            yield record
            if offset >= max_bytes or len(index) >= _MAX_RECORDS:
                return

    def write_member(
        name: str, chunks: Iterable[bytes], method: int = zipfile.ZIP_DEFLATED
    ) -> None:
        member = zipfile.ZipInfo(name)
        digest = hashlib.sha256()
        member.compress_type = method
        with zip_file.open(member, "w", force_zip64=True) as stream:
            for chunk in chunks:
                stream.write(chunk)
                digest.update(chunk)
        metadata = {"hash": f"sha256:{digest.hexdigest()}", "bytes": member.file_size}
        resources.append({"name": name.rpartition("/")[2], "path": name, **metadata})

    file_system, fs_path = locate_in_task(path)
    with (
        file_system.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as file,
        zipfile.ZipFile(file, "w") as zip_file,
    ):
        write_member(
            f"archive/{_WARC_FILENAME}", serialize_records(), zipfile.ZIP_STORED
        )
        write_member("indexes/index.cdxj", sorted(index))
        write_member(
            "pages/pages.jsonl", (f"{json.dumps(page)}\n".encode() for page in pages)
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        write_member("datapackage.json", [json.dumps(manifest).encode()])
    return len(index)


def _commit_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename temporary archives to their final paths. Retries skip those already committed."""
    for batch in batches:
        for file_system, fs_path in map(locate_in_task, batch["path"].to_pylist()):
            if file_system.get_file_info(fs_path).type == FileType.NotFound:
                file_system.move(fs_path + _TEMP_SUFFIX, fs_path)
        yield batch


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` and ``payload``, plus the ``original`` page for revisit records."""
    hashed_pages = pages.select(
        F.struct(
            F.col("page_id").cast("long").alias("page_id"),
            F.make_valid_utf8("url").alias("url"),
        ).alias("page"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    joined = lookup_join(
        hashed_pages, stage(originals.drop("copies")), "content", how="left"
    )
    return joined.withColumn("original", F.nullif("original", "page"))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Eagerly write one record per row and return each archive's ``path`` and ``records`` count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` (ties broken by ``url``) is written as the response and the rest as revisits.
    ``captured_at`` is the record timestamp in UTC. Tasks write to ``output_dir`` through Arrow's
    file systems and roll over to a new archive after ``archive_bytes``.

    Archives keep a temporary suffix until all are written. Only those from task attempts that
    Spark accepted are then renamed to ``.wacz``, so failed or retried tasks never expose partial
    or duplicate archives to readers.

    Null HTML becomes an empty payload, a null or empty URL is written as ``about:blank``, and a
    null ID sorts lowest. Rows that match on all three produce identical records. Pages are never
    truncated, other columns are ignored, and empty input produces no archives.
    """
    root = create_qualified_dir(pages.sparkSession, output_dir)
    captured_at = captured_at or datetime.now(UTC)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        for first_row in rows:
            path = f"{root}/{uuid4().hex}.wacz"
            count = _write_archive(
                path + _TEMP_SUFFIX,
                chain([first_row], rows),
                captured_at,
                archive_bytes,
            )
            yield pa.record_batch({"path": [path], "records": [count]})

    uncommitted = stage(
        _with_originals(pages, min_revisit_bytes).mapInArrow(
            write_partition, _ARCHIVES_SCHEMA
        )
    )
    return stage(uncommitted.mapInArrow(_commit_archives, _ARCHIVES_SCHEMA))
