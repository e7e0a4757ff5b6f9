"""Read ZIP-packaged web archives (WACZ) without extracting them.

ZIP directories and indexes are loaded into a DataFrame of record locations, which can be filtered
before any records are fetched. The remaining records are fetched with range reads, so many tasks
can read one archive in parallel.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tvmeasure.llm.http_responses import decode_page_text
from tvmeasure.llm.warc_records import parse_record, payload_digest, iter_records
from tvmeasure.llm.zip_directory import STORED, Member, list_members, iter_member_lines
from tvmeasure.operators.skew import lookup_join
from tvmeasure.session import get_shuffle_partitions
from tvmeasure.sources.files import locate_in_task
from tvmeasure.sources.scratch import stage

_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_WARC_NAME = re.compile(r".*\.warc(\.gz)?")
_LONG = re.compile(r"-?[0-9]{1,19}")
_HTML_RESPONSE = r"(?is)\AHTTP/\S+ 200\b.*\ncontent-type:[^\n]*html"

# Records separated by at most this many bytes are coalesced into a single read.
_MAX_GAP_BYTES = 64 << 10

# Flush the batch of decoded pages once it reaches this size.
_BATCH_BYTES = 4 << 20

_LOCATIONS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "url": pa.string(),
        "mime": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "error": pa.string(),
    }
)


def _open(path: str) -> pa.NativeFile:
    file_system, fs_path = locate_in_task(path)
    return file_system.open_input_file(fs_path)


def find_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``path`` of every ``.wacz`` file under ``directory``, searching recursively."""
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def _read_index_locations(
    file: pa.NativeFile, members: list[Member], index: Member
) -> Iterator[dict]:
    stored_members = {basename(m.name): m for m in members if m.method == STORED}
    for line in iter_member_lines(file, index):
        if line.strip() and not line.startswith(b"!"):
            entry = json.loads(line.split(b" ", 2)[-1])
            member = stored_members.get(basename(entry["filename"]))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if member is None or not 0 <= offset <= offset + length <= member.size:
                raise ValueError(
                    f"{entry['filename']} is missing, compressed or too short"
                )
            metadata = {"url": entry.get("url"), "mime": entry.get("mime")}
            yield metadata | {"offset": member.start + offset, "length": length}


def _scan_warc_locations(file: pa.NativeFile, members: list[Member]) -> Iterator[dict]:
    members = [member for member in members if _WARC_NAME.fullmatch(member.name)]
    if not members or any(member.method != STORED for member in members):
        raise ValueError("its record files are missing or compressed")
    for member in members:
        for fields, offset, length in iter_records(
            file, member.start, member.start + member.size
        ):
            yield {
                "url": fields.get("warc-target-uri"),
                "offset": offset,
                "length": length,
            }


def _read_locations(path: str, strict: bool) -> Iterator[dict]:
    try:
        with _open(path) as file:
            members = list(list_members(file))
            indexes = [
                member for member in members if _INDEX_NAME.fullmatch(member.name)
            ]
            for index in indexes:
                yield from _read_index_locations(file, members, index)
            if not indexes:
                yield from _scan_warc_locations(file, members)
    except (ValueError, KeyError, TypeError, struct.error, zlib.error) as error:
        message = f"cannot read the archive {path}: {error}"
        if strict:
            raise ValueError(message) from error
        yield {"error": message}


def locate_records(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Return the ``path``, ``url``, ``mime``, ``offset`` and ``length`` of each indexed record.

    The ``path`` column of ``archives`` must hold URIs that Arrow's file systems can open. Null and
    duplicate paths are skipped. An archive without an index is scanned sequentially, and all its
    records are listed with a null ``mime``.

    A corrupt ZIP directory or index fails the job. With ``strict=False``, that archive's output
    ends with an ``error`` row instead. Storage errors always fail the task so Spark can retry it.
    """

    def locate_in_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        locations = (
            location | {"path": path}
            for path in paths
            for location in _read_locations(path, strict)
        )
        while rows := list(islice(locations, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, _LOCATIONS_SCHEMA)

    paths = archives.select("path").dropna()
    paths = paths.repartition(
        get_shuffle_partitions(archives.sparkSession), "path"
    ).distinct()
    return paths.mapInArrow(locate_in_partition, from_arrow_schema(_LOCATIONS_SCHEMA))


def _read_byte_ranges(path: str, spans: list[dict]) -> Iterator[bytes]:
    """Yield the bytes for each of the sorted ``spans``, coalescing nearby spans into one read."""
    span_groups = [[spans[0]]]
    for prev_span, span in zip(spans, spans[1:]):
        if not 0 <= span["start"] - prev_span["end"] <= _MAX_GAP_BYTES:
            span_groups.append([])
        span_groups[-1].append(span)
    with _open(path) as file:
        for group in span_groups:
            offset = group[0]["start"]
            data = file.read_at(group[-1]["end"] - offset, offset)
            yield from (
                data[span["start"] - offset : span["end"] - offset] for span in group
            )


def _parse_record_row(data: bytes) -> dict:
    fields, http_head, payload = parse_record(data)
    page_id = fields.get("warc-page-id", "")
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if _LONG.fullmatch(page_id) else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
    }
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    if record["record_type"] == "revisit":
        original_id = fields.get("warc-refers-to")
        return record | {
            "refers_to_record": original_id,
            "payload_digest": declared_digest,
        }
    digest = payload_digest(payload)
    if declared_digest not in (None, digest):
        raise ValueError("the payload does not have its declared digest")
    record |= {"http_head": http_head, "payload": payload}
    return record | {"payload_bytes": len(payload), "payload_digest": digest}


def read_records(
    locations: DataFrame, strict: bool = True, range_bytes: int = 4 << 20
) -> DataFrame:
    """Fetch and parse the records at ``locations``, any subset of :func:`locate_records` output.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``refers_to_record``,
    ``http_head``, ``payload``, ``payload_bytes`` and the base-32 SHA-1 ``payload_digest``. Of the
    last four columns, revisit records populate only the digest.

    A corrupt record fails the job. With ``strict=False``, it yields a row with only ``error`` set.
    A location that already has an error always yields such a row. Each archive is split into
    ranges of ``range_bytes``, which are distributed across tasks.
    """

    def parse_span(path: str, span: dict, data: bytes) -> dict:
        try:
            return _parse_record_row(data)
        except ValueError as error:
            message = f"{path} at {span['start']}: {error}"
            if strict:
                raise ValueError(message) from error
            return {"error": message}

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                path, spans = (
                    batch["path"][row_idx].as_py(),
                    batch["spans"][row_idx].as_py(),
                )
                if spans[0]["error"]:
                    records = spans
                else:
                    records = [
                        parse_span(path, *pair)
                        for pair in zip(spans, _read_byte_ranges(path, spans))
                    ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    span = F.struct(
        F.col("offset").alias("start"), F.expr("offset + length").alias("end"), "error"
    )
    range_id = F.floor(F.col("offset") / range_bytes).alias("stretch")
    return (
        locations.select("path", range_id, span.alias("span"))
        .repartition(get_shuffle_partitions(locations.sparkSession), "path", "stretch")
        .groupBy("path", "stretch")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit record to its original response to fill in the payload.

    The response's page ID is added as ``refers_to``. Drop ``http_head`` and ``payload`` first if
    only sizes and digests are needed. Revisits with no matching response keep their null values.
    """
    records = stage(records)
    payload_cols = sorted(
        {"http_head", "payload", "payload_bytes"}.intersection(records.columns)
    )
    is_revisit = F.col("refers_to_record").isNotNull()
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    responses = stage(
        non_revisits.selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
        )
        .join(
            revisits.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = lookup_join(
        revisits.drop(*payload_cols), responses, "refers_to_record", how="left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def decode_pages(records: DataFrame, max_bytes: int = 256 << 20) -> DataFrame:
    """Decode HTTP 200 HTML responses and their revisits into ``page_id``, ``url`` and ``html``.

    ``records`` is the output of :func:`resolve_revisits`. A missing page ID falls back to a hash
    of the record ID. :func:`decode_page_text` handles chunked encoding, compression and charsets.

    ``html`` is null and ``error`` holds the cause if the body is corrupt or decompresses to more
    than ``max_bytes``, the revisit is unresolved, or the record already had an error.
    """

    def decode_row(row: dict) -> dict:
        http_head = row.pop("http_head")
        payload = row.pop("payload")
        if payload is None:
            return row | {
                "error": row["error"] or "the response that it revisits was not read"
            }
        try:
            return row | {
                "html": decode_page_text(http_head, payload, max_bytes).encode(
                    errors="replace"
                )
            }
        except ValueError as error:
            return row | {"error": str(error)}

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_struct_array()):
            pages.append(decode_row(row.as_py()))
            buffered_bytes += (
                sum(len(pages[-1].get(name) or "") for name in ("url", "html", "error"))
                + 1
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)
                pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)

    page_id = F.coalesce(
        "page_id", F.when(F.col("record_id").isNotNull(), F.xxhash64("record_id"))
    )
    return (
        records.where(
            F.col("http_head").rlike(_HTML_RESPONSE) | F.col("payload").isNull()
        )
        .select(page_id.alias("page_id"), "url", "http_head", "payload", "error")
        .mapInArrow(decode_partition, from_arrow_schema(_PAGES_SCHEMA))
    )
