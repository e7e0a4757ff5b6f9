"""Pack tokenized documents into training sequences, splitting only those that exceed capacity."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.llm.corpus import doc_id, text_bytes
from tvmeasure.llm.packing_plan import Configuration, plan_packing
from tvmeasure.llm.tokens import Encoder, read_tokenizer
from tvmeasure.llm.words import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    iter_slices,
    split_batches,
)
from tvmeasure.operators.skew import lookup_join
from tvmeasure.session import get_shuffle_partitions
from tvmeasure.sources.scratch import stage

# Approximate maximum size of a salt bucket when ranking chunks of the same length.
_CHUNKS_PER_SALT_BUCKET = 100_000

_SLOT_FIELDS = {
    "length": pa.int64(),
    "first_rank": pa.int64(),
    "end_rank": pa.int64(),
    "copies": pa.int64(),
    "first_sequence": pa.int64(),
    "first_offset": pa.int64(),
}


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it if it exceeds ``capacity`` tokens.

    Only a document's first chunk may be shorter than ``capacity``. Returns one row per chunk with
    ``doc_id``, the chunk index ``piece``, ``start`` and ``length`` in tokens, and ``ids`` as
    little-endian uint32 values. Null or empty text yields one chunk containing ``eos_id``. Every
    row is processed regardless of id. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": read_tokenizer(tokenizer_path)}
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
        worker_cache = broadcast_state.value
        for batch in split_batches(batches, size=4 << 20):
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = Encoder(worker_cache["tokenizer"])
            ids, doc_offsets = worker_cache["encoder"].encode(batch["text"].to_pylist())
            ids = np.insert(ids, doc_offsets[1:], eos_id)
            doc_lengths = np.diff(doc_offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            row_idx = parent_indices(chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            ends = (
                doc_lengths[row_idx]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            byte_offsets = counts_to_offsets(lengths) * ids.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": pa.array(
                        iter_slices(ids.tobytes(), byte_offsets[:-1], byte_offsets[1:]),
                        pa.binary(),
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), text_bytes()).mapInArrow(chunk_batches, schema)


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in chunks.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have between 1 and {capacity} tokens"
        )
    return histogram


def _build_slot_table(plan: Mapping[Configuration, int]) -> pa.Table:
    """Build a lookup table of the chunk rank range for each length in each configuration."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(configuration).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + copies * num_sequences,
            )
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += num_sequences
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_FIELDS, row)) for row in rows], pa.schema(_SLOT_FIELDS)
    )


def _rank_within_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return each chunk as a ``row`` struct with its ``rank`` among chunks of the same ``length``.

    Frequent lengths are salted to avoid skew. Each salt bucket is ranked separately, then offset by
    the total size of the preceding buckets.
    """
    num_partitions = get_shuffle_partitions(chunks.sparkSession)
    bucket_size = min(
        math.ceil((histogram.sum() + 1) / (4 * num_partitions)), _CHUNKS_PER_SALT_BUCKET
    )
    num_buckets = F.expr(f"array({', '.join(map(str, histogram // bucket_size + 1))})")[
        F.col("length")
    ]
    rows = chunks.select(F.struct("*").alias("row"), F.col("length").cast("long"))
    rows = rows.withColumn("lane", F.pmod(F.xxhash64("row"), num_buckets))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets = rows.groupBy("length", "lane").count().withColumn("before", bucket_offset)
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("row")) - 1
    )
    ranked_rows = rows.withColumn("place", rank_in_bucket).join(
        offsets, ["length", "lane"]
    )
    return ranked_rows.select(
        "row", "length", (F.col("before") + F.col("place")).alias("rank")
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Only the
    length histogram is collected to the driver. Duplicate rows each get their own slot; other
    chunks of equal length are ordered by their column values, so task retries are deterministic.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` for a null
    or out-of-range length.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"))
    histogram = _compute_length_histogram(chunks, capacity)
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram))
    )
    slots_by_length = slots.groupBy("length").agg(
        F.collect_list(F.struct("*")).alias("slots")
    )
    rank = F.col("rank")
    matching_slots = F.filter(
        "slots", lambda slot: (slot["first_rank"] <= rank) & (rank < slot["end_rank"])
    )
    return (
        lookup_join(_rank_within_length(chunks, histogram), slots_by_length, "length")
        .select("row", "rank", F.inline(matching_slots))
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the chunks' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
