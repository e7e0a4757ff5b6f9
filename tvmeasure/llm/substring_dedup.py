"""Substring deduplication across a corpus, using a count-min sketch as a prefilter.

Documents are partitioned once into blocks of bounded size, and window hashes into the same number
of shards. The sketch is also sharded, so it scales with the corpus and is never collected or
broadcast.

1. Each block builds a sketch of its windows. Each shard merges its part of those sketches and
   reports the windows estimated to occur at least twice. Count-min never underestimates.
2. Each block sends the distinct 128-bit digests of only those candidate windows for exact
   grouping. Each shard reports every occurrence after the first as a duplicate.
3. Each block removes the words covered by duplicate windows.

Messages between blocks and shards are packed arrays, one row per (block, shard) pair. This limits
skew: even a passage shared by a third of all documents adds only one entry per block to its shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tvmeasure.llm.corpus import doc_id, text_bytes
from tvmeasure.llm.words import (
    HASH_MULTIPLIER,
    WordBuffer,
    mix_hash,
    counts_to_offsets,
    iter_slices,
    merge_overlapping_spans,
)
from tvmeasure.session import get_shuffle_partitions

# These settings give a false positive rate of about 1 in 300 unique windows.
_SKETCH_DEPTH = 4
_COUNTERS_PER_WINDOW = 4

# Per-row memory overhead in a task, excluding the text.
_ROW_BYTES = 64

_HALF_BITS = np.uint64(32)
_MAX_ID = np.iinfo(np.int64).max

_SKETCHES_SCHEMA = "shard long, block long, addresses binary, counts binary"
_ESTIMATES_SCHEMA = "block long, shard long, repeated binary"
_CANDIDATES_SCHEMA = "shard long, block long, digests binary, doc_ids binary, firsts binary, later binary"
_DUPLICATES_SCHEMA = "block long, later binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text binary"
)


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary message."""
    byte_offsets = (offsets * values.itemsize * math.prod(values.shape[1:])).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(messages: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack binary messages into a single flat array."""
    message_list = pa.ListArray.from_arrays(
        [0, len(messages)], messages.combine_chunks()
    )
    return np.frombuffer(pc.binary_join(message_list, b"")[0].as_py(), dtype)


def _offsets(messages: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the offsets of the messages in the unpacked array."""
    return counts_to_offsets(
        pc.binary_length(messages).to_numpy() // np.dtype(dtype).itemsize
    )


def _scale_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to the range ``[0, num_buckets)``, preserving their order."""
    return (hashes >> _HALF_BITS) * np.uint64(num_buckets) >> _HALF_BITS


def _is_group_start(digests: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted digests that differ from their predecessor."""
    is_start = np.ones(len(digests), bool)
    is_start[1:] = (digests[1:] != digests[:-1]).any(axis=1)
    return is_start


def count_min_estimates(addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a count-min sketch and return an upper bound on each address's total count."""
    width = _COUNTERS_PER_WINDOW * len(addresses)
    estimates = np.full(len(addresses), np.iinfo(np.uint32).max, np.uint32)
    for row in range(_SKETCH_DEPTH):
        buckets = _scale_hashes(
            mix_hash(addresses + (np.uint64(row) << _HALF_BITS)), width
        ).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """Merge all block sketches for one shard and flag each block's likely repeated addresses."""
    counts = _unpack(sketches["counts"], np.uint8).astype(np.uint32)
    estimates = count_min_estimates(_unpack(sketches["addresses"], np.uint32), counts)
    repeated = _pack(estimates > 1, _offsets(sketches["counts"], np.uint8))
    return sketches.select(["block", "shard"]).append_column("repeated", repeated)


def _find_exact_duplicates(candidates: pa.Table) -> pa.Table:
    """Return each block's duplicate windows for one shard, excluding first occurrences."""
    candidates = candidates.sort_by("block")
    digests = _unpack(candidates["digests"], np.uint64).reshape(-1, 2)
    order = np.lexsort(
        (_unpack(candidates["doc_ids"], np.int64), digests[:, 1], digests[:, 0])
    )
    dup_indices = np.sort(order[~_is_group_start(digests[order])])
    offsets = _offsets(candidates["firsts"], np.uint32)
    cross_block_dups = _pack(
        _unpack(candidates["firsts"], np.uint32)[dup_indices],
        np.searchsorted(dup_indices, offsets),
    )
    duplicates = pc.binary_join_element_wise(cross_block_dups, candidates["later"], b"")
    return pa.table({"block": candidates["block"], "later": duplicates})


def _read_sorted_block(rows: pa.Table) -> tuple[pa.Table, WordBuffer]:
    """Read a block in corpus order so that word indices are stable across passes and retries."""
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "draw", "text")])
    return rows, WordBuffer(rows["text"].to_pylist())


def _drop_redundant_windows(starts: np.ndarray, window: int) -> np.ndarray:
    """Return a subset of the sorted window starts that covers the same words."""
    keep_mask = np.ones(len(starts), bool)
    keep_mask[1:-1] = (starts[2:] - starts[:-2] > 2) | (
        starts[1:-1] % max(window - 1, 1) == 0
    )
    return starts[keep_mask]


def _remove_word_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given byte spans from a text, along with the whitespace after each."""
    remaining_parts = iter_slices(text, ends, np.append(starts[1:], len(text)))
    return text[: starts[0]] + b"".join(map(bytes.lstrip, remaining_parts))


@dataclass(frozen=True)
class _BlockDeduplicator:
    """Per-block logic for the three deduplication passes."""

    window: int
    shards: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Build the block's sketch in sparse form.

        A window's 32-bit address determines its counter in every row of its shard's sketch. Counts
        are capped at two because the second pass only needs to know whether a window repeats.
        """
        addresses, counts = np.unique(
            self._addresses(_read_sorted_block(rows)[1]), return_counts=True
        )
        shards, sizes = np.unique(addresses >> _HALF_BITS, return_counts=True)
        return pa.table(
            {
                **self._envelopes(rows, shards),
                "addresses": _pack(
                    addresses.astype(np.uint32), counts_to_offsets(sizes)
                ),
                "counts": _pack(
                    np.minimum(counts, 2).astype(np.uint8), counts_to_offsets(sizes)
                ),
            }
        )

    def candidates(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return likely repeated windows, split into in-block first occurrences and duplicates."""
        rows, words = _read_sorted_block(rows)
        is_candidate = _unpack(estimates.sort_by("shard")["repeated"], bool)
        is_candidate = is_candidate[
            np.unique(self._addresses(words), return_inverse=True)[1]
        ]
        starts = words.windows(self.window)[is_candidate]
        digests = map(
            xxhash.xxh3_128_digest, words.joined(starts, starts + self.window)
        )
        digests = (
            np.fromiter(digests, "S16", len(starts)).view(np.uint64).reshape(-1, 2)
        )

        order = np.lexsort((digests[:, 1], digests[:, 0]))
        first_indices = order[_is_group_start(digests[order])]
        shard_ids = _scale_hashes(digests[first_indices, 0], self.shards)
        # Keep text order within each shard so that doc ids form runs and compress well.
        first_indices = first_indices[np.lexsort((first_indices, shard_ids))]
        shards, sizes = np.unique(shard_ids, return_counts=True)
        doc_ids = (
            rows["doc_id"]
            .fill_null(_MAX_ID)
            .to_numpy()[words.text_of(starts[first_indices])]
        )
        # In-block duplicates need no further check. They pass through, split evenly across messages.
        local_dups = _drop_redundant_windows(
            np.delete(starts, first_indices), self.window
        ).astype(np.uint32)
        return pa.table(
            {
                **self._envelopes(rows, shards),
                "digests": _pack(digests[first_indices], counts_to_offsets(sizes)),
                "doc_ids": _pack(doc_ids, counts_to_offsets(sizes)),
                "firsts": _pack(
                    starts[first_indices].astype(np.uint32), counts_to_offsets(sizes)
                ),
                "later": _pack(
                    local_dups,
                    np.linspace(0, len(local_dups), len(shards) + 1, dtype=np.int64),
                ),
            }
        )

    def remove(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from the block's documents."""
        rows, words = _read_sorted_block(rows)
        starts = _unpack(duplicates["later"], np.uint32).astype(np.int64)
        starts, ends = merge_overlapping_spans(starts, starts + self.window)
        byte_starts, byte_ends = words.byte_spans(starts, ends)
        offsets = np.searchsorted(starts, words.bounds)
        texts = rows["text"].to_pylist()
        for row in np.flatnonzero(np.diff(offsets)):
            row_spans = slice(offsets[row], offsets[row + 1])
            texts[row] = _remove_word_spans(
                texts[row], byte_starts[row_spans], byte_ends[row_spans]
            )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(counts_to_offsets(ends - starts)[offsets]),
                "removed": words.span_lists(starts, ends),
                "text": pa.array(texts, pa.binary()),
            }
        )

    def _addresses(self, words: WordBuffer) -> np.ndarray:
        """Return a key per window: the shard in the high 32 bits, the address in the low 32."""
        word_hashes = words.rough_hashes()
        hashes = np.zeros(max(len(word_hashes) - self.window + 1, 0), np.uint64)
        for offset in range(self.window):
            hashes *= HASH_MULTIPLIER
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes = mix_hash(hashes[words.windows(self.window)])
        return _scale_hashes(hashes, self.shards) << _HALF_BITS | hashes.astype(
            np.uint32
        )

    @staticmethod
    def _envelopes(rows: pa.Table, shards: np.ndarray) -> dict[str, np.ndarray]:
        block_ids = np.full(len(shards), rows["block"][0].as_py(), np.int64)
        return {"shard": shards.astype(np.int64), "block": block_ids}


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by ``doc_id``, then by position in the text, based on the original input. Each output row has
    ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges and the remaining ``text``
    with its spacing preserved. ``block_bytes`` only limits how much text a task holds at a time.

    Null texts become empty, and texts shorter than a window are unchanged. Null ids sort last.
    Rows with the same id are ordered by a hash of their text, so if two rows are identical, one
    keeps its windows and the other has them removed.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(doc_id(), text_bytes())
    (total_bytes,) = texts.agg(
        F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)
    ).first()
    shuffle_partitions = get_shuffle_partitions(docs.sparkSession)
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), shuffle_partitions)
    num_partitions = min(num_blocks, 4 * shuffle_partitions)
    deduplicator = _BlockDeduplicator(window, shards=num_blocks)

    # Blocks are ranges of the "draw" hash, so rows sharing an id sort the same for any block count.
    block_docs = texts.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 33)
    )
    block_docs = block_docs.withColumn(
        "block", F.shiftright(F.col("draw") * num_blocks, 31)
    )

    def group_by(key: str, df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, key).toDF(*df.columns).groupBy(key)

    # All three passes reuse the same shuffle of the documents, which Spark writes only once.
    sketches = group_by("block", block_docs).applyInArrow(
        lambda rows: deduplicator.sketch(rows), _SKETCHES_SCHEMA
    )
    estimates = group_by("shard", sketches).applyInArrow(
        _merge_sketches, _ESTIMATES_SCHEMA
    )
    candidates = (
        group_by("block", block_docs)
        .cogroup(group_by("block", estimates))
        .applyInArrow(
            lambda rows, messages: deduplicator.candidates(rows, messages),
            _CANDIDATES_SCHEMA,
        )
    )
    duplicates = group_by("shard", candidates).applyInArrow(
        _find_exact_duplicates, _DUPLICATES_SCHEMA
    )
    return (
        group_by("block", block_docs)
        .cogroup(group_by("block", duplicates))
        .applyInArrow(
            lambda rows, messages: deduplicator.remove(rows, messages), _RESULT_SCHEMA
        )
        .withColumn("text", F.col("text").cast("string"))
    )
