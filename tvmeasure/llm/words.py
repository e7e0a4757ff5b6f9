"""Vectorized word splitting for batches of texts, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"

# 2**64 divided by the golden ratio: an odd multiplier that spreads its input over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(
    separators: bytes = WHITE_SPACE, fold_case: bool = False
) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``size`` bytes of text plus one row."""
    for batch in batches:
        if batch.num_rows:
            batch_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // size
            offsets = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(offsets)
            )


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Spans that are only adjacent are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] >= ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a cheap bijective mixing function to 64-bit integers."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values * HASH_MULTIPLIER


def load(data: bytes, offsets: np.ndarray, width: np.ndarray | int = 8) -> np.ndarray:
    """Read ``width`` bytes (at most 8) at each offset as a little-endian integer.

    ``data`` must end with 8 bytes of padding.
    """
    return (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[offsets]
        & _LOW_BYTE_MASKS[width]
    )


def iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Iterate over ``data[start:end]`` for each pair, without a Python loop."""
    return map(data.__getitem__, map(slice, memoryview(starts), memoryview(ends)))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


class WordBuffer:
    """The words of a batch of texts, stored in one buffer with a space around each word.

    Words are indexed consecutively across texts. Word ``k`` is
    ``data[starts[k] : starts[k + 1] - 1]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``bounds[t]``.
    """

    def __init__(
        self, texts: Sequence[bytes], table: bytes = build_translation_table()
    ) -> None:
        raw = np.frombuffer(b" ".join([b"", *texts, b""]).translate(table), np.uint8)
        is_space = raw == SPACE
        is_extra_space = np.concatenate([[False], is_space[1:] & is_space[:-1]])
        collapsed = raw[~is_extra_space]
        self._text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        self._raw_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        self.data = collapsed.tobytes() + bytes(8)
        self.starts = np.flatnonzero(collapsed == SPACE) + 1
        self.bounds = np.searchsorted(self._raw_starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and end word indices of every shingle.

        A non-empty text with fewer than ``width`` words produces a single shingle.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_indices = parent_indices(counts)
        starts = concat_ranges(self.bounds[:-1], counts)
        return (
            text_indices,
            starts,
            np.minimum(starts + width, self.bounds[text_indices + 1]),
        )

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Iterate over the word spans, with each span's words joined by single spaces."""
        return iter_slices(self.data, self.starts[starts], self.starts[ends] - 1)

    def run_numbers(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Assign dense, collision-free ids from 0 to distinct spans without materializing them."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)
        # The last entry is a padding id for positions past the end of a span.
        word_ids = np.append(_dictionary_encode(words) + 1, 0)
        span_ids = np.zeros(len(starts), np.int64)
        for offset in range((ends - starts).max(initial=0)):
            next_word_ids = word_ids[
                np.where(starts + offset < ends, starts + offset, -1)
            ]
            span_ids = _dictionary_encode(pa.array(span_ids << 32 | next_word_ids))
        return span_ids

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to start and end byte offsets in their original texts."""
        base = self._text_starts[self.text_of(starts)]
        last_word_length = self.starts[ends] - self.starts[ends - 1] - 1
        return (
            self._raw_starts[starts] - base,
            self._raw_starts[ends - 1] + last_word_length - base,
        )

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Group sorted word spans into one list per text, with indices relative to that text."""
        base = self.bounds[self.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.bounds), spans)

    def rough_hashes(self) -> np.ndarray:
        """Hash each word's length and first and last 8 bytes. Equal words get equal hashes."""
        lengths = np.diff(self.starts) - 1
        hashes = mix_hash(load(self.data, self.starts[:-1], np.minimum(lengths, 8)))
        long_words = np.flatnonzero(lengths > 8)
        suffixes = load(self.data, self.starts[long_words + 1] - 9) + lengths[
            long_words
        ].astype(np.uint64)
        hashes[long_words] = mix_hash(hashes[long_words] ^ suffixes)
        return hashes
