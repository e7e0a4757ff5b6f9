"""Wu and Manber's multi-pattern search ("A Fast Algorithm for Multi-Pattern Searching", 1994).

The text is split into lanes with one cursor each, and all cursors advance in one vectorized step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tvmeasure.llm.words import HASH_MULTIPLIER, load, concat_ranges

# The shortest pattern limits the maximum shift, so short patterns get separate tables. Each length
# class is a (minimum pattern length, block size) pair.
_LENGTH_CLASSES = ((1, 3), (8, 5), (24, 8))

_MAX_PREFIX_BYTES = 64
_LANE_BYTES = 512
_COMPARISON_BATCH_SIZE = 1 << 20


def _hash_blocks(data: bytes, offsets: np.ndarray, width: int, bits: int) -> np.ndarray:
    return (load(data, offsets, width) * HASH_MULTIPLIER >> np.uint64(64 - bits)).view(
        np.int64
    )


class PatternTables(NamedTuple):
    """Lookup tables for one length class, built from the first ``reach`` bytes of each pattern.

    ``shifts`` maps a block hash to the distance the cursor can safely advance. ``buckets`` holds
    sorted keys, each a pattern's suffix hash followed by its prefix hash. In the same order,
    ``numbers`` holds the pattern ids, and ``starts`` and ``lengths`` their ranges in ``data``.
    """

    reach: int
    block: int
    shifts: np.ndarray
    buckets: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: bytes

    @classmethod
    def of(
        cls,
        data: bytes,
        starts: np.ndarray,
        ends: np.ndarray,
        pattern_ids: np.ndarray,
        block_size: int,
    ) -> PatternTables:
        """Build the tables for the patterns with the given ids."""
        starts, lengths = starts[pattern_ids], (ends - starts)[pattern_ids]
        prefix_length = min(int(lengths.min()), _MAX_PREFIX_BYTES)
        block_size = min(block_size, prefix_length)
        max_shift = prefix_length - block_size + 1
        bits = min(max((8 * len(pattern_ids) * max_shift).bit_length(), 12), 26)
        shifts = np.full(1 << bits, max_shift, np.uint8)
        for offset in range(max_shift):
            suffix_hashes = _hash_blocks(data, starts + offset, block_size, bits)
            shifts[suffix_hashes] = prefix_length - block_size - offset
        buckets = suffix_hashes << 32 | _hash_blocks(data, starts, block_size, 32)
        order = np.argsort(buckets)
        metadata = (
            column[order].astype(np.int32) for column in (pattern_ids, starts, lengths)
        )
        return cls(prefix_length, block_size, shifts, buckets[order], *metadata, data)

    def search(
        self, text: bytes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the pattern ids, starts and ends of all matches, in batches.

        ``text`` must end with 8 bytes of padding.
        """
        offsets = self._stops(text)
        keys = self._suffix_hashes(text, offsets) << 32 | _hash_blocks(
            text, offsets, self.block, 32
        )
        bucket_starts = np.searchsorted(self.buckets, keys)
        bucket_sizes = np.searchsorted(self.buckets, keys, "right") - bucket_starts
        splits = (
            np.flatnonzero(np.diff(np.cumsum(bucket_sizes) // _COMPARISON_BATCH_SIZE))
            + 1
        )
        for batch_offsets, starts, sizes in zip(
            *(
                np.split(column, splits)
                for column in (offsets, bucket_starts, bucket_sizes)
            )
        ):
            yield self._confirm(
                text, np.repeat(batch_offsets, sizes), concat_ranges(starts, sizes)
            )

    def _suffix_hashes(self, text: bytes, offsets: np.ndarray) -> np.ndarray:
        bits = len(self.shifts).bit_length() - 1
        return _hash_blocks(text, offsets + (self.reach - self.block), self.block, bits)

    def _stops(self, text: bytes) -> np.ndarray:
        """Return the candidate match offsets that the shift table cannot rule out."""
        end = len(text) - 8 - self.reach + 1
        cursors = np.arange(0, end, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._suffix_hashes(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _confirm(
        self, text: bytes, offsets: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify each candidate pattern against the text, 8 bytes at a time."""
        starts = self.starts[entries]
        lengths = self.lengths[entries]
        is_match = offsets + lengths <= len(text) - 8
        pending, bytes_read = np.flatnonzero(is_match), 0
        while len(pending):
            remaining = lengths[pending] - bytes_read
            width = np.minimum(remaining, 8)
            chunks = load(text, offsets[pending] + bytes_read, width)
            is_match[pending] = is_equal = chunks == load(
                self.data, starts[pending] + bytes_read, width
            )
            pending = pending[is_equal & (remaining > 8)]
            bytes_read = bytes_read + 8
        return (
            self.numbers[entries[is_match]],
            offsets[is_match],
            (offsets + lengths)[is_match],
        )


def build_tables(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[PatternTables]:
    """Build lookup tables per length class for patterns given as non-empty ranges of ``data``.

    The ranges may overlap and are never copied. ``data`` must end with 8 bytes of padding.
    """
    classes = (
        np.searchsorted(
            [min_length for min_length, _ in _LENGTH_CLASSES], ends - starts, "right"
        )
        - 1
    )
    return [
        PatternTables.of(
            data,
            starts,
            ends,
            np.flatnonzero(classes == class_id),
            _LENGTH_CLASSES[class_id][1],
        )
        for class_id in np.unique(classes)
    ]


def search(tables: Sequence[PatternTables], text: bytes) -> np.ndarray:
    """Return all matches, including overlaps, as a 3 x N array of pattern ids, starts and ends."""
    matches = [np.stack(batch) for table in tables for batch in table.search(text)]
    return np.hstack([np.empty((3, 0), np.int64), *matches])
