"""Near-duplicate detection using SimHash fingerprints and tiled exact comparison.

Fingerprints are sorted by popcount and split into tiles. Each tile pair is compared with one
vectorised XOR and bit count, or skipped if popcounts alone put it outside the Hamming radius.

To keep the cost proportional to corpus size, comparisons run within groups of bounded size. When
their bits are split into blocks, fingerprints within the radius differ in at most ``radius`` blocks
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Hash partitioning once per
combination of matching blocks therefore puts every near-duplicate pair in at least one group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import (
    combinations,
    combinations_with_replacement,
    pairwise,
    product,
    repeat,
)

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.llm.corpus import (
    KEY_SCHEMA,
    row_key,
    text_bytes,
    with_key,
    exclude_by_key,
)
from tvmeasure.llm.words import WordBuffer, build_translation_table, split_batches
from tvmeasure.operators.graph import connected_components
from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.scratch import stage

_BITS = 64
_SEED = 42
_TILE_ROWS = 128

# A group is split across tasks once it exceeds this multiple of its target size.
_GROUP_SLACK = 4

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_simhash(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = WordBuffer(texts, build_translation_table(fold_case=True))
    text_indices, starts, ends = words.shingles(shingle_words)
    digests = map(xxhash.xxh64_intdigest, words.joined(starts, ends), repeat(_SEED))
    hash_bytes = (
        np.fromiter(digests, "<u8", len(text_indices)).view(np.uint8).reshape(-1, 8)
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hash_bytes.T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``key`` and its 64-bit SimHash ``fingerprint`` as a long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text shorter than a shingle is
    treated as one shingle. Null and blank texts have fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = _compute_simhash(batch["text"].to_pylist(), shingle_words)
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    texts = docs.select(row_key(), text_bytes())
    return texts.mapInArrow(fingerprint_batches, f"{KEY_SCHEMA}, fingerprint long")


def _block_masks(radius: int, n_groups: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match on at least one.

    The masks are wide enough to distribute fingerprints across ``n_groups`` groups.
    """
    if n_groups == 1 or radius >= _BITS:
        return [0]
    n_blocks = radius + 1
    while n_blocks < _BITS and _BITS * (n_blocks - radius) / n_blocks < math.log2(
        n_groups
    ):
        n_blocks += 1
    boundaries = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
    single_block_masks = [
        (1 << high) - (1 << low) for low, high in pairwise(boundaries)
    ]
    masks = [
        sum(subset) for subset in combinations(single_block_masks, n_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(
    distinct_fingerprints: DataFrame, radius: int, rows_per_group: int
) -> DataFrame:
    """Assign fingerprints to buckets of bounded size so that every near-duplicate pair shares one.

    Groups skewed by near duplicates are salted, with one bucket per pair of salts.
    """
    n_groups = max(math.ceil(distinct_fingerprints.count() / rows_per_group), 1)
    group_ids = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(n_groups))
        + mask_index * n_groups
        for mask_index, mask in enumerate(_block_masks(radius, n_groups))
    ]
    assignments = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*group_ids)).alias("group")
    )
    required_salts = F.ceil(F.count("*") / (_GROUP_SLACK * rows_per_group)).alias(
        "slices"
    )
    skewed_groups = stage(
        assignments.groupBy("group").agg(required_salts).filter(F.col("slices") > 1)
    )
    n_salts = F.coalesce("slices", F.lit(1))
    return (
        lookup_join(assignments, skewed_groups, "group", how="left")
        .withColumn("own", F.pmod(F.hash("fingerprint"), n_salts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .select(
            "group",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("own") <= F.col("other")).alias("is_low"),
            "fingerprint",
        )
    )


def _split_into_tiles(indices: np.ndarray, popcounts: np.ndarray) -> list[np.ndarray]:
    indices = indices[np.argsort(popcounts[indices])]
    return [
        indices[start : start + _TILE_ROWS]
        for start in range(0, len(indices), _TILE_ROWS)
    ]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find in place, pointing every row at the smallest index in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_spanning_edges(bucket: pa.Table, radius: int) -> pa.Table:
    """Return the edges of a forest with the same connectivity as the bucket's near duplicates."""
    bucket = bucket.sort_by("fingerprint")
    fingerprints = bucket["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    popcounts = np.bitwise_count(bits).astype(np.int64)
    is_low = bucket["is_low"].to_numpy()
    low_tiles = _split_into_tiles(np.flatnonzero(is_low), popcounts)
    if bucket["low"][0] == bucket["high"][0]:
        tile_pairs = combinations_with_replacement(low_tiles, 2)
    else:
        tile_pairs = product(
            low_tiles, _split_into_tiles(np.flatnonzero(~is_low), popcounts)
        )

    roots = np.arange(len(fingerprints))
    for a, b in tile_pairs:
        popcount_gap = max(
            popcounts[b[0]] - popcounts[a[-1]], popcounts[a[0]] - popcounts[b[-1]]
        )
        if popcount_gap <= radius:
            matches = np.flatnonzero(
                np.bitwise_count(bits[a, None] ^ bits[b]) <= radius
            )
            _union_components(roots, a[matches // len(b)], b[matches % len(b)])
    has_parent = roots != np.arange(len(fingerprints))
    return pa.table(
        {
            "fingerprint": fingerprints[has_parent],
            "partner": fingerprints[roots[has_parent]],
        }
    )


def find_connected_components(
    fingerprints: DataFrame, radius: int = 4, rows_per_group: int = 2048
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its component.

    ``rows_per_group`` only controls how many fingerprints a task compares at a time.
    """
    buckets = _assign_buckets(
        stage(fingerprints.select("fingerprint").distinct()), radius, rows_per_group
    )
    edges = buckets.groupBy("group", "low", "high").applyInArrow(
        lambda bucket: _find_spanning_edges(bucket, radius),
        "fingerprint long, partner long",
    )
    components = connected_components(edges, "fingerprint", "partner")
    return components.withColumnRenamed("node", "fingerprint")


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's canonical key as ``first``."""
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    components = lookup_join(
        fingerprints,
        find_connected_components(fingerprints, radius),
        "fingerprint",
        how="left",
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    component_stats = components.groupBy("root").agg(
        canonical_key.alias("first"), F.count("*").alias("rows")
    )
    duplicate_groups = stage(component_stats.filter(F.col("rows") > 1).drop("rows"))
    members = lookup_join(components, duplicate_groups, "root", how="left")
    return members.select(
        "key", "fingerprint", F.coalesce("first", "key").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints within Hamming distance ``radius`` are grouped transitively. Null and blank texts
    have fingerprint zero and are matched normally. Rows with duplicate ids are each assigned by
    their own text. ``component_id`` is the component's smallest id, or null if all ids are null.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, radius)
    return members.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per component: a single copy of the row with the smallest id.

    Ties between different texts with that id are broken by text hash.
    """
    key_counts = (
        _assign_components(docs, shingle_words, radius).groupBy("key", "first").count()
    )
    is_canonical = F.col("key") == F.col("first")
    duplicate_keys = stage(key_counts.filter(~is_canonical | (F.col("count") > 1)))
    repeated_canonical_keys = duplicate_keys.filter(is_canonical).select("key")
    canonical_copies = lookup_join(
        with_key(docs, row_key()), repeated_canonical_keys, "key", how="left_semi"
    )
    return exclude_by_key(docs, duplicate_keys, row_key()).union(
        canonical_copies.dropDuplicates(["key"]).select("row.*")
    )
