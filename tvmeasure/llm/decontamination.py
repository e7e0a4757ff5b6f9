"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.llm import wu_manber
from tvmeasure.llm.corpus import KEY_SCHEMA, row_key, text_bytes, exclude_by_key
from tvmeasure.llm.expressions import merge_spans, total
from tvmeasure.llm.words import (
    WordBuffer,
    build_translation_table,
    concat_ranges,
    iter_slices,
    split_batches,
    merge_overlapping_spans,
)
from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.scratch import stage

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_ALPHABET = build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)

# Memory overhead per collected benchmark item, excluding its text.
_ITEM_OVERHEAD_BYTES = 64

# Search tables for a shard with this much benchmark prose use about 150 MB per worker.
_SHARD_BYTES = 16 << 20

_MATCHES_SCHEMA = (
    f"{KEY_SCHEMA}, n_words long, "
    "spans array<struct<start: long, end: long>>, item_ids array<string>"
)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)


def _iter_benchmark_shards(
    benchmark: DataFrame, share_bytes: int
) -> Iterator[pa.Table]:
    """Collect benchmark items one shard at a time, each up to roughly ``share_bytes`` in size."""
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes()).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("text").cast("long") + _ITEM_OVERHEAD_BYTES)
    ).first()
    num_shards = max(math.ceil((total_bytes or 0) / share_bytes), 1)
    for shard_id in range(num_shards):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        ).toArrow()


def _build_search_tables(items: pa.Table, ngram_size: int) -> tuple:
    """Build search tables for the distinct n-grams and an inverted index from n-gram to items."""
    words = WordBuffer(items["text"].to_pylist(), _ALPHABET)
    item_indices, word_starts, ends = words.shingles(ngram_size)
    pattern_ids = words.run_numbers(word_starts, ends)
    _, unique_indices = np.unique(pattern_ids, return_index=True)
    # Include the surrounding spaces in each pattern so it matches only whole words.
    starts = words.starts[word_starts[unique_indices]] - 1
    ends = words.starts[ends[unique_indices]]
    tables = wu_manber.build_tables(words.data, starts, ends)
    pattern_ids, item_indices = _distinct_pairs(pattern_ids, item_indices)
    offsets = np.searchsorted(pattern_ids, np.arange(len(unique_indices) + 1)).astype(
        np.int32
    )
    item_ids = items["item_id"].combine_chunks()
    return list(map(tuple, tables)), offsets, item_indices.astype(np.int32), item_ids


def _search_shard(texts: DataFrame, items: pa.Table, ngram_size: int) -> DataFrame:
    """Return each text's matching word spans and item IDs for one benchmark shard."""
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(
        _build_search_tables(items, ngram_size)
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table_tuples, offsets, items_by_pattern, item_ids = broadcast_tables.value
        tables = [wu_manber.PatternTables(*values) for values in table_tuples]
        for batch in split_batches(batches):
            words = WordBuffer(batch["text"].to_pylist(), _ALPHABET)
            pattern_ids, starts, ends = wu_manber.search(tables, words.data)
            starts, ends = np.searchsorted(words.starts, [starts + 1, ends])
            row_indices = words.text_of(starts)
            within_doc = ends <= words.bounds[row_indices + 1]
            row_indices, pattern_ids = _distinct_pairs(
                row_indices[within_doc], pattern_ids[within_doc]
            )
            item_counts = offsets[pattern_ids + 1] - offsets[pattern_ids]
            matched_items = items_by_pattern[
                concat_ranges(offsets[pattern_ids], item_counts)
            ]
            row_indices, matched_items = _distinct_pairs(
                np.repeat(row_indices, item_counts), matched_items
            )
            row_offsets = np.searchsorted(row_indices, np.arange(batch.num_rows + 1))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_words": words.counts,
                    "spans": words.span_lists(
                        *merge_overlapping_spans(starts[within_doc], ends[within_doc])
                    ),
                    "item_ids": pa.ListArray.from_arrays(
                        row_offsets, item_ids.take(matched_items)
                    ),
                }
            )

    return texts.mapInArrow(search_partition, _MATCHES_SCHEMA)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, share_bytes: int
) -> DataFrame:
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(row_key(), text_bytes())
    matches, *other_shard_matches = [
        _search_shard(texts, items, ngram_size)
        for items in _iter_benchmark_shards(benchmark, share_bytes)
    ]
    if not other_shard_matches:
        return matches
    array_cols = ("spans", "item_ids")
    extra_matches = (
        reduce(DataFrame.union, other_shard_matches)
        .filter(F.size("spans") > 0)
        .groupBy("key")
        .agg(
            *[
                F.flatten(F.collect_set(name)).alias(f"more_{name}")
                for name in array_cols
            ]
        )
    )
    merged_cols = {
        name: F.coalesce(F.concat(name, f"more_{name}"), name) for name in array_cols
    }
    return lookup_join(matches, stage(extra_matches), "key", how="left").withColumns(
        merged_cols
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    share_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Find document spans that match ``ngram_size`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A-Z are lowercased, and text is split
    into words on non-alphanumeric ASCII characters. Items shorter than ``ngram_size`` words must
    match in full; items with null text or no words match nothing.

    Returns one row per input row with ``doc_id``, ``n_words``, ``spans`` (matched word ranges),
    ``item_ids`` (matched item IDs as sorted strings) and ``n_hit`` (number of matched words).

    Search tables are broadcast in shards covering ``share_bytes`` of benchmark text. Each
    additional shard costs another scan of the documents.

    Null text has zero words. Duplicate documents get identical results, and duplicate items count
    once. An item with a null ID contributes to ``spans`` but is omitted from ``item_ids``. Long
    texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    matches = _find_matches(docs, benchmark, ngram_size, share_bytes).select(
        "key.doc_id",
        "n_words",
        merge_spans(F.col("spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
    )
    span_lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    return matches.withColumn("n_hit", total(span_lengths))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    share_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` and return the rest unchanged."""
    matches = _find_matches(docs, benchmark, ngram_size, share_bytes)
    return exclude_by_key(docs, matches.filter(F.size("spans") > 0), row_key())
