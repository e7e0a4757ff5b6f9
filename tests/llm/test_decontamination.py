"""Tests for benchmark decontamination against a brute-force word n-gram lookup."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tvmeasure.llm import queries, wu_manber
from tvmeasure.llm.decontamination import drop_contaminated, find_contamination
from tvmeasure.llm.words import WordBuffer, counts_to_offsets

PASSAGE = prose(1, 40)

BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (2, PASSAGE),
    (10, PASSAGE[:150]),
    (3, "X"),
    (4, "Two words"),
    (5, None),
    (6, "?!"),
    (None, "an item without an id"),
]

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, f"{prose(2, 30_000)} {PASSAGE.upper().replace('É', 'é').replace(' ', ' - ')}"),
    (11, "x_ray of two"),
    (12, "words xx ax"),
    (13, "TWO, words; two words x"),
    (13, "TWO, words; two words x"),
    (13, "clean"),
    (None, "An item without an id."),
    (14, " ".join(PASSAGE.split()[:9])),
]


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(rows: list[tuple], benchmark_items: list[tuple]) -> Counter:
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = split(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    results = Counter()
    for doc_id, text in rows:
        words = split(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[words[start : start + size]]
        results[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(map(str, matched_item_ids - {None}))),
        ] += 1
    return results


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=70), unique=True),
    st.text("ab", max_size=200),
)
def test_wu_manber_search_matches_brute_force(patterns, filler):
    text = (filler + filler.join(patterns)).encode()
    patterns = [pattern.encode() for pattern in patterns]
    offsets = counts_to_offsets(list(map(len, patterns)))
    tables = wu_manber.build_tables(
        b"".join(patterns) + bytes(8), offsets[:-1], offsets[1:]
    )
    matches = wu_manber.search(tables, text + bytes(8))
    assert sorted(map(tuple, matches.T)) == [
        (pattern_id, start, start + len(pattern))
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text.startswith(pattern, start)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab ", max_size=30).map(str.encode)), st.integers(1, 4))
def test_ngrams_share_id_only_when_equal(texts, ngram_size):
    word_buffer = WordBuffer(texts)
    _, starts, ends = word_buffer.shingles(ngram_size)
    ngram_ids = {}
    expected = [
        ngram_ids.setdefault(ngram, len(ngram_ids))
        for ngram in word_buffer.joined(starts, ends)
    ]
    assert word_buffer.run_numbers(starts, ends).tolist() == expected


def test_sample_corpus_matches_reference(spark, small):
    rows = read_sample_rows(small, "documents", "doc_id", "text")
    expected = reference_overlap(
        rows, read_sample_rows(small, "benchmark", "item_id", "text")
    )
    assert collect_row_counts(queries.benchmark_overlap(spark, small)) == Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in expected
    )


@pytest.mark.parametrize("share_bytes", [1 << 20, 300])
def test_edge_case_rows_match_reference_with_one_or_multiple_shards(spark, share_bytes):
    docs = with_conflicting_columns(
        create_documents_df(spark, ROWS).coalesce(1).sortWithinPartitions("doc_id")
    )
    overlap_df = find_contamination(
        docs, create_benchmark_df(spark, BENCHMARK_ITEMS), share_bytes=share_bytes
    )
    assert collect_row_counts(
        overlap_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == reference_overlap(ROWS, BENCHMARK_ITEMS)


def test_only_contaminated_rows_are_dropped(spark, no_broadcasts):
    docs = with_conflicting_columns(create_documents_df(spark, ROWS))
    clean_df = drop_contaminated(docs, create_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert collect_row_counts(clean_df, "doc_id") == Counter(
        zip([0, 1, 2, 3, 4, 5, 12, 13, 14])
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        create_documents_df(spark, ROWS), create_benchmark_df(spark, [])
    ).count() == len(ROWS)
