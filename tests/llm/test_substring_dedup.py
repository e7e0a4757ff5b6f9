"""Test substring deduplication against a reference that tracks every word n-gram."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tvmeasure.llm import queries
from tvmeasure.llm.substring_dedup import count_min_estimates, remove_repeated_passages


def reference_dedup(rows: list[tuple], window: int = 20) -> Counter:
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduplicated_text] += 1
    return results


def run_dedup(docs_df, **options) -> Counter:
    rows = remove_repeated_passages(docs_df, **options).collect()
    return Counter((*row[:3], " ".join(split_words(row.text))) for row in rows)


def test_sample_corpus_matches_reference(spark, small):
    expected = reference_dedup(read_sample_rows(small, "documents", "doc_id", "text"))
    expected_hashed = Counter(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    )
    assert (
        collect_row_counts(queries.repeated_passages(spark, small)) == expected_hashed
    )


def test_edge_cases_match_reference(spark):
    passage = prose(1, 60)
    similar_texts = [
        " ".join(f"abcdefgh{middle}{n:08}" for n in range(20)) for middle in "xy"
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-4, passage),
        (None, f"{prose(2, 5)}\t{passage}"),
        (20, f"{prose(3, 40_000)} {passage.replace(' ', '  ')} end"),
        (21, "again " * 50),
        (22, " ".join(split_words(passage)[:19])),
        (23, passage.upper()),
        (24, prose(4, 30)),
        (24, prose(4, 30)),
        *enumerate(similar_texts, 30),
    ]
    assert run_dedup(
        with_conflicting_columns(create_documents_df(spark, rows))
    ) == reference_dedup(rows)


@pytest.mark.parametrize("window", [1, 5])
def test_removes_frequent_duplicates_across_many_blocks(spark, window):
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices("abcde", k=rng.randrange(40)))) for i in range(150)
    ]
    actual = run_dedup(
        create_documents_df(spark, rows), window=window, block_bytes=1000
    )
    assert actual == reference_dedup(rows, window)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "b c d"), (2, " a\n\nb c\td  é\nf b c d")]
    )
    row = remove_repeated_passages(docs_df, window=3).filter("doc_id = 2").first()
    assert (row.text, row.removed) == (" a\n\né\nf ", [(1, 4), (6, 9)])


def test_documents_are_shuffled_once(spark, small):
    result_df = queries.repeated_passages(spark, small)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.random.default_rng(1).integers(0, 2**32, 100_000, dtype=np.uint32)
    hashes[:5000] = hashes[5000:10_000]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    estimates = count_min_estimates(hashes, np.ones(len(hashes), np.uint32))
    assert (estimates >= counts[inverse]).all()
    assert (estimates > counts[inverse]).mean() < 0.01


def test_empty_table(spark):
    assert run_dedup(create_documents_df(spark, [])) == Counter()
