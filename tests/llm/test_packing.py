"""Tests that sequence packing round-trips token IDs and that plans meet efficiency bounds."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tvmeasure.llm import queries
from tvmeasure.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from tvmeasure.llm.packing_plan import (
    find_best_configuration,
    lower_bound,
    plan_packing,
)
from tvmeasure.llm.tokens import Encoder, read_tokenizer

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.,é7\U0001f600",
    "s",
    "the",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    reference_tokenizer = Tokenizer.from_str(read_tokenizer())
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def reference_chunks(tokenizer, rows, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return chunks


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(bin_index)
                if bin_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_falls_back_to_full_text_encoding_for_custom_tokenizer():
    custom_tokenizer = Tokenizer.from_str(read_tokenizer())
    custom_tokenizer.normalizer = normalizers.Strip()
    token_ids, _ = Encoder(custom_tokenizer.to_str()).encode([b" two words "])
    assert token_ids.tolist() == custom_tokenizer.encode(" two words ").ids


@pytest.mark.parametrize("capacity", [1, 2, 3, 7, 50, 101])
def test_knapsack_solution_is_optimal(capacity):
    rng = np.random.default_rng(capacity)
    for density in (0.1, 0.3, 1.0) * 10:
        prices = np.arange(capacity + 1) * rng.uniform(0.9, 1, capacity + 1)
        prices *= rng.random(capacity + 1) < density
        best_values = [0.0]
        for size_limit in range(1, capacity + 1):
            best_values.append(
                max(
                    prices[size] + best_values[size_limit - size]
                    for size in range(1, size_limit + 1)
                )
            )
        configuration = find_best_configuration(prices)
        assert sum(configuration) <= capacity and sum(
            prices[n] for n in configuration
        ) == pytest.approx(best_values[-1])


@pytest.mark.parametrize(
    "least, most, gain", [(1, 256, 0), (50, 175, 0.005), (65, 125, 0.04)]
)
def test_plan_assigns_all_chunks_and_beats_best_fit_decreasing(least, most, gain):
    lengths = np.random.default_rng(1).integers(least, most + 1, 20_000).tolist()
    plan = plan_packing(np.bincount(lengths, minlength=257))
    assert sorted(
        n for configuration, count in plan.items() for n in configuration * count
    ) == sorted(lengths)
    assert max(map(sum, plan)) <= 256
    assert sum(plan.values()) <= (1 - gain) * best_fit_decreasing(lengths, 256) + 1


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    histogram = np.arange(129) * np.arange(129, 0, -1) ** 2 * 10**4
    plan = plan_packing(histogram)
    assert len(plan) < 1000 and sum(plan.values()) <= 1.001 * lower_bound(histogram)


def test_sample_corpus_matches_reference(spark, small, tokenizer):
    rows = queries.packed_pieces(spark, small).collect()
    expected_chunks = reference_chunks(
        tokenizer, read_sample_rows(small, "documents", "doc_id", "text"), 1024
    )
    assert sorted(row[:5] for row in rows) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in sorted(expected_chunks)
    ]
    assert (
        count_gapless_sequences(rows, 1024)
        <= 1.003 * sum(row.length for row in rows) / 1024
    )


def test_edge_case_rows_round_trip(spark, tokenizer, no_broadcasts):
    boundary_texts = [" a" * count for count in (63, 64, 127)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, prose(1, 30_000)]),
        (None, "x"),
    ]
    rows += [(3, "one")] * 99
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assigned_df = assign_chunks_to_sequences(
        tokenize_and_chunk(docs, capacity=64), capacity=64
    )
    chunks = assigned_df.collect()
    assert Counter(row[:5] for row in chunks) == Counter(
        reference_chunks(tokenizer, rows, 64)
    )
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    assert set(sequences_by_id) == set(range(count_gapless_sequences(chunks, 64)))
    for chunk in chunks:
        sequence = sequences_by_id[chunk.sequence_id]
        assert sequence.ids.startswith(chunk.ids, 4 * chunk.offset)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_chunk_assignment_preserves_columns_and_rejects_invalid_lengths(spark):
    chunks_df = with_conflicting_columns(
        create_df(spark, "length int, offset int", [(3, 9), (1, 9)])
    )
    row_counts = collect_row_counts(
        assign_chunks_to_sequences(chunks_df, 4), "length", "offset", "row"
    )
    assert row_counts == Counter([(3, 0, "row"), (1, 3, "row")])
    with pytest.raises(ValueError, match="2 pieces"):
        assign_chunks_to_sequences(
            create_df(spark, "length int", [(None,), (5,), (1,)]), 4
        )


def test_handles_empty_input(spark):
    assert queries.packing_layout(create_documents_df(spark, [])).collect() == []
