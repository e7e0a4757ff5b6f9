"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tvmeasure.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_roots(fingerprints: set[int], radius: int = 4) -> dict[int, int]:
    roots = {}
    for root in sorted(fingerprints):
        queue = [] if root in roots else [root]
        roots.setdefault(root, root)
        for current in queue:
            neighbours = [
                fp
                for fp in fingerprints
                if ((fp ^ current) % 2**64).bit_count() <= radius
            ]
            queue += [fp for fp in neighbours if fp not in roots]
            roots.update(dict.fromkeys(neighbours, root))
    return roots


def reference_groups(rows: list[tuple]) -> Counter:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_roots(set(fingerprints))
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        (i, fp) for (i, _), fp in zip(rows, fingerprints) if i is not None
    ):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    return Counter(
        (i, fp, min_id_by_root.get(roots[fp])) for (i, _), fp in zip(rows, fingerprints)
    )


def make_edge_case_rows() -> list[tuple]:
    long_text = prose(1, 30_000)
    return [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (3, long_text),
        (2, long_text.upper().replace("É", "é") + " tail"),
        (None, long_text),
        (None, prose(2, 40)),
        (None, prose(2, 40)),
        (5, prose(3, 40)),
        (5, prose(3, 40)),
        (5, prose(4, 40)),
        (6, "two shingles tie on many"),
        *[(doc_id, prose(5, 9)) for doc_id in range(100, 140)],
    ]


def test_sample_corpus_matches_reference(spark, small):
    expected = reference_groups(read_sample_rows(small, "documents", "doc_id", "text"))
    actual = collect_row_counts(queries.simhash_groups(spark, small))
    assert actual == Counter(
        (i, f"{fp:016x}", group_id) for i, fp, group_id in expected
    )


def test_edge_cases_with_salted_joins(spark, no_broadcasts):
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )
    assert Counter(
        (i, fp % 2**64, group_id) for i, fp, group_id in groups_df.collect()
    ) == reference_groups(make_edge_case_rows())


@pytest.mark.parametrize("radius, group_rows", [(4, 40), (4, 5000), (0, 40)])
def test_connected_components_handle_chains_and_skewed_groups(
    spark, radius, group_rows
):
    rng = random.Random(7)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(300):
        chain.append(flip_random_bits(chain[-1], 5 if step % 50 == 0 else 4))
    dense_cluster = [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(700)]
    ascending_chain = [(1 << n_bits) - 1 for n_bits in range(0, 65, 4)]
    fingerprints = {
        (bits + 2**63) % 2**64 - 2**63
        for bits in chain + dense_cluster + ascending_chain
    }
    fingerprints_df = create_df(spark, "fingerprint long", zip(fingerprints))
    actual = dict(
        simhash.find_connected_components(fingerprints_df, radius, group_rows).collect()
    )
    assert actual == {
        fp: root
        for fp, root in reference_roots(fingerprints, radius).items()
        if fp != root
    }


@pytest.mark.parametrize("groups", [2, 10**4, 10**8])
def test_fingerprints_within_hamming_radius_match_on_a_block_mask(groups):
    rng = random.Random(groups)
    masks = simhash._block_masks(4, groups)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        zip([10, 13, 14, 15, 2, None, 5, 5, 6, 100])
    )


def test_empty_table(spark):
    assert (
        simhash.find_near_duplicate_groups(create_documents_df(spark, [])).collect()
        == []
    )
