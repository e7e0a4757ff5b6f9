"""Tests for resuming an interrupted corpus build and rebuilding after documents are appended."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    collect_row_counts,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tvmeasure.llm.corpus_build import build_corpus
from tvmeasure.llm.tokens import read_tokenizer


def add_documents(spark, sf_dir, rows) -> None:
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    docs.write.parquet(f"{sf_dir}/documents.parquet", mode="append")


def test_build_reruns_only_missing_or_stale_stages(spark, tmp_path, out):
    applied_conditions = []

    def make_filter(condition):
        def apply_filter(spark, docs, sf_dir):
            applied_conditions.append(condition)
            return docs.filter(condition)

        return apply_filter

    def failing_filter(spark, docs, sf_dir):
        raise RuntimeError("stopped")

    text = prose(1, 30)
    add_documents(spark, tmp_path, [(1, "a"), (2, "bb"), (3, text), (4, None)])
    filters = [
        ("first", make_filter("doc_id > 1")),
        ("second", make_filter("doc_id > 2")),
    ]
    with pytest.raises(RuntimeError, match="stopped"):
        build_corpus(str(tmp_path), out, [filters[0], ("second", failing_filter)])
    for _ in range(2):
        funnel_df = build_corpus(str(tmp_path), out, filters)
    assert (
        applied_conditions == ["doc_id > 1", "doc_id > 2"]
        and out.table("sequences").superseded() == []
    )
    assert collect_row_counts(funnel_df, "stage", "documents", "characters") == Counter(
        [
            ("input", 4, len(text) + 3),
            ("first", 3, len(text) + 2),
            ("second", 2, len(text)),
        ]
    )
    (sequence,) = out.table("sequences").read().collect()
    token_ids = (
        Tokenizer.from_str(read_tokenizer()).encode(text, add_special_tokens=False).ids
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [*token_ids, 2, 2]

    build_corpus(str(tmp_path), out, filters, capacity=16)
    assert len(applied_conditions) == 2 and out.table("sequences").read().count() > 1

    add_documents(spark, tmp_path, [(5, "new")])
    with pytest.raises(RuntimeError, match="stopped"):
        build_corpus(str(tmp_path), out, [filters[0], ("second", failing_filter)])
    assert out.table("first").read().count() == 4


def test_handles_empty_input(spark, tmp_path, out):
    add_documents(spark, tmp_path, [])
    assert build_corpus(str(tmp_path), out, []).collect() == []
    assert out.table("sequences").read().collect() == []
