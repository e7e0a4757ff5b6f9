"""Tests for the line quality classifier on held-out labels and edge-case rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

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
from tvmeasure.llm.line_quality import fit_line_quality, score_quality


def junk(seed: int, words: int) -> str:
    """Generate deliberately corrupted text as a low-quality example."""
    return prose(seed, words).upper().replace(" ", "### ")


def create_labels_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, quality int", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, (prose if i % 2 else junk)(i, 25 * (1 + i % 3))) for i in range(200)]
    edge_case_labels = [
        (None, 1),
        (3, None),
        (4, 1),
        (5, 1),
        (999, 0),
        (200, 0),
        (201, 1),
    ]
    docs = create_documents_df(
        spark, [*rows, rows[0], *enumerate(EDGE_CASE_TEXTS, 200), (None, "text")]
    )
    labels_df = create_labels_df(
        spark, [(i, i % 2) for i in range(200)] + edge_case_labels
    )
    return fit_line_quality(with_conflicting_columns(docs), labels_df)


def test_held_out_accuracy_without_label_leakage(spark, small, tmp_path):
    scores = queries.quality_scores(spark, small).collect()
    label_by_id = dict(read_sample_rows(small, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean(np.array(predictions) == label) > 0.9

    is_held_out = F.col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    labels_df = spark.read.parquet(f"{small}/labels.parquet")
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(F.col("quality") - is_held_out.cast("int"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{small}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert queries.quality_scores(spark, str(tmp_path)).collect() == scores


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1, 30_000)),
        (9, junk(2, 80)),
        (9, junk(2, 80)),
    ]
    scored_df = score_quality(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    row_counts = collect_row_counts(scored_df, "doc_id", "score")
    score_by_id = dict(row_counts.keys())
    assert row_counts.total() == len(rows) and row_counts[9, score_by_id[9]] == 2
    assert [score_by_id[i] for i in range(3)] == [0, 0, 0]
    assert score_by_id[9] < 0.1 and score_by_id[None] > 0.9


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = f"{prose(1, 200)}\n{junk(2, 100)}".split("\n")
    row = score_quality(
        create_documents_df(spark, [(1, "\n\n".join(lines))]), model
    ).first()
    assert [score > 0.5 for score in row.line_scores] == [True] * 8 + [False] * 4
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_score_is_neutral_without_usable_labels(spark):
    docs = create_documents_df(spark, [(1, prose(1, 100))])
    for labels, max_lines in (([], 10), ([(1, 1)], 3)):
        model = fit_line_quality(
            docs, create_labels_df(spark, labels), max_lines=max_lines
        )
        assert score_quality(docs, model).first().score == 0.5


def test_handles_empty_input(spark, model):
    assert score_quality(create_documents_df(spark, []), model).collect() == []
