"""Stage-level and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df
from tvmeasure.sources.scratch import stage


def write_corpus(spark, folder, document_rows, benchmark_rows) -> str:
    with_conflicting_columns(create_documents_df(spark, document_rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = prose(1000, 30_000)
    benchmark_text = prose(1001, 15)
    clean = [
        *((i, prose(i, 80 + i)) for i in range(60)),
        (60, long_text),
        (None, prose(61, 90)),
    ]
    # The password is a dummy value.
    secret_row = (70, f"{prose(70, 200)} password=made-up-value")
    contaminated = [(80, f"{prose(80, 100)} {benchmark_text}")]
    duplicates = [(90, f"{long_text} more"), (91, clean[5][1]), clean[6]]
    low_quality = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (110, prose(110, 90).replace(" ", "### ")),
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        [*clean, secret_row, *contaminated, *duplicates, *low_quality],
        [(1, benchmark_text)],
    )

    expected_by_stage = [
        [*clean, secret_row, *contaminated, *duplicates],
        [*clean, secret_row, *contaminated],
        [*clean, secret_row],
        [*clean, (70, secret_row[1].replace("made-up-value", "[REDACTED]"))],
    ]
    docs_df = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, apply_stage), expected in zip(
        filter_stages, expected_by_stage, strict=True
    ):
        docs_df = stage(apply_stage(spark, docs_df, folder))
        assert docs_df.dtypes == source_df.dtypes, name
        assert collect_row_counts(docs_df, "doc_id", "text") == Counter(expected), name
    assert collect_row_counts(
        pack(spark, docs_df, folder).filter("piece = 0"), "doc_id"
    ) == collect_row_counts(docs_df, "doc_id")


def test_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert (
        packed_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert packed_df.collect() == []


def test_cli_writes_sequences_for_retained_documents(spark, small, out, capsys):
    corpus_pipeline.main(
        ["--source", small, "--output", out.folder, "--capacity", "256"]
    )
    *stage_lines, output_path = capsys.readouterr().out.splitlines()
    counts = [int(line.split()[1]) for line in stage_lines]
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4]
    sequences_df = spark.read.parquet(output_path)
    assert sequences_df.filter("length(ids) > 4 * 256").isEmpty()
    packed_doc_ids_df = sequences_df.selectExpr("explode(doc_ids)").distinct()
    assert collect_row_counts(packed_doc_ids_df) == collect_row_counts(
        out.table("secret_scans").read(), "doc_id"
    )
