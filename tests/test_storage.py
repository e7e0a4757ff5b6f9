"""Tests for table storage, staging files and input tables."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import at, create_df, collect_sorted_rows, create_tables
from tvmeasure import Tables
from tvmeasure.plans.identity.jobs import canonical_identity
from tvmeasure.sources import scratch
from tvmeasure.sources.batches import iter_pending_batches
from tvmeasure.sources.storage import KeyedTable, MergedTable

KEY_VALUE_SCHEMA = "key int, value string"


def test_failed_write_preserves_previous_version(spark, out):
    table = out.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2), notes={"done": 1})
    failing_df = spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        table.write(failing_df, notes={"done": 2})
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [(0,), (1,)],
        {"done": 1},
    )
    table.write(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_read_ignores_uncommitted_files(spark, out):
    table = out.table("pairs")
    table.replace_partitions(
        create_df(spark, KEY_VALUE_SCHEMA, [(1, "old"), (2, "old")]), ["key"], by="key"
    )
    uncommitted_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, "lost")])
    uncommitted_df.write.parquet(f"{table.path}/version=00000002", partitionBy="key")
    assert collect_sorted_rows(table.read()) == [(1, "old"), (2, "old")]
    table.replace_partitions(
        create_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]), ["key"], by="key"
    )
    assert collect_sorted_rows(table.read()) == [(1, "old"), (2, "new")]


def test_upserts_write_only_deltas_until_compaction(spark, out):
    versioned_table = out.table("pairs")
    table = KeyedTable(versioned_table, ["key"], compact_after=3)
    expected = {}
    written_counts = []
    for update in range(1, 12):
        rows = {0: f"update {update}", update % 5 + 1: None if update % 2 else "even"}
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, rows.items()))
        expected |= rows
        written_counts.append(spark.read.parquet(versioned_table.folders()[-1]).count())
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert written_counts == [2, 2, 2, 5, 2, 2, 6, 2, 2, 6, 2]


def test_small_upserts_do_not_read_or_rewrite_large_history(spark, out):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    def create_ones_df(num_rows):
        return spark.range(num_rows).selectExpr("id AS key", "1L AS value")

    versioned_table = out.table("totals")
    table = MergedTable(versioned_table, sum_by_key, compact_after=3)
    table.upsert(create_ones_df(200_000))
    (history_path,) = versioned_table.folders()
    for _ in range(6):
        table.upsert(create_ones_df(2))
    assert (
        versioned_table.folders()[0] == history_path
        and len(versioned_table.folders()) <= 3
    )
    assert len(versioned_table.superseded()) == 7 - len(versioned_table.folders())
    assert collect_sorted_rows(table.read(where=F.col("key") < 3)) == [
        (0, 7),
        (1, 7),
        (2, 1),
    ]


def test_each_feed_resumes_from_its_watermark(spark):
    def get_pending_batches(metadata, **days_by_feed):
        feed_rows = {
            n: [{"partition_ts": datetime(2024, 1, day)} for day in days_by_feed[n]]
            for n in days_by_feed
        }
        tables = create_tables(spark, **feed_rows)
        boundaries = [at("2024-01-10"), at("2024-01-20")]
        return list(
            iter_pending_batches(
                {name: tables[name] for name in days_by_feed}, metadata, boundaries
            )
        )

    def summarize_batch(batch):
        feed_dfs = batch.rows.values()
        return batch.number, *(
            [ts.day for (ts,) in collect_sorted_rows(df, "partition_ts")]
            for df in feed_dfs
        )

    initial_batches = get_pending_batches({}, app_open=[1, 2], app_session=[3, 21, 22])
    assert list(map(summarize_batch, initial_batches)) == [
        (1, [1, 2], [3]),
        (3, [], [21, 22]),
    ]
    resumed_batches = get_pending_batches(
        initial_batches[-1].notes, app_open=[1, 2, 2, 5, 10], app_session=[3, 21, 22]
    )
    assert list(map(summarize_batch, resumed_batches)) == [
        (1, [2, 2, 5], []),
        (2, [10], []),
        (3, [], [22]),
    ]


def test_temporary_stages_removes_only_files_staged_in_context(spark):
    def stage_and_get_path(df):
        return Path(scratch.stage(df).inputFiles()[0].removeprefix("file:"))

    existing_path = stage_and_get_path(spark.range(3))
    with scratch.temporary_stages(spark):
        temporary_path = stage_and_get_path(spark.range(3))
        assert temporary_path.exists()
    assert existing_path.exists() and not temporary_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = "hdfs:///shared"
    assert scratch.new_scratch_path(session, "stage").startswith("hdfs:///shared/")
    session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(session, "stage")


def test_reads_tables_from_catalog(spark, awkward):
    session = spark.newSession()
    session.read.parquet(f"{awkward}/identity_map.parquet").createTempView(
        "identity_map"
    )
    tables = Tables.from_catalog(session)
    tables.validate(["identity_map"])
    rows_from_files = collect_sorted_rows(canonical_identity(spark, awkward))
    assert collect_sorted_rows(canonical_identity(session, tables)) == rows_from_files


def test_schema_validation_reports_all_invalid_columns(spark, awkward, tmp_path):
    catalog_df = spark.read.parquet(f"{awkward}/app_catalog.parquet")
    invalid_df = catalog_df.drop("genre").withColumn("app_id", F.lit(1))
    invalid_df.write.parquet(f"{tmp_path}/app_catalog.parquet")
    with pytest.raises(
        ValueError, match="app_id should be string but is int.*genre .* is missing"
    ):
        Tables.open(spark, str(tmp_path)).validate(["app_catalog"])


def test_column_names_with_dots_and_backticks_round_trip(spark, out):
    df = spark.range(1).select("id", "id").toDF("a.b", "c`d")
    assert out.publish("odd_names", df).first().asDict() == {"a.b": 0, "c`d": 0}
