"""Tests that live table results are unaffected by batch boundaries or mid-batch failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedFailure, at, collect_sorted_rows, create_tables
from tvmeasure.streaming.viewing import (
    TvVisits,
)


def get_out_of_order_batch(feed_df, batch_index):
    """Select a batch by row hash, ignoring time order. A quarter of the rows are in two batches."""
    return feed_df.filter(
        F.pmod(F.hash(*feed_df.columns), 4).isin([[0, 3], [1], [2, 3]][batch_index])
    )


def get_load_ordered_batch(feed_df, batch_index):
    """Select a batch by load time. Rows on a boundary appear in both adjacent batches."""
    boundaries = [
        "2000-01-01",
        "2024-01-01 10:30:00",
        "2024-01-03 10:30:00",
        "2100-01-01",
    ]
    return feed_df.filter(
        F.col("partition_ts").between(
            boundaries[batch_index], boundaries[batch_index + 1]
        )
    )


def with_failure_after_store(table_cls):
    """Return a live table subclass that fails after storing a batch, before Spark commits it."""

    class FailingTable(table_cls):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise SimulatedFailure

    return FailingTable


def test_stream_merges_visits_without_rewriting_unchanged_rows(spark, out):
    def append_launches(load_time, *event_times):
        rows = [
            {"device_key": "U1", "event_ts": at(t), "partition_ts": at(load_time)}
            for t in event_times
        ]
        launches_df = create_tables(spark, app_open=rows)["app_open"]
        launches_df.coalesce(1).write.mode("append").parquet(out.path("inbox/app_open"))

    def process_and_get_launch_counts():
        query.processAllAvailable()
        return [
            launches
            for _, launches in collect_sorted_rows(
                live_table.read(), "visit_start", "launches"
            )
        ]

    append_launches("2024-01-10 11:00", "2024-01-10 10:00", "2024-01-10 11:00")
    live_table = TvVisits(create_tables(spark), out)
    query = live_table.start(
        out.path("inbox"), batch_bytes=1 << 20, processingTime="0 seconds"
    )
    try:
        assert process_and_get_launch_counts() == [1, 1]
        append_launches("2024-01-12 10:30", "2024-01-10 10:30")
        assert process_and_get_launch_counts() == [3]
        append_launches("2024-02-01 09:00", "2024-02-01 09:00")
        assert process_and_get_launch_counts() == [3, 1]
        assert not query.lastProgress.stateOperators
        assert (
            spark.read.parquet(live_table.output.table("visits").folders()[-1]).count()
            == 1
        )
    finally:
        query.stop()
