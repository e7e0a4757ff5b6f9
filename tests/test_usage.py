"""Tests for session duration and watch time, using hand-built rows."""

from __future__ import annotations

import pytest

from tests.support import at, collect_sorted_rows, create_tables
from tvmeasure.plans.usage import jobs as usage

DAY = "2024-01-10"


def create_single_tv_tables(spark, *intervals):
    """Create tables for one measurable TV, with one session per ``(start, end)`` interval."""
    common_fields = {
        "device_key": "L1",
        "partition_ts": at(DAY),
        "partition_country": "US",
    }
    return create_tables(
        spark,
        identity_map=[
            {"device_id": "tv", "device_key": "L1", "ad_id": "ad", "audience_id": "A"}
        ],
        app_catalog=[{"app_id": "app", "product_name": "VideoApp"}] * 2,
        hardware_event=[common_fields],
        app_session=[
            {**common_fields, "app_id": "app", "start_ts": at(start), "end_ts": at(end)}
            for start, end in intervals
        ],
    )


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        (f"{DAY} 11:00:59.9", f"{DAY} 11:02:00", [(2,)]),
        (f"{DAY} 11:00:00", f"{DAY} 11:01:00.9", []),
        (f"{DAY} 11:00:00.9", f"{DAY} 11:01:01.1", [(1,)]),
        ("2024-03-10 01:59:00", "2024-03-10 03:01:00", [(62,)]),
        ("1969-12-31 23:58:59.9", "1970-01-01 00:00:00", [(2,)]),
    ],
)
def test_session_duration_counts_clock_boundaries(spark, start, end, minutes):
    sessions_df = usage.qualified_sessions(
        spark, create_single_tv_tables(spark, (start, end))
    )
    assert collect_sorted_rows(sessions_df, "session_minutes") == minutes


def test_deduplicates_sessions_with_same_start_and_minutes(spark):
    start = f"{DAY} 11:00"
    tables = create_single_tv_tables(
        spark, (start, f"{DAY} 11:05:10"), (start, f"{DAY} 11:05:50")
    )
    assert collect_sorted_rows(usage.app_usage_report(spark, tables)) == [
        ("A", at(start), 5)
    ]
    assert usage.app_usage_report(spark, tables, min_seconds=350).isEmpty()


def test_merges_overlapping_and_adjacent_sessions_and_splits_at_midnight(spark):
    tables = create_single_tv_tables(
        spark,
        (f"{DAY} 10:00", f"{DAY} 11:00"),
        (f"{DAY} 10:10", f"{DAY} 10:20"),
        (f"{DAY} 11:00", f"{DAY} 11:00:00.5"),
        (f"{DAY} 23:30", "2024-01-11 00:10"),
    )
    watch_time_rows = collect_sorted_rows(usage.app_watch_time(spark, tables))
    assert [row[2:] for row in watch_time_rows] == [(5400.5, 2), (600.0, 1)]
    peaks = collect_sorted_rows(
        usage.app_peak_concurrency(spark, tables), "peak_at", "peak_devices"
    )
    assert peaks == [(at(f"{DAY} 10:00"), 1), (at("2024-01-11"), 1)]
