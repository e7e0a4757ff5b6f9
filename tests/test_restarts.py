"""Test that stateful jobs produce the same tables regardless of batching, interruptions or reruns."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import at, collect_sorted_rows, create_tables
from tvmeasure import Tables
from tvmeasure.operators import placements
from tvmeasure.plans.delivery.jobs import delivery_late_restatement
from tvmeasure.plans.feeds.landing import LandedFeed
from tvmeasure.plans.lift.jobs import deal_report_run


def test_restatement_rewrites_only_affected_date_partitions(spark, out):
    jan_2, jan_3 = "2024-01-02", "2024-01-03"
    event_and_load_dates = [(jan_2, jan_2), (jan_3, jan_3), (jan_2, "2024-01-20")]
    events = [
        {
            "event_id": n,
            "event_kind": 1,
            "event_ts": at(event_date),
            "partition_ts": at(load_date),
        }
        for n, (event_date, load_date) in enumerate(event_and_load_dates)
    ]
    tables = create_tables(spark, ad_delivery=events)
    restated_df = delivery_late_restatement(spark, tables, output=out.folder)
    assert collect_sorted_rows(restated_df, "first_reported", "impressions") == [
        (1, 1),
        (1, 2),
    ]
    assert [
        Path(partition_dir).parts[-2:]
        for partition_dir in out.table("daily_delivery").folders()
    ] == [
        ("version=00000001", "event_date=2024-01-03"),
        ("version=00000002", "event_date=2024-01-02"),
    ]
    with pytest.raises(ValueError, match="midnight"):
        delivery_late_restatement(spark, tables, cuts=[at("2024-01-02 12:00")])


def test_reload_overwrites_only_affected_date_partitions(spark, out):
    def create_launches_df(*rows):
        columns = ("device_key", "partition_country", "partition_ts")
        return create_tables(spark, app_open=[dict(zip(columns, row)) for row in rows])[
            "app_open"
        ]

    jan_1, jan_2 = at("2024-01-01"), at("2024-01-02")
    feed = LandedFeed(out, "app_open")
    feed.load(
        create_launches_df(
            *[(key, "us", day) for key in ("old", None) for day in (jan_1, jan_2)]
        )
    )
    feed.load(create_launches_df(("new", "US", jan_2), ("new", "US", jan_2)))
    stored_rows = collect_sorted_rows(
        feed.rows(), "device_key", "partition_country", "load_country"
    )
    assert stored_rows == [("new", "US", "US"), ("old", "us", "unknown")]
    assert collect_sorted_rows(feed.quarantined(), "partition_ts", "reason") == [
        (jan_1, "missing_device_key")
    ]


def test_landed_rows_are_unchanged(spark, awkward, out):
    sessions_df = Tables.open(spark, awkward)["app_session"].filter(
        "partition_ts < '2023-12-04'"
    )
    feed = LandedFeed(out, "app_session")
    feed.load(sessions_df)
    landed_df = feed.rows().unionByName(feed.quarantined(), allowMissingColumns=True)
    assert collect_sorted_rows(landed_df, *sessions_df.columns) == collect_sorted_rows(
        sessions_df.distinct()
    )


def test_deal_report_writes_nothing_when_input_schema_is_invalid(spark, awkward, out):
    tables = Tables.open(spark, awkward)
    invalid_tables = tables.using(app_open=tables["app_open"].drop("device_key"))
    with pytest.raises(ValueError, match="app_open.device_key"):
        deal_report_run(spark, invalid_tables, output=out.folder)
    assert not Path(out.folder).exists()
