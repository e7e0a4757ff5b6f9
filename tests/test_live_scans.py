"""Tests for input scan counts and edge-case handling in live tables."""

from __future__ import annotations

from datetime import timedelta
from unittest.mock import patch

from tests.support import at, collect_sorted_rows, create_tables
from tvmeasure.streaming import viewing
from tvmeasure.streaming.delivery import FrequencySuppression
from tvmeasure.streaming.viewing import ExposedConversions

MIDNIGHT = at("2024-01-10")

LOOKUP_ROWS = {
    "app_catalog": [{"app_id": "video", "product_name": "VideoApp"}],
    "identity_map": [
        {"device_id": tv, "device_key": tv, "ad_id": tv, "audience_id": tv}
        for tv in ("A", "B")
    ],
}


def at_minute(minute):
    return None if minute is None else MIDNIGHT + timedelta(minutes=minute)


def make_ad_event(event_id, audience_id, minute, campaign_id=1):
    return {
        "event_id": event_id,
        "event_ts": at_minute(minute),
        "partition_ts": MIDNIGHT,
        "event_kind": 1,
        "audience_ids": [audience_id],
        "campaign_id": campaign_id,
    }


def make_session(device_key, minute):
    start = at_minute(minute)
    end = start and start + timedelta(minutes=5)
    return {
        "device_key": device_key,
        "app_id": "video",
        "start_ts": start,
        "end_ts": end,
    }


def get_batch_changes(live_table, **rows_by_table):
    return live_table.changes(create_tables(live_table.tables.spark, **rows_by_table))


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator counting the rows read from it."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), read_counter


def test_conversions_scan_batch_once_and_match_only_ads_in_attribution_window(
    spark, out
):
    live_table = ExposedConversions(create_tables(spark, **LOOKUP_ROWS), out)
    ads = [
        make_ad_event(1, "A", -30),
        make_ad_event(2, "A", -200),
        make_ad_event(3, "B", -30),
        make_ad_event(4, "C", -30),
    ]
    batch_df, read_counter = with_read_counter(
        get_batch_changes(
            live_table, ad_delivery=ads, app_session=[make_session("A", 0)]
        )
    )
    with patch.object(
        viewing, "last_touch", wraps=viewing.last_touch
    ) as last_touch_spy:
        live_table.store(batch_df, 0)
    assert read_counter.value == 5
    assert collect_sorted_rows(last_touch_spy.call_args.args[0], "event_id") == [(1,)]
    assert collect_sorted_rows(live_table.read()) == [("A", at_minute(0), 1, 1, 1)]


def test_conversions_handle_nulls_duplicates_and_single_source_or_empty_batches(
    spark, out
):
    live_table = ExposedConversions(create_tables(spark, **LOOKUP_ROWS), out)
    sessions = [
        *[make_session("A", 10)] * 2,
        make_session(None, 10),
        make_session("B", None),
    ]
    ads = [
        *[make_ad_event(1, "A", -50)] * 2,
        make_ad_event(2, "A", -51),
        make_ad_event(3, None, 0),
        make_ad_event(4, "A", None),
    ]
    batches = [
        {"app_session": sessions},
        {},
        {"ad_delivery": [*ads, make_ad_event(None, "A", 0), make_ad_event(5, "B", -1)]},
        {
            "ad_delivery": [ads[0], make_ad_event(6, "A", 10, None)],
            "app_session": [make_session("B", 59)],
        },
    ]
    for batch_id, rows_by_table in enumerate(batches):
        live_table.store(get_batch_changes(live_table, **rows_by_table), batch_id)
    assert collect_sorted_rows(live_table.read()) == [
        ("A", at_minute(10), 2, 6, None),
        ("B", at_minute(59), 1, 5, 1),
    ]


def test_suppression_scans_new_impressions_once_and_partially_aggregates_hot_key(
    spark, out
):
    live_table = FrequencySuppression(create_tables(spark), out)
    read_counters = []
    original_first_arrivals = live_table._first_arrivals

    def first_arrivals_spy(*args):
        new_impressions_df, counter = with_read_counter(
            original_first_arrivals(*args).repartition(4)
        )
        read_counters.append(counter)
        return new_impressions_df

    ads = [make_ad_event(event_id, "A", 100 - event_id) for event_id in range(100)]
    with patch.object(live_table, "_first_arrivals", first_arrivals_spy):
        live_table.store(get_batch_changes(live_table, ad_delivery=ads), 0)
    assert [counter.value for counter in read_counters] == [100]
    assert (
        len(
            collect_sorted_rows(
                live_table.output.table("viewer_tallies").read(), "impressions"
            )
        )
        == 4
    )
    assert collect_sorted_rows(live_table.read()) == [
        (1, "A", 100, at_minute(1), at_minute(5))
    ]


def test_suppression_handles_nulls_duplicates_timestamp_ties_and_empty_batches(
    spark, out
):
    live_table = FrequencySuppression(create_tables(spark), out)
    null_key_ads = [make_ad_event(n, None, 0) for n in range(30, 35)] + [
        make_ad_event(n, "A", 0, None) for n in range(40, 45)
    ]
    batches = [
        [],
        [
            *[make_ad_event(1, "A", 7)] * 2,
            make_ad_event(2, "A", 7),
            make_ad_event(3, "A", 9),
            *null_key_ads,
        ],
        [
            make_ad_event(1, "A", 7),
            make_ad_event(4, "A", 8),
            make_ad_event(5, "A", 9),
            make_ad_event(6, "A", -5),
        ],
        [
            make_ad_event(10, "B", None),
            *[make_ad_event(n, "B", n) for n in range(11, 16)],
            *[make_ad_event(20, "C", 0)] * 5,
        ],
    ]
    for batch_id, ads in enumerate(batches):
        live_table.store(get_batch_changes(live_table, ad_delivery=ads), batch_id)
    assert collect_sorted_rows(live_table.read()) == [
        (1, "A", 6, at_minute(-5), at_minute(9)),
        (1, "B", 6, None, at_minute(14)),
    ]
