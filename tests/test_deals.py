"""Test the rules that map deals to campaigns, using hand-built rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import at, collect_sorted_rows, create_tables
from tvmeasure import Scope
from tvmeasure.operators import deals as deal_operators
from tvmeasure.plans.deals import jobs as deals
from tvmeasure.plans.lift import jobs as lift


def make_booking(campaign_id, **overrides):
    return {
        "campaign_id": campaign_id,
        "sales_order_id": 500,
        "external_id": 500,
        **overrides,
    }


def make_campaign_objects(object_id, start="2024-01-05", end="2024-01-20"):
    """Build campaign, flight and creative rows that share one ID."""
    common_fields = dict(
        object_id=object_id, campaign_id=object_id, start_ts=at(start), end_ts=at(end)
    )
    return [
        {**common_fields, "object_kind": kind}
        for kind in ("campaign", "flight", "creative")
    ]


def make_event(shared_id, loaded="2024-01-10", **overrides):
    ids = dict.fromkeys(
        ("event_id", "campaign_id", "flight_id", "creative_id"), shared_id
    )
    return {
        **ids,
        "partition_ts": at(loaded),
        "event_kind": 1,
        "device_country": "US",
        **overrides,
    }


def create_single_deal_tables(spark, **overrides):
    defaults = {
        "opportunity": [{"deal_ref": "VAO-7", "sales_order_id": 500}],
        "sales_order": [{"sales_order_id": 500}],
        "campaign_attr": [make_booking(1), make_booking(2)],
        "ad_object": make_campaign_objects(1) + make_campaign_objects(2),
        "ad_delivery": [make_event(1), make_event(2)],
    }
    return create_tables(spark, **{**defaults, **overrides})


def test_malformed_deal_refs_are_quarantined_or_raise_in_strict_mode(spark, out):
    valid_refs = ["VAO-7", "8", "VAO-009 "]
    malformed_refs = ["9" * 19, "VAO-1\n", "vao-7", None]
    tables = create_tables(
        spark, opportunity=[{"deal_ref": ref} for ref in valid_refs + malformed_refs]
    )
    resolved_df = deals.resolve_deals(spark, tables, output=out.folder)
    assert collect_sorted_rows(resolved_df, "deal_id") == [(7,), (8,), (9,)]
    assert collect_sorted_rows(out.table("malformed_deals").read(), "deal_ref") == [
        (ref,) for ref in malformed_refs
    ]
    with pytest.raises(ValueError, match="malformed deal_ref"):
        deals.resolve_deals(spark, tables, strict=True)


def test_metadata_defaults_to_latest_deal_and_earliest_order_version(spark):
    earlier_ts = at("2023-11-01")
    later_ts = at("2023-12-01")
    tables = create_single_deal_tables(
        spark,
        opportunity=[
            {"deal_ref": "7", "sales_order_id": 499, "modified_at": earlier_ts},
            {"deal_ref": "7", "sales_order_id": 500, "modified_at": later_ts},
        ],
        sales_order=[
            {
                "sales_order_id": 500,
                "order_end_date": date(2024, 1, 31),
                "modified_at": earlier_ts,
            },
            {
                "sales_order_id": 500,
                "order_end_date": date(2024, 2, 29),
                "modified_at": later_ts,
            },
        ],
    )
    actual = collect_sorted_rows(
        deals.campaign_metadata(spark, tables), "sales_order_id", "order_end_date"
    )
    assert set(actual) == {(500, date(2024, 1, 31))}
    latest_order_df = deals.campaign_metadata(
        spark, tables, scope=Scope(order_version="latest")
    )
    assert set(collect_sorted_rows(latest_order_df, "order_end_date")) == {
        (date(2024, 2, 29),)
    }


def test_metadata_fans_out_within_order_unless_filtered_to_delivered(spark):
    tables = create_single_deal_tables(spark)
    id_columns = ("campaign_id", "flight_id", "creative_id")
    assert deals.campaign_metadata(spark, tables).count() == 8
    assert collect_sorted_rows(
        deals.campaign_metadata_delivered(spark, tables), *id_columns
    ) == [(1, 1, 1), (2, 2, 2)]


def test_campaign_from_another_order_is_excluded_but_extends_deal_window(spark):
    tables = create_single_deal_tables(
        spark,
        campaign_attr=[make_booking(1), make_booking(2, sales_order_id=999)],
        ad_object=make_campaign_objects(1) + make_campaign_objects(2, end="2024-01-30"),
        ad_delivery=[make_event(1, loaded="2024-01-25")],
    )
    assert collect_sorted_rows(
        deals.campaign_metadata(spark, tables), "campaign_id", "creative_id"
    ) == [(1, 1)]
    assert collect_sorted_rows(deals.deal_link_audit(spark, tables)) == [
        (7, 500, "ok", 1)
    ]


@pytest.mark.parametrize(
    ("events", "sellers", "looks_back"),
    [
        (
            [make_event(1, seller_id="86"), make_event(2, seller_id="500")],
            '"500","86"',
            False,
        ),
        ([make_event(1, seller_id="86", dropped=True)], '"86"', False),
        ([make_event(1, seller_id="186")], '"186"', True),
        ([make_event(1)], "", True),
        ([], "", True),
    ],
)
def test_universe_uses_lookback_unless_a_listed_seller_served(
    spark, events, sellers, looks_back
):
    with_lookback = ("Superset +30 days", at("2023-12-02"))
    without_lookback = ("Superset", at("2024-01-01 10:30"))
    result_df = deals.lookback_qualifier(
        spark, create_single_deal_tables(spark, ad_delivery=events)
    )
    assert collect_sorted_rows(result_df) == [
        (7, sellers, *(with_lookback if looks_back else without_lookback))
    ]


def test_listed_sellers_and_lookback_are_configurable(spark):
    tables = create_single_deal_tables(
        spark, ad_delivery=[make_event(1, seller_id="86")]
    )
    result_df = deals.lookback_qualifier(
        spark, tables, scope=Scope(listed_sellers=(), lookback_days=7)
    )
    assert collect_sorted_rows(result_df) == [
        (7, '"86"', "Superset +7 days", at("2023-12-25"))
    ]


def test_spend_preserves_decimal_precision(spark):
    bookings = [make_booking(1, rate_type="cpm", net_unit_cost=Decimal("0.0001"))]
    spend_df = deals.deal_spend(
        spark, create_single_deal_tables(spark, campaign_attr=bookings)
    )
    assert collect_sorted_rows(spend_df, "spend") == [(Decimal("0.0000001"),)]


@pytest.mark.parametrize("job", [deals.campaign_metadata, lift.lift_counts])
def test_deal_scoped_run_matches_filtered_full_run(spark, awkward, job, monkeypatch):
    scope = Scope(deals=(0, 1, 2, 3))
    expected = collect_sorted_rows(
        job(spark, awkward).filter(F.col("deal_id").isin(*scope.deals))
    )
    assert expected
    assert collect_sorted_rows(job(spark, awkward, scope=scope)) == expected
    monkeypatch.setattr(deal_operators, "_MAX_SCAN_FILTER", 1)
    assert collect_sorted_rows(job(spark, awkward, scope=scope)) == expected
