"""Tests for identity resolution and the legacy and current universes, using hand-built rows."""

from __future__ import annotations

import itertools

import pytest

from tests.support import at, create_df, collect_sorted_rows, create_tables
from tvmeasure import Scope, Tables
from tvmeasure.operators.graph import connected_components
from tvmeasure.operators.identity import get_canonical_links
from tvmeasure.operators.universe import get_last_seen
from tvmeasure.plans.identity import jobs as identity
from tvmeasure.plans.universe import jobs as universe

IN_WINDOW_TS = at("2024-01-10")
_event_ids = itertools.count()


def make_identity_link(device_id, device_key, ad_id, audience_id):
    return dict(
        device_id=device_id, device_key=device_key, ad_id=ad_id, audience_id=audience_id
    )


def make_device_report(device_key, load_time=IN_WINDOW_TS):
    return {
        "device_key": device_key,
        "partition_ts": load_time,
        "partition_country": "US",
    }


def make_ad_event(*audience_ids, **overrides):
    return {
        "event_id": next(_event_ids),
        "partition_ts": IN_WINDOW_TS,
        "event_kind": 1,
        "exchange_id": 6,
        "device_country": "US",
        "audience_ids": list(audience_ids),
        **overrides,
    }


def get_current_ids(tables):
    return [
        audience_id
        for (audience_id,) in collect_sorted_rows(
            get_last_seen(tables, Scope()), "audience_id"
        )
    ]


def get_legacy_ids(tables):
    legacy_df = universe.universe_legacy(tables.spark, tables)
    return [audience_id for (audience_id,) in collect_sorted_rows(legacy_df)]


def test_lowercase_device_id_is_canonical_and_launches_still_resolve(spark):
    case_variants = [
        make_identity_link("dev1", "L1", "ad1", "A1"),
        make_identity_link("DEV1", "U1", "ad1", "A1"),
    ]
    tables = create_tables(
        spark, identity_map=case_variants, app_open=[make_device_report("U1")]
    )
    assert collect_sorted_rows(identity.canonical_identity(spark, tables)) == [
        ("dev1", "L1", "ad1", "A1")
    ]
    assert get_legacy_ids(tables) == get_current_ids(tables) == ["A1"]


def test_null_device_id_takes_precedence(spark):
    links = [
        make_identity_link("z", "L1", "ad", "A"),
        make_identity_link(None, "L2", "ad", "B"),
    ]
    tables = create_tables(spark, identity_map=links)
    assert collect_sorted_rows(identity.canonical_identity(spark, tables)) == [
        (None, "L2", "ad", "B")
    ]


def test_canonicalization_is_idempotent(spark, awkward):
    canonical_df = identity.canonical_identity(spark, awkward)
    assert collect_sorted_rows(
        get_canonical_links(canonical_df)
    ) == collect_sorted_rows(canonical_df)


def test_device_with_two_ad_ids_resolves_to_both_audience_ids(spark):
    links = [
        make_identity_link("dev1", "L1", "ad1", "A1"),
        make_identity_link("dev1", "L1", "ad2", "A2"),
    ]
    tables = create_tables(
        spark, identity_map=links, hardware_event=[make_device_report("L1")]
    )
    assert get_legacy_ids(tables) == get_current_ids(tables) == ["A1", "A2"]


def test_unmapped_devices_produce_one_null_row_only_in_legacy_universe(spark):
    tables = create_tables(
        spark, hardware_event=[make_device_report("L1"), make_device_report("L2")]
    )
    assert (get_legacy_ids(tables), get_current_ids(tables)) == ([None], [])
    assert universe.universe_legacy(spark, tables, drop_null=True).isEmpty()


def test_only_legacy_universe_falls_back_to_ad_id(spark):
    links = [make_identity_link("dev1", "L1", "ad1", "A1")]
    tables = create_tables(
        spark, identity_map=links, ad_delivery=[make_ad_event(ad_ids_csv="ad1,ad2")]
    )
    assert (get_legacy_ids(tables), get_current_ids(tables)) == (["A1"], [None])


def test_owned_inventory_matches_exchange_or_exact_seller_id(spark):
    slots = [(6, "5"), (9, "86"), (None, "86"), (9, "ext-86"), (9, "186"), (9, None)]
    ads = [
        make_ad_event(f"A{n}", exchange_id=slot[0], seller_id=slot[1])
        for n, slot in enumerate(slots)
    ]
    assert get_current_ids(create_tables(spark, ad_delivery=ads)) == ["A0", "A1", "A2"]


def test_excludes_only_explicitly_dropped_events(spark):
    ads = [
        make_ad_event(str(dropped), dropped=dropped) for dropped in (True, False, None)
    ]
    assert get_current_ids(create_tables(spark, ad_delivery=ads)) == ["False", "None"]


def test_window_bounds_are_inclusive(spark):
    in_window = ["2024-01-01 10:30:00", "2024-01-31 12:30:00"]
    out_of_window = ["2024-01-01 10:29:59.999999", "2024-01-31 12:30:00.000001"]
    ads = [
        make_ad_event(load_time, partition_ts=at(load_time))
        for load_time in in_window + out_of_window
    ]
    assert get_current_ids(create_tables(spark, ad_delivery=ads)) == in_window


def test_wider_window_returns_superset_of_ids(spark, small):
    narrow_scope = Scope(start=at("2024-01-10"), end=at("2024-01-12"))
    tables = Tables.open(spark, small)
    ids = [
        set(collect_sorted_rows(get_last_seen(tables, scope), "audience_id"))
        for scope in (narrow_scope, Scope())
    ]
    assert set() < ids[0] < ids[1]


def test_rerun_overwrites_stored_universe(spark, awkward, out):
    initial_rows = collect_sorted_rows(
        universe.universe_current(spark, awkward, output=out.folder)
    )
    canada_df = universe.universe_current(
        spark, awkward, scope=Scope(country="CA"), output=out.folder
    )
    assert (
        collect_sorted_rows(out.table("universe").read())
        == collect_sorted_rows(canada_df)
        != initial_rows
    )
    qualifiers_df = out.table("deal_qualifiers").read().select("qualifier").distinct()
    assert collect_sorted_rows(qualifiers_df) == collect_sorted_rows(
        canada_df.select("qualifier").distinct()
    )


def test_long_shuffled_chain_is_one_component(spark):
    nodes = [n * 389 % 1009 for n in range(1009)]
    edges_df = create_df(
        spark, "a int, b int", [*itertools.pairwise(nodes), (2000, 2001), (3000, 3000)]
    )
    expected = [(node, 0) for node in range(1, 1009)] + [(2001, 2000)]
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == expected


@pytest.mark.parametrize(
    "changes",
    [
        {"start": at("2025-01-01")},
        {"end": "2024-02-01"},
        {"end": at("2024-02-01 00:00+00:00")},
        {"country": ""},
        {"deals": ("7",)},
        {"listed_sellers": "86"},
        {"lookback_days": -1},
    ],
)
def test_rejects_invalid_scope(changes):
    with pytest.raises(ValueError):
        Scope(**changes)
