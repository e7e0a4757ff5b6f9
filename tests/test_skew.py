"""Tests that hot keys are detected and distributed across tasks without changing results."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df, collect_sorted_rows
from tvmeasure.functions.times import timestamp_lit
from tvmeasure.operators import overlap, skew
from tvmeasure.operators.audiences import take_top_fraction
from tvmeasure.operators.overlap import count_shared_members
from tvmeasure.operators.skew import HOT_KEY_ROWS_CONF, HotKeys, fan_out_join, skew_join
from tvmeasure.operators.timeline import (
    transform_timelines,
    max_aggregate,
    min_aggregate,
    total,
)

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def plain(spark):
    """Create a session with AQE and auto-broadcast disabled so Spark does not mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(HOT_KEY_ROWS_CONF, 200)
    return session


@pytest.fixture(scope="module")
def events(plain):
    """Create one event per minute, with a third of the rows skewed to key 0."""
    row_id = F.col("id")
    return plain.range(NUM_ROWS).select(
        F.when(row_id % 3 == 0, 0).otherwise(row_id % 1000 + 1).alias("key"),
        (timestamp_lit(at("2024-01-01")) + F.lit(timedelta(minutes=1)) * row_id).alias(
            "at"
        ),
        F.when(row_id % 7 > 0, row_id * 7919 % 10007).alias("value"),
    )


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_only_hot_keys(events):
    hot_keys = HotKeys.find(events, "key")
    assert collect_sorted_rows(
        events.filter(hot_keys.matches()).select("key").distinct()
    ) == [(0,)]
    assert not HotKeys.find(events.filter("key > 0"), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(plain, events, how):
    lookup_df = create_df(
        plain, "key int, label string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    salted_df = skew_join(events, lookup_df, HotKeys.find(events, "key"), how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        events.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key(plain, events):
    lookup_df = plain.range(1001).toDF("key")
    assert largest_task_share(events.join(lookup_df, "key")) > 0.33
    assert (
        largest_task_share(skew_join(events, lookup_df, HotKeys.find(events, "key")))
        < 0.1
    )


def test_salted_join_distributes_duplicate_rows(plain):
    duplicates_df = (
        plain.range(0, NUM_ROWS, numPartitions=40).select(F.col("id") * 0).toDF("key")
    )
    joined_df = skew_join(
        duplicates_df, plain.range(3).toDF("key"), HotKeys.find(duplicates_df, "key")
    )
    assert joined_df.count() == NUM_ROWS
    assert largest_task_share(joined_df) < 0.2


def test_lookup_join_broadcasts_only_within_size_limit(
    plain, events, monkeypatch, capsys
):
    lookup_df = plain.range(1001).toDF("key")
    for max_bytes, expect_broadcast in (
        (skew.MAX_BROADCAST_BYTES, True),
        (1000, False),
    ):
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_bytes)
        joined_df = skew.lookup_join(events, lookup_df, "key")
        joined_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(events)
    assert largest_task_share(joined_df) < 0.1


def test_fan_out_join_distributes_single_key(plain):
    left_df, right_df = (
        plain.range(200).select(F.lit(1), "id").toDF("key", name) for name in "ab"
    )
    joined_df = fan_out_join([left_df, right_df], ["key"])
    assert joined_df.distinct().count() == joined_df.count() == 200 * 200
    assert largest_task_share(joined_df) < 1 / 20


def test_fan_out_join_replicates_only_hot_keys(plain):
    left_df = plain.range(3000).selectExpr("if(id < 2, 0, id) AS key", "id AS a")
    right_df = plain.range(6000).selectExpr("if(id < 3000, id, 0) AS key", "id AS b")
    joined_df = fan_out_join([left_df, right_df], ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert largest_task_share(joined_df.filter("key = 0")) < 0.2


def test_three_way_fan_out_join_shuffles_only_inputs(plain):
    key_expr = "CASE WHEN id < 30 THEN 0 WHEN id < 60 THEN id END AS key"
    sizes = {"a": 70, "b": 65, "c": 45}
    a, b, c = (
        plain.range(size).selectExpr(key_expr, f"id AS {name}")
        for name, size in sizes.items()
    )
    joined_df = fan_out_join([a, b, c], ["key"], cell_rows=1000)
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange hash")
        == 3
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        a.join(b, "key").join(c, "key")
    )
    assert largest_task_share(joined_df) < 0.25


def test_hot_key_splits_do_not_grow_with_table_size(events, monkeypatch):
    monkeypatch.setattr(skew, "_HOT_SHARE", 0.9)
    assert list(HotKeys.find(events, "key").pieces_by_bucket.values()) == [3]


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_reference_and_distribute_hot_key(events, backwards):
    def add_running_aggregates(df, running_agg):
        value = F.col("value")
        aggregates = {
            "sum": total(value),
            "max": max_aggregate(value),
            "min": min_aggregate(value),
        }
        return running_agg(df, ["key"], ["at"], backwards, **aggregates)

    result_df = transform_timelines(
        events, HotKeys.find(events, "key"), add_running_aggregates
    )
    state, expected = {}, []
    for key, timestamp, value in sorted(events.collect(), reverse=backwards):
        running_sum, running_max, running_min = state.get(key, (0, None, None))
        expected.append((key, timestamp, value, running_sum, running_max, running_min))
        if value is not None:
            non_null_values = [
                v for v in (value, running_max, running_min) if v is not None
            ]
            state[key] = running_sum + value, max(non_null_values), min(non_null_values)
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert largest_task_share(result_df.filter("sum >= 0")) < 0.1


def test_running_aggregates_distribute_rows_with_same_timestamp(plain):
    def add_running_count(df, running_agg):
        return running_agg(df, ["key"], ["at", "id"], before=total(F.lit(1)))

    burst_df = plain.range(NUM_ROWS).withColumns(
        {"key": F.lit(0), "at": timestamp_lit(at("2024-01-01"))}
    )
    result_df = transform_timelines(
        burst_df, HotKeys.find(burst_df, "key"), add_running_count
    ).filter("before = id")
    assert result_df.count() == NUM_ROWS
    assert largest_task_share(result_df) < 0.2


@pytest.mark.parametrize("cells", [overlap._MAX_CELLS, 500])
def test_shared_members_match_set_intersections(plain, monkeypatch, cells):
    monkeypatch.setattr(overlap, "_MAX_CELLS", cells)
    audiences = {
        item: {m for m in range(12) if (item * m + item) % 29 < 2}
        for item in range(700)
    }
    rows = [(item, member) for item, members in audiences.items() for member in members]
    expected_counts = (
        (a, b, len(audiences[a] & audiences[b])) for a, b in combinations(audiences, 2)
    )
    result_df = count_shared_members(
        create_df(plain, "item int, member int", rows * 2), "item", "member"
    )
    assert collect_sorted_rows(result_df) == [row for row in expected_counts if row[2]]


@pytest.mark.parametrize(
    ("share", "size"), [("0", 0), ("1/10", 3000), ("6/7", 25715), ("1", NUM_ROWS)]
)
def test_top_fraction_is_exact_with_many_ties(events, share, size):
    sort_order = (F.desc("key"), F.asc("at"))
    top_df = take_top_fraction(events, Fraction(share), *sort_order)
    assert collect_sorted_rows(top_df) == collect_sorted_rows(
        events.orderBy(*sort_order).limit(size)
    )
