"""Test approximate aggregates against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import connect_duckdb, collect_sorted_rows
from tvmeasure.operators import sketches
from tvmeasure.plans.estimates import jobs as estimates


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    values_by_key = {tuple(row[:-1]): row[-1] for row in rows}
    assert len(values_by_key) == len(rows) > 0
    return values_by_key


def test_sketches_of_large_audiences_are_compact_and_accurate(spark):
    def create_audience_df(start, end, key_column):
        audience_id = F.col("id").cast("string").alias("audience_id")
        return spark.range(start, end).select(audience_id, F.lit("x").alias(key_column))

    seller_df = create_audience_df(0, 2_000_000, "seller_id")
    product_df = create_audience_df(1_900_000, 2_300_000, "product_name")
    seller_sketches_df = sketches.build_theta_sketches(seller_df, "seller_id")
    overlap_df = sketches.estimate_overlap_matrix(
        seller_sketches_df, sketches.build_theta_sketches(product_df, "product_name")
    )
    assert overlap_df.first().approx_shared == pytest.approx(100_000, rel=0.1)
    assert len(seller_sketches_df.first().summary) < 512 * 1024

    hll_df = sketches.build_hll_sketches(seller_df, "seller_id")
    size_bytes, estimate = hll_df.select(
        F.length("summary"), F.hll_sketch_estimate("summary")
    ).first()
    assert size_bytes < 17 * 1024
    assert estimate == pytest.approx(2_000_000, rel=0.03)


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, folder):
    expected = connect_duckdb(folder).sql("""
        SELECT product_name, partition_country,
               list_sort(list(epoch(date_trunc('second', end_ts) - date_trunc('second', start_ts))))
        FROM app_session JOIN (SELECT DISTINCT app_id, product_name FROM app_catalog) USING (app_id)
        WHERE end_ts > start_ts AND product_name IS NOT NULL
        GROUP BY ALL
    """)
    durations_by_group = index_by_key(expected.fetchall())
    actual = collect_sorted_rows(estimates.approx_session_percentiles(spark, folder))
    for product, country, session_count, *percentiles in actual:
        durations = durations_by_group.pop((product, country))
        assert session_count == len(durations)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in durations
            assert (
                bisect_right(durations, value) >= (quantile - 0.005) * session_count - 1
            )
            assert (
                bisect_left(durations, value) <= (quantile + 0.005) * session_count + 1
            )
    assert not durations_by_group


def test_heavy_viewers_match_exact_counts_above_share_threshold(spark, folder):
    expected = connect_duckdb(folder).sql("""
        SELECT audience_ids[1] AS viewer, count(*) AS own, sum(count(*)) OVER () AS total
        FROM ad_delivery
        WHERE event_kind = 1 AND dropped IS NOT TRUE AND viewer IS NOT NULL
        GROUP BY viewer
        QUALIFY own > 0.002 * total
    """)
    assert collect_sorted_rows(estimates.approx_heavy_viewers(spark, folder)) == sorted(
        expected.fetchall()
    )


def test_large_bloom_filter_is_compact_and_accurate(spark, out):
    num_members = 200_000
    ids_df = spark.range(2 * num_members).select(
        "id", F.col("id").cast("string").alias("audience_id")
    )
    bloom_filter_df = out.publish(
        "filter",
        sketches.build_bloom_filter(
            ids_df.filter(F.col("id") < num_members), num_members
        ),
    )
    positives_df = sketches.probe_bloom_filter(ids_df, bloom_filter_df).filter(
        "maybe_member"
    )
    assert positives_df.filter(F.col("id") < num_members).count() == num_members
    assert positives_df.filter(F.col("id") >= num_members).count() < 0.003 * num_members
    assert (
        sum(file.stat().st_size for file in Path(out.folder).rglob("*.parquet"))
        < 3 * num_members
    )
