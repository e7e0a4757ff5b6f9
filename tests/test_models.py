"""Backtest model predictions against later outcomes and check for data leakage."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    approx_rows,
    create_df,
    collect_sorted_rows,
    create_tables,
    using_settings,
)
from tvmeasure import Scope, Tables
from tvmeasure.models import control_weights, logistic, recommendations
from tvmeasure.models.block_inverse import compute_expected_visits
from tvmeasure.models.recommendations import recommend
from tvmeasure.models.targeting import estimate_uplift
from tvmeasure.operators import skew
from tvmeasure.plans.audiences import jobs as audiences
from tvmeasure.plans.delivery import jobs as delivery


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_lookalike_audience_is_empty_for_unused_app(spark, awkward):
    assert audiences.lookalike_audience(
        spark, awkward, scope=Scope(app="Unused")
    ).isEmpty()


@pytest.mark.parametrize(("products", "picks"), [(12, 99), (1500, 5)])
def test_recommendations_match_brute_force_top_k(spark, products, picks):
    rng = np.random.default_rng(1)
    interactions = np.zeros((600, products), bool)
    interactions[np.arange(products) % 600, np.arange(products)] = True
    interactions[
        np.arange(1800) % 600, (products * rng.random(1800) ** 4).astype(int)
    ] = True
    user_counts = interactions.sum(axis=0)[:, None]
    popularity = interactions.mean(axis=0)
    weights = np.maximum(
        interactions.T.astype(float) @ interactions - 0.5 * user_counts * popularity, 0
    ) / (user_counts + 10)
    scores = np.where(interactions, -1, popularity + interactions @ weights)

    interactions_df = create_df(
        spark, "audience_id int, product_name int", np.argwhere(interactions).tolist()
    )
    recommendations_pdf = to_pandas(recommend(interactions_df, picks)).sort_values(
        ["audience_id", "pick_no"]
    )
    top_scores = -np.sort(-scores)[:, :picks]
    assert recommendations_pdf.score.to_numpy() == pytest.approx(
        top_scores[top_scores >= 0]
    )
    assert recommendations_pdf.score.to_numpy() == pytest.approx(
        scores[recommendations_pdf.audience_id, recommendations_pdf.product_name]
    )


def create_app_users(spark, num_users):
    """Create synthetic usage data in which each audience ID uses three of twenty products."""
    rng = random.Random(3)
    pairs = [
        (tv, product) for tv in range(num_users) for product in rng.sample(range(20), 3)
    ]
    return create_df(spark, "audience_id int, product_name int", pairs)


@pytest.mark.parametrize("ids", [400, 4000])
def test_scoring_partition_size_stays_bounded_as_audience_grows(
    spark, monkeypatch, ids
):
    monkeypatch.setattr(recommendations, "_SCORES_PER_TASK", 100 * 20)
    recommendations_df = recommend(create_app_users(spark, ids))
    recommendations_pdf = to_pandas(
        recommendations_df.withColumn("task", F.spark_partition_id())
    )
    assert len(recommendations_pdf) == 5 * ids
    assert recommendations_pdf.groupby("task").audience_id.nunique().max() < 150
    assert (
        recommendations_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hash")
        == 1
    )


def test_recommendation_scores_are_unchanged_when_weights_exceed_broadcast_limit(
    spark, monkeypatch
):
    users_df = create_app_users(spark, 400)
    columns = ("audience_id", "pick_no", "score")
    expected = collect_sorted_rows(recommend(users_df), *columns)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    with using_settings(
        spark, {skew.HOT_KEY_ROWS_CONF: 50, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert collect_sorted_rows(recommend(users_df), *columns) == approx_rows(
            expected
        )


@pytest.mark.parametrize(("states", "tile_states"), [(7, 2), (2100, 1000)])
def test_block_elimination_matches_dense_inverse(spark, states, tile_states):
    rng = np.random.default_rng(2)
    transition_matrix = np.zeros((states, states))
    transition_matrix[
        np.arange(3 * states) % states, rng.integers(0, states, 3 * states)
    ] = 0.3
    transitions = [
        (origin, target, 0.3)
        for origin, target in np.argwhere(transition_matrix).tolist()
    ]
    transitions = create_df(
        spark, "origin long, target long, value double", transitions
    )
    visits_pdf = to_pandas(
        compute_expected_visits(transitions, spark.range(states), tile_states)
    )
    actual = np.eye(states)
    actual[visits_pdf.origin, visits_pdf.target] += visits_pdf.value
    assert np.allclose(
        actual, np.linalg.inv(np.eye(states) - transition_matrix), atol=1e-12
    )


def test_logistic_fits_report_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(control_weights, "_MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        control_weights.fit_ridge_logistic(
            np.ones((1, 1)), np.array([1.0]), np.array([99.0])
        )
    monkeypatch.setattr(logistic, "_MAX_STEPS", 1)
    with pytest.warns(UserWarning, match="not converged"):
        logistic.LogisticModel.fit(
            spark.range(20), F.array(F.col("id") * 1.0), F.col("id") > 5
        )


@pytest.mark.parametrize(
    "job",
    [
        audiences.conversion_propensity,
        audiences.lookalike_audience,
        audiences.app_recommendations,
    ],
)
def test_scores_ignore_data_loaded_after_cutoff(spark, small, job):
    tables = Tables.open(spark, small)
    is_before_cutoff = F.col("partition_ts") < str(audiences.AS_OF)
    # Keep post-cutoff impressions on owned inventory because they determine universe membership.
    is_owned_inventory = (F.col("exchange_id") == 6) | (F.col("seller_id") == "86")
    as_of_tables = tables.using(
        app_session=tables["app_session"].where(is_before_cutoff),
        ad_delivery=tables["ad_delivery"].where(is_before_cutoff | is_owned_inventory),
    )
    actual, expected = (
        collect_sorted_rows(job(spark, t).drop("converted"))
        for t in (as_of_tables, tables)
    )
    assert actual == approx_rows(expected, rel=1e-6)


def test_supply_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium):
    launches_df = Tables.open(spark, medium)["app_open"]
    key_columns = ["country", "hour_start"]
    forecast_pdf = (
        to_pandas(audiences.audience_supply_forecast(spark, medium))
        .set_index(key_columns)
        .sort_index()
    )
    errors = (
        forecast_pdf[["forecast_tvs", "naive_tvs"]]
        .sub(forecast_pdf.actual_tvs, axis=0)
        .abs()
        .sum()
    )
    assert (
        errors.forecast_tvs < 0.95 * errors.naive_tvs
        and (forecast_pdf.forecast_tvs >= 0).all()
    )

    launches_pdf = to_pandas(launches_df)
    assert len(forecast_pdf) == 336 * launches_pdf.partition_country.nunique()
    hourly_active_tvs = launches_pdf.groupby(
        ["partition_country", launches_pdf.event_ts.dt.floor("h")]
    ).device_key.nunique()
    assert list(forecast_pdf.actual_tvs) == list(
        hourly_active_tvs.reindex(forecast_pdf.index, fill_value=0)
    )

    history_df = launches_df.where(F.col("partition_ts") < str(audiences.AS_OF))
    as_of_tables = Tables.open(spark, medium).using(
        app_open=history_df.union(history_df)
    )
    as_of_forecast_pdf = (
        to_pandas(audiences.audience_supply_forecast(spark, as_of_tables))
        .set_index(key_columns)
        .sort_index()
    )
    assert np.allclose(
        as_of_forecast_pdf[["forecast_tvs", "naive_tvs"]],
        forecast_pdf[["forecast_tvs", "naive_tvs"]],
    )


def test_uplift_counts_only_scoped_deals_as_treatment(spark, awkward):
    tables = Tables.open(spark, awkward)
    scopes = (Scope(), Scope(deals=(1, 2, 3)))
    total_exposed, scoped_exposed = (
        estimate_uplift(tables, scope).where("exposed").count() for scope in scopes
    )
    assert 0 < scoped_exposed < total_exposed


START = at("2023-12-01")


def make_household(tv_id):
    ids = {"device_id": f"tv{tv_id}", "device_key": f"L{tv_id}", "ad_id": f"ad{tv_id}"}
    return {**ids, "audience_id": f"A{tv_id}"}


def make_session(tv_id, day, app_id):
    start = START + timedelta(days=day, hours=19)
    timestamps = {
        "start_ts": start,
        "end_ts": start + timedelta(minutes=9),
        "partition_ts": start,
    }
    return {
        **timestamps,
        "device_key": f"L{tv_id}",
        "app_id": app_id,
        "partition_country": "US",
    }


def make_impressions(exposures):
    return [
        {
            "event_id": event_id,
            "event_kind": 1,
            "audience_ids": [audience_id],
            "seller_id": seller_id,
            "event_ts": START + offset,
            "partition_ts": START + offset,
        }
        for event_id, (audience_id, seller_id, offset) in enumerate(exposures)
    ]


def test_uplift_recovers_treatment_effect_per_segment(spark, out):
    """Ads raise the conversion rate of news viewers from 10% to 60%; other viewers stay at 30%."""
    rng = random.Random(3)
    tvs = range(4000)
    sessions = []
    ads = []
    for tv in tvs:
        watches_news = tv % 2 == 0
        exposed = rng.random() < 0.5
        if watches_news:
            sessions.append(make_session(tv, 28, "news"))
        if exposed:
            ads.append((f"A{tv}", "9", timedelta(days=35)))
        if rng.random() < ((0.6 if exposed else 0.1) if watches_news else 0.3):
            sessions.append(make_session(tv, 55, "video"))
    tables = create_tables(
        spark,
        identity_map=[make_household(tv) for tv in tvs],
        hardware_event=[make_session(tv, 40, None) for tv in tvs],
        app_catalog=[
            {"app_id": "news", "product_name": "News"},
            {"app_id": "video", "product_name": "VideoApp"},
        ],
        app_session=sessions,
        ad_delivery=make_impressions(ads),
    )
    scores_df = audiences.uplift_scores(spark, tables, output=out.folder)
    uplift_by_id = dict(collect_sorted_rows(scores_df, "audience_id", "uplift"))
    assert uplift_by_id == pytest.approx(
        {f"A{tv}": 0 if tv % 2 else 0.5 for tv in tvs}, abs=0.07
    )
    for bucket in out.table("uplift_check").read().collect():
        assert bucket.observed_uplift == pytest.approx(
            bucket.predicted_uplift, abs=0.12
        )


def test_invalid_traffic_flags_bots_and_their_seller_but_not_households(spark):
    ads, sessions = [], []
    for tv in range(300):
        active_days, ads_per_day = (40, 8) if tv == 0 else (tv % 9 + 1, tv % 3 + 1)
        for day in range(active_days):
            # Every tenth TV has impressions but no app sessions.
            sessions += [make_session(tv, day, "news")] * (tv % 10 != 5)
            for n in range(ads_per_day):
                ads.append(
                    (f"A{tv}", "honest", timedelta(days=day, hours=19, minutes=20 * n))
                )
    ads += [("all day", "shady", timedelta(minutes=30 * n)) for n in range(960)]
    ads += [("all at once", "shady", timedelta(seconds=n)) for n in range(120)]
    tables = create_tables(
        spark,
        identity_map=[make_household(tv) for tv in range(300)],
        app_session=sessions,
        ad_delivery=make_impressions(ads),
    )
    scores_df = delivery.invalid_traffic_scores(spark, tables)
    assert scores_df.where(F.col("score").between(0, 1)).count() == 300 + 2 + 2
    assert collect_sorted_rows(
        scores_df.where("flagged"), "subject_kind", "subject_id"
    ) == [
        ("audience", "all at once"),
        ("audience", "all day"),
        ("seller", "shady"),
    ]
