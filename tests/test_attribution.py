"""Test attribution against a reference implementation and on a key too skewed for a pairwise join."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import at, approx_rows, create_df, collect_sorted_rows
from tvmeasure.functions.times import timestamp_lit
from tvmeasure.models.markov import compute_removal_effects
from tvmeasure.operators.attribution import compute_multi_touch_credit
from tvmeasure.operators.skew import HOT_KEY_ROWS_CONF

STEPS_SCHEMA = (
    "audience_id int, converted boolean, origin string, seller_id string, steps bigint"
)


def reference_removal_effects(journeys):
    """Compute removal effects by solving the full Markov chain for each seller."""
    sellers = sorted({seller for path, _ in journeys for seller in path})
    state_index = {
        state: index for index, state in enumerate([None, *sellers, True, False])
    }
    transition_counts = np.zeros((len(state_index) - 2, len(state_index)))
    for path, converted in journeys:
        for origin, target in pairwise([None, *path, converted]):
            transition_counts[state_index[origin], state_index[target]] += 1

    def conversion_probability(*removed_sellers):
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        transition_matrix[:, [state_index[seller] for seller in removed_sellers]] = 0
        return np.linalg.solve(
            np.eye(len(transition_matrix)) - transition_matrix[:, :-2],
            transition_matrix[:, state_index[True]],
        )[0]

    return approx_rows(
        (
            seller,
            sum(seller in path for path, _ in journeys),
            1 - conversion_probability(seller) / conversion_probability(),
        )
        for seller in sellers
    )


def create_steps_df(spark, journeys):
    rows = [
        (audience_id, converted, *transition, count)
        for audience_id, (path, converted) in enumerate(journeys)
        for transition, count in Counter(pairwise([None, *path])).items()
    ]
    return create_df(spark, STEPS_SCHEMA, rows)


def test_removal_effects_handle_cycles_and_isolated_sellers(spark):
    journeys = [("abab", True), ("bbc", False), ("ca", True), ("d", True), ("e", False)]
    effects_df = compute_removal_effects(create_steps_df(spark, journeys))
    assert collect_sorted_rows(effects_df) == reference_removal_effects(journeys)


def test_removal_effect_is_null_without_conversions(spark):
    assert collect_sorted_rows(
        compute_removal_effects(create_steps_df(spark, [("a", False)]))
    ) == [("a", 1, None)]


def test_multi_touch_credit_handles_hot_key_with_billions_of_pairs(spark):
    num_events = 150_000
    event_ts = timestamp_lit(at("2024-01-01")) + F.lit(timedelta(seconds=10)) * F.col(
        "id"
    )
    ids_df = spark.range(num_events).withColumn("audience_id", F.lit("shared"))
    touches_df = ids_df.select("audience_id", event_ts, "id", F.col("id") % 2)
    touches_df = touches_df.toDF("audience_id", "event_ts", "event_id", "campaign_id")
    credit_df = compute_multi_touch_credit(
        touches_df, ids_df.select("audience_id", event_ts.alias("use_time"))
    )
    _, assisted_conversions, *credits_by_model = zip(*collect_sorted_rows(credit_df))
    assert assisted_conversions == (num_events, num_events - 1)
    assert [sum(model_credits) for model_credits in credits_by_model] == pytest.approx(
        [num_events] * 3, rel=1e-9
    )
