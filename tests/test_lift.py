"""Tests for lift from known counts and for control weighting, with per-TV reference implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows
from tvmeasure.models.control_weights import fit_ridge_logistic
from tvmeasure.plans.lift import jobs as lift

COUNTS_SCHEMA = (
    "report string, universe bigint, converters bigint, impressions bigint, reach bigint, "
    "exposed_converters bigint"
)


def test_lift_report_computes_metrics_from_counts(spark):
    row = ("national", 51_125_242, 161_802, 22_041_267, 9_315_124, 19_020)
    counts_df = create_df(spark, COUNTS_SCHEMA, [row])
    assert lift.lift_report(spark, counts_df).first().asDict() == {
        "report": "national",
        "impressions": 22_041_267,
        "reach": 9_315_124,
        "frequency": 2.3661807400524135,
        "exposed_converters": 19_020,
        "exposed_conversion_rate": 0.002041840774207622,
        "unexposed_audience": 41_810_118,
        "unexposed_converters": 142_782,
        "unexposed_conversion_rate": 0.003415010691909552,
        "lift": -0.40209827774627027,
    }


def test_lift_is_null_for_empty_groups(spark):
    rows = [
        ("none", 9, 3, 0, 0, 0),
        ("all", 9, 3, 20, 9, 3),
        ("only exposed", 9, 3, 20, 5, 3),
    ]
    assert (
        collect_sorted_rows(
            lift.lift_report(spark, create_df(spark, COUNTS_SCHEMA, rows)), "lift"
        )
        == [(None,)] * 3
    )


def reference_raking_weights(exposed, unexposed):
    """Compute the weight of each covariate combination by iteratively rescaling per-TV weights."""
    weights = [1.0] * len(unexposed)
    for covariate in [0, 1] * 20:
        target_totals, weighted_totals = (
            Counter(tv[covariate] for tv in exposed),
            Counter(),
        )
        for tv, weight in zip(unexposed, weights):
            weighted_totals[tv[covariate]] += weight
        scale = {
            value: total and target_totals[value] / total
            for value, total in weighted_totals.items()
        }
        weights = [
            weight * scale[tv[covariate]] for tv, weight in zip(unexposed, weights)
        ]
    return dict(zip(unexposed, weights))


def reference_logistic_fit(features, labels):
    """Fit a ridge logistic regression iteratively, using a fixed upper bound on the Hessian."""
    inverse_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(3))
    weights = np.zeros(3)
    for _ in range(3000):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        weights -= inverse_hessian_bound @ (
            features.T @ (probabilities - labels) + weights
        )
    return weights


def test_fit_converges_with_large_counts_and_perfect_separation():
    features = np.array([[1, 0, 0], [1, 14, 1], [1, 1, 0]], dtype=float)
    successes = np.array([0, 3e6, 1])
    trials = np.array([5e7, 3e6, 2e7])
    weights = fit_ridge_logistic(features, successes, trials)
    probabilities = 1 / (1 + np.exp(-features @ weights))
    assert features.T @ (trials * probabilities - successes) + weights == pytest.approx(
        0, abs=1e-6
    )
