"""Raking and propensity weights that balance a deal's unexposed TVs against its exposed TVs.

Spark aggregates the TVs to one row per deal and covariate combination. These counts are
sufficient statistics, so each deal is fitted on a few rows regardless of its reach.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.operators.identity import get_audience_hardware
from tvmeasure.operators.lift import LiftStudy, compute_exposed_totals, unexposed_count
from tvmeasure.session import get_shuffle_partitions
from tvmeasure.sources.scratch import stage

RAKING_COLUMNS = ("model_year", "screen_inches")
RAKING_ITERATIONS = 20

_USAGE_COVARIATES = ("earlier_sessions", "prior_user")

# Newton's method converges quadratically, so a step this small reaches full precision.
_NEWTON_TOLERANCE = 1e-8
_MAX_NEWTON_STEPS = 200


def _fit_per_deal(
    cells: DataFrame, fit_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``fit_fn`` to the cells of every deal that has both exposed and unexposed IDs."""
    group_sizes = [
        F.sum(group).over(Window.partitionBy("deal_id"))
        for group in ("reach", "unexposed")
    ]
    return (
        cells.withColumn("unexposed", unexposed_count())
        .repartition(get_shuffle_partitions(cells.sparkSession), "deal_id")
        .withColumn("smaller_group", F.least(*group_sizes))
        .filter(F.col("smaller_group") > 0)
        .groupBy("deal_id")
        .applyInArrow(fit_fn, schema)
    )


def _rake(cells: pa.Table) -> pa.Table:
    exposed = cells["reach"].to_numpy()
    control = cells["unexposed"].to_numpy()
    margins = []
    for column in RAKING_COLUMNS:
        category_idx = pc.index_in(cells[column], pc.unique(cells[column])).to_numpy()
        margins.append((category_idx, np.bincount(category_idx, exposed)))
    weights = np.ones(len(cells))
    for _ in range(RAKING_ITERATIONS):
        for category_idx, target in margins:
            current = np.bincount(category_idx, control * weights)
            weights *= np.divide(
                target, current, out=np.zeros_like(current), where=current > 0
            )[category_idx]
    result = cells.select(["deal_id", *RAKING_COLUMNS, "unexposed"])
    return result.append_column("weight", [weights]).filter(control > 0)


def compute_raking_weights(study: LiftStudy) -> DataFrame:
    """Compute control weights per deal, model year and screen size to match the exposed margins."""
    tables = study.book.tables
    hardware = get_audience_hardware(tables["hardware_event"], tables["identity_map"])
    panel = stage(study.panel.join(hardware, "audience_id", "left"))
    return _fit_per_deal(
        study.cell_counts(panel, RAKING_COLUMNS),
        _rake,
        "deal_id bigint, model_year int, screen_inches int, unexposed bigint, weight double",
    )


def fit_ridge_logistic(
    features: np.ndarray, successes: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Return the coefficients that minimise the total log loss plus half their squared L2 norm."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        # Compute q directly, since 1 - p loses precision when p is close to 1.
        p, q = (1 / (1 + np.exp(sign * features @ coefficients)) for sign in (-1, 1))
        gradient = (
            features.T @ ((trials - successes) * p - successes * q) + coefficients
        )
        hessian = (features.T * (trials * p * q)) @ features
        step = np.linalg.solve(hessian + np.eye(len(coefficients)), gradient)
        # Cap the change in each cell's log odds at 1 so that Newton's method cannot overshoot.
        max_logit_change = np.abs(features @ step).max()
        coefficients -= step / max(1.0, max_logit_change)
        if max_logit_change < _NEWTON_TOLERANCE:
            return coefficients
    raise ArithmeticError(
        f"the model had not converged after {_MAX_NEWTON_STEPS} steps"
    )


def _encode_usage_covariates(cells: pa.Table) -> np.ndarray:
    return 2 * cells["earlier_sessions"].to_numpy() + cells["prior_user"].to_numpy()


def _reweight(exposed: pa.Table, population: pa.Table) -> pa.Table:
    """Return one deal's exposed and weighted control rates, or no rows if it has no controls."""
    cells = population.filter(
        pc.equal(population["qualifier"], exposed["qualifier"][0])
    )
    cell_idx = np.searchsorted(
        _encode_usage_covariates(cells), _encode_usage_covariates(exposed)
    )
    reach, exposed_converters = (
        np.bincount(cell_idx, exposed[name].to_numpy(), len(cells))
        for name in ("reach", "exposed_converters")
    )
    sessions, prior_user, universe, converters = (
        cells[name].to_numpy().astype(float)
        for name in (*_USAGE_COVARIATES, "universe", "converters")
    )
    features = np.column_stack([np.ones(len(cells)), np.log1p(sessions), prior_user])
    odds = np.exp(features @ fit_ridge_logistic(features, reach, universe))
    control_weight = odds @ (universe - reach)
    rates = {
        "deal_id": exposed["deal_id"][:1],
        "reach": [int(reach.sum())],
        "exposed_rate": [exposed_converters.sum() / reach.sum()],
        "control_rate": [
            odds @ (converters - exposed_converters) / (control_weight or 1)
        ],
    }
    return pa.table(rates).filter([bool(control_weight)])


def compute_propensity_weighted_rates(study: LiftStudy) -> DataFrame:
    """Compare each deal's exposed conversion rate with a control weighted by odds of exposure."""
    panel = study.prior_use()
    # All deals share the population cells, so collect them and pass them in the UDF closure.
    # The table is small: n distinct session counts require at least n * (n - 1) / 2 sessions,
    # and each count has at most four cells.
    population = study.population(panel, *_USAGE_COVARIATES).toArrow()
    population = population.sort_by([(name, "ascending") for name in _USAGE_COVARIATES])
    rates = (
        compute_exposed_totals(study.exposure(panel), "qualifier", *_USAGE_COVARIATES)
        .repartition(get_shuffle_partitions(panel.sparkSession), "deal_id")
        .groupBy("deal_id")
        .applyInArrow(
            lambda exposed: _reweight(exposed, population),
            "deal_id bigint, reach bigint, exposed_rate double, control_rate double",
        )
    )
    return rates.withColumn("rate_ratio", F.try_divide("exposed_rate", "control_rate"))
