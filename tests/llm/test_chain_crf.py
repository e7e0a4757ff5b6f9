"""Tests for the linear-chain CRF against brute-force enumeration of all label sequences."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from tvmeasure.llm.chain_crf import UNKNOWN, ChainCrf

CHAIN_LENGTHS = np.array([0, 1, 5, 0, 2, 8, 3, 0])


def split_chains(rows: np.ndarray) -> list[np.ndarray]:
    return [chain for chain in np.split(rows, np.cumsum(CHAIN_LENGTHS)) if len(chain)]


def enumerate_labellings(
    model: ChainCrf, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labellings = np.array(list(product((0, 1), repeat=len(features))))
    transition_scores = [
        sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in labellings
    ]
    potentials = np.exp(
        labellings @ (features @ model.weights + model.bias) + transition_scores
    )
    return labellings, potentials / potentials.sum()


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(CHAIN_LENGTHS.sum(), 3))
    distributions = [
        enumerate_labellings(model, chain) for chain in split_chains(features)
    ]
    expected_marginals = np.concatenate(
        [probs @ labellings for labellings, probs in distributions]
    )
    expected_labels = np.concatenate(
        [labellings[probs.argmax()] for labellings, probs in distributions]
    )
    assert model.marginals(features, CHAIN_LENGTHS) == pytest.approx(expected_marginals)
    assert (model.viterbi(features, CHAIN_LENGTHS) == expected_labels).all()


def test_fit_minimizes_regularized_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(CHAIN_LENGTHS.sum(), 2))
    features -= features.mean(axis=0)
    labels = np.where(rng.random(len(features)) < 0.2, UNKNOWN, features[:, 0] > 0)

    def compute_loss(params: np.ndarray) -> float:
        model = ChainCrf(params[:2], params[2], params[3:].reshape(2, 2))
        loss = params @ params / 2
        for chain, chain_labels in zip(split_chains(features), split_chains(labels)):
            labellings, probs = enumerate_labellings(model, chain)
            loss -= np.log(
                probs[
                    ((labellings == chain_labels) | (chain_labels == UNKNOWN)).all(
                        axis=1
                    )
                ].sum()
            )
        return loss

    fitted_model = ChainCrf.fit(features, labels, CHAIN_LENGTHS)
    params = np.concatenate(
        [fitted_model.weights, [fitted_model.bias], fitted_model.transitions.ravel()]
    )
    perturbations = 0.05 * np.vstack([np.eye(7), -np.eye(7)])
    assert all(
        compute_loss(params + delta) > compute_loss(params) for delta in perturbations
    )
    with pytest.warns(UserWarning, match="not converged"):
        ChainCrf.fit(features, labels, CHAIN_LENGTHS, max_steps=1)


def test_long_chain_is_numerically_stable_and_ties_resolve_to_zero():
    model = ChainCrf(np.array([30.0]), 0.0, np.eye(2))
    features = np.repeat([[1.0], [0.0]], [200_000, 3], axis=0)
    assert model.marginals(features, [200_000, 3])[-4:] == pytest.approx(
        [1, 0.5, 0.5, 0.5]
    )
    assert model.viterbi(features, [200_000, 3]).sum() == 200_000


def test_save_load_round_trip(spark, tmp_path):
    model = ChainCrf(np.array([0.5, -1.0]), 2.0, np.array([[1.0, 2.0], [3.0, 4.0]]))
    model.save(spark, str(tmp_path / "model"))
    np.testing.assert_equal(
        vars(ChainCrf.load(spark, str(tmp_path / "model"))), vars(model)
    )
