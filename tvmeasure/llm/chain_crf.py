"""A linear-chain conditional random field with two labels (Lafferty et al., 2001).

Chains are concatenated into one sequence, with transitions masked at chain boundaries. The forward
and backward recursions are then prefix products of 2 x 2 matrices, which take O(log n) array
operations for a sequence of length n.
"""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tvmeasure.llm.words import counts_to_offsets
from tvmeasure.sources.scratch import stage

# Marks an unlabelled position, which is marginalised out during training.
UNKNOWN = -1

# A labelled chain: features flattened in row-major order, and one label per position.
CHAIN_SCHEMA = "features array<float>, labels array<tinyint>"

# Finite approximation of log(0), used to mask disallowed labels.
_LOG_ZERO = -1e4


def _semiring_matmul(
    left: np.ndarray, right: np.ndarray, add_op: np.ufunc
) -> np.ndarray:
    return add_op(left[:, :1] + right[:1], left[:, 1:] + right[1:])


def _prefix_products(matrices: np.ndarray, add_op: np.ufunc) -> np.ndarray:
    """Compute matrix prefix products along the last axis, with ``add_op`` as semiring addition."""
    if matrices.shape[2] <= 1:
        return matrices
    pair_products = _prefix_products(
        _semiring_matmul(matrices[..., :-1:2], matrices[..., 1::2], add_op), add_op
    )
    products = matrices.copy()
    products[..., 1::2] = pair_products
    products[..., 2::2] = _semiring_matmul(
        pair_products[..., : (matrices.shape[2] - 1) // 2], matrices[..., 2::2], add_op
    )
    return products


def _has_predecessor(lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions that have a predecessor in their chain."""
    mask = np.ones(int(np.sum(lengths)) + 1, bool)
    mask[counts_to_offsets(lengths)] = False
    return mask[:-1]


def _steps(
    emissions: np.ndarray, transitions: np.ndarray, transition_mask: np.ndarray
) -> np.ndarray:
    """Build log potentials: ``[a, b, t]`` scores label ``b`` at position ``t`` after ``a``."""
    log_potentials = transitions[..., None] * transition_mask
    log_potentials[:, 1] += emissions
    return log_potentials


def _forward_backward(log_potentials: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the log partition function and pairwise marginals shaped like ``log_potentials``."""
    forward = _prefix_products(log_potentials, np.logaddexp)[0]
    suffixes = _prefix_products(
        log_potentials.transpose(1, 0, 2)[..., :0:-1], np.logaddexp
    )
    backward = np.pad(np.logaddexp(*suffixes)[:, ::-1], ((0, 0), (0, 1)))
    prev_forward = np.hstack([[[0.0], [_LOG_ZERO]], forward[:, :-1]])
    log_partition = np.logaddexp(*forward[:, -1])
    return log_partition, np.exp(
        prev_forward[:, None] + log_potentials + backward - log_partition
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_steps: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    params = np.zeros(num_params)
    history = deque(maxlen=20)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        if -gradient @ direction <= 1e-5 * max(loss, 1):
            return params
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    warnings.warn(f"the fit had not converged after {max_steps} steps", stacklevel=2)
    return params


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    The emission score for label 1 is ``features @ weights + bias``, and ``transitions[a, b]`` is
    the transition score from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 1.0,
        max_steps: int = 500,
    ) -> ChainCrf:
        """Fit a model by maximising the log-likelihood of the known labels with an L2 ``penalty``.

        ``features`` and ``labels`` have one row per position, and ``lengths`` gives the length of
        each chain. Empty input yields an all-zero model whose marginals are all 0.5.
        """
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0, np.zeros((2, 2)))
        means = features.mean(axis=0, dtype=float)
        transition_mask = _has_predecessor(lengths)
        design_matrix = np.column_stack([features - means, np.ones(len(labels))])
        label_mask = _LOG_ZERO * np.stack([labels == 1, labels == 0])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_potentials = _steps(
                design_matrix @ params[4:], params[:4].reshape(2, 2), transition_mask
            )
            log_z, expected = _forward_backward(log_potentials)
            clamped_log_z, observed = _forward_backward(log_potentials + label_mask)
            residuals = expected - observed
            gradient = np.append(
                residuals @ transition_mask, residuals[:, 1].sum(axis=0) @ design_matrix
            )
            return (
                log_z - clamped_log_z + penalty * params @ params / 2,
                gradient + penalty * params,
            )

        params = _minimise_lbfgs(objective, 4 + design_matrix.shape[1], max_steps)
        return cls(
            params[4:-1],
            float(params[-1] - means @ params[4:-1]),
            params[:4].reshape(2, 2),
        )

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position."""
        if not len(features):
            return np.empty(0)
        prob_0, prob_1 = _forward_backward(self._steps(features, lengths))[1].sum(
            axis=0
        )
        return prob_1 / (prob_0 + prob_1)

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode the most likely label sequence for each chain. Ties resolve to label 0."""
        if not len(features):
            return np.empty(0, bool)
        log_potentials = self._steps(features, lengths)
        best_scores = _prefix_products(log_potentials, np.maximum)[0]
        backpointers = (best_scores[:, None, :-1] + log_potentials[..., 1:]).argmax(
            axis=0
        )
        labels = [int(best_scores[:, -1].argmax())]
        for pointers in zip(*backpointers[:, ::-1].tolist()):
            labels.append(pointers[labels[-1]])
        return np.array(labels[::-1], bool)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new single-row Parquet table."""
        row = {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChainCrf:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        return cls(np.array(row.weights), row.bias, np.array(row.transitions))

    def _steps(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _steps(
            features @ self.weights + self.bias,
            self.transitions,
            _has_predecessor(lengths),
        )


def build_chain_batch(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Convert labelled chains to a record batch matching ``CHAIN_SCHEMA``."""
    offsets = counts_to_offsets(lengths)
    flat_features = features.astype(np.float32).ravel()
    return pa.record_batch(
        {
            "features": pa.ListArray.from_arrays(
                offsets * features.shape[1], flat_features
            ),
            "labels": pa.ListArray.from_arrays(offsets, labels.astype(np.int8)),
        }
    )


def fit_chains(chains: DataFrame, num_features: int, max_positions: int) -> ChainCrf:
    """Fit a model on a sample of ``CHAIN_SCHEMA`` rows collected to the driver.

    Chains are deduplicated and sampled whole, in hash order, up to a total of ``max_positions``
    positions. This bounds the collected data even if some chains are very long.
    """
    candidates = chains.withColumns(
        {"draw": F.xxhash64("features", "labels"), "size": F.size("labels")}
    )
    candidates = stage(
        candidates.filter(F.col("size").between(1, max_positions)).dropDuplicates(
            ["draw"]
        )
    )
    running_totals = candidates.select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("filled")
    )
    sampled_keys = F.broadcast(running_totals.filter(F.col("filled") <= max_positions))
    sample = (
        candidates.join(sampled_keys, "draw", "left_semi").toArrow().sort_by("draw")
    )
    features, labels = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "labels")
    )
    return ChainCrf.fit(
        features.reshape(-1, num_features), labels, sample["size"].to_numpy()
    )
