"""Compute a bin packing plan from a histogram of chunk lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
(Gilmore and Gomory, 1961) chooses a count for each configuration to cover all chunks with as few
sequences as possible. It is solved by multiplicative weights, following Young's covering algorithm
(2001), with a knapsack solver to find the best configuration under the current weights. The
fractional solution is then rounded.

The planner uses only one count per length, so its cost is independent of corpus size.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Initial prices are slightly convex in length, so short chunks fill the space left by long chunks
# before being packed with each other. Chunks longer than half the capacity start higher still,
# because no two of them can share a sequence.
_CONVEXITY = 1.03
_OVER_HALF_PREMIUM = 1.1

# Total decrease in a length's log price as all chunks of that length are covered.
_LEARNING_RATE = 0.05

# Maximum fraction of a length's chunks covered per step. The limit is never below one chunk.
_STEP_FRACTION = 0.5

# Maximum number of LP solves, and the relative gap to the lower bound at which to stop early.
_MAX_SWEEPS = 6
_GAP_TOLERANCE = 2e-4

_EPSILON = 1e-6


def find_best_configuration(prices: np.ndarray) -> Configuration:
    """Return the highest-value configuration, given a price for each length from 0 to capacity.

    Solves the unbounded knapsack problem by dynamic programming over capacity. Any packing splits
    into a part of at most half the capacity and either a single chunk or a part of at most two
    thirds. Each vectorized step can therefore extend the range of solved capacities by 50%.
    """
    capacity = len(prices) - 1
    best_values = np.maximum.accumulate(prices)
    num_solved = 2
    num_required = 2 * capacity // 3 + 1
    while num_solved < num_required:
        end = min(num_solved * 3 // 2, num_required)
        left_values = best_values[: (end + 1) // 2]
        right_values = np.ndarray(
            (end - num_solved, len(left_values)),
            best_values.dtype,
            best_values,
            8 * num_solved,
            (8, -8),
        )
        best_values[num_solved:end] = (right_values + left_values).max(axis=1)
        num_solved = end

    selected_lengths, stack = [], [capacity]
    while stack:
        space = stack.pop()
        split_values = (
            best_values[1 : space // 2 + 1]
            + best_values[space - 1 : (space - 1) // 2 : -1]
        )
        best_length = int(prices[: space + 1].argmax())
        if split_values.max(initial=0) > prices[best_length]:
            split_point = int(split_values.argmax()) + 1
            stack += [split_point, space - split_point]
        elif best_length:
            selected_lengths.append(best_length)
    return tuple(sorted(selected_lengths, reverse=True))


def _solve_fractional_cover(
    histogram: np.ndarray, prices: np.ndarray
) -> Counter[Configuration]:
    """Build a fractional cover: add the best configuration, discount its prices, and repeat."""
    solution: Counter[Configuration] = Counter()
    remaining = histogram.astype(float)
    max_per_step = np.maximum(_STEP_FRACTION * histogram, 1)
    prices = np.where(histogram > 0, prices, 0.0)
    while configuration := find_best_configuration(prices):
        copies = Counter(configuration)
        step = min(
            min(remaining[length], max_per_step[length]) / count
            for length, count in copies.items()
        )
        solution[configuration] += step
        for length, count in copies.items():
            remaining[length] -= step * count
            discount = math.exp(-_LEARNING_RATE * step * count / histogram[length])
            prices[length] *= discount if remaining[length] > _EPSILON else 0
    return solution


def _round_solution(
    solution: Counter[Configuration], histogram: np.ndarray
) -> dict[Configuration, int]:
    """Round the solution to integers and pack the remaining chunks with best-fit decreasing."""
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    by_free_space: list[Counter[Configuration]] = [Counter() for _ in range(capacity)]
    for configuration, weight in solution.items():
        copies = Counter(configuration)
        num_sequences = min(
            round(weight),
            *(remaining[length] // count for length, count in copies.items()),
        )
        if num_sequences:
            by_free_space[capacity - sum(configuration)][configuration] += num_sequences
            for length in configuration:
                remaining[length] -= num_sequences

    for length in range(capacity, 0, -1):
        while remaining[length]:
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            configuration, num_available = (
                by_free_space[space].popitem()
                if space < capacity
                else ((), remaining[length])
            )
            per_sequence = min(space // length, remaining[length])
            num_sequences = min(num_available, remaining[length] // per_sequence)
            by_free_space[space - per_sequence * length][
                configuration + (length,) * per_sequence
            ] += num_sequences
            remaining[length] -= num_sequences * per_sequence
            if configuration and num_sequences < num_available:
                by_free_space[space][configuration] = num_available - num_sequences
    return {
        configuration: count
        for bucket in by_free_space
        for configuration, count in bucket.items()
    }


def _capacity_per_token(
    solution: Counter[Configuration], histogram: np.ndarray
) -> np.ndarray:
    """Return, for each length, the mean capacity per packed token of the sequences holding it."""
    totals = np.zeros(len(histogram))
    for configuration, weight in solution.items():
        np.add.at(
            totals,
            list(configuration),
            weight * (len(histogram) - 1) / sum(configuration),
        )
    return np.divide(totals, histogram, out=np.ones_like(totals), where=histogram > 0)


def lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the number of sequences in any packing.

    This is the larger of ``ceil(tokens / capacity)`` and the count of chunks over half capacity.
    """
    capacity = len(histogram) - 1
    total_tokens = int(histogram @ np.arange(capacity + 1))
    return max(-(-total_tokens // capacity), int(histogram[capacity // 2 + 1 :].sum()))


def plan_packing(histogram: np.ndarray) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, giving every chunk exactly one slot.

    ``histogram[n]`` is the number of chunks of length ``n``, from 0 to the capacity, and
    ``histogram[0]`` must be 0. Each sweep starts from the previous sweep's prices, scaled up for
    lengths that were packed into underfilled sequences.
    """
    relative_lengths = np.linspace(0, 1, len(histogram))
    prices = relative_lengths**_CONVEXITY * np.where(
        relative_lengths > 0.5, _OVER_HALF_PREMIUM, 1
    )
    plans = []
    for _ in range(_MAX_SWEEPS):
        solution = _solve_fractional_cover(histogram, prices)
        plans.append(_round_solution(solution, histogram))
        if sum(plans[-1].values()) <= lower_bound(histogram) * (1 + _GAP_TOLERANCE):
            break
        prices = prices * np.sqrt(_capacity_per_token(solution, histogram))
    return min(plans, key=lambda plan: sum(plan.values()))
