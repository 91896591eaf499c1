"""Solve the cutting-stock problem for a size histogram with Gilmore-Gomory column generation.

The running time depends on the number of distinct sizes, not on the number of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# The linear program counts as solved once it is provably within this relative gap of its optimum.
_OPTIMALITY_GAP = 1e-4
_TOLERANCE = 1e-6
# Limit pivots in case the solver cycles. Every basis is a feasible plan, so stopping early is safe.
_PIVOTS_PER_SIZE = 100


def plan_with_cuts(
    demand: Mapping[int, int], capacity: int, max_waste: float
) -> tuple[dict[int, Pattern], Counter[Pattern]]:
    """Return the parts of each size that needs splitting, and the resulting packing plan.

    Unsplit items may pack poorly, for example when most are just over half a bin. While the plan
    exceeds the ideal bin count by more than the fraction ``max_waste``, the largest size in each
    wasteful pattern that is not a power of two has one split off, since those fill a bin exactly.
    """
    parts_by_size = {size: (size,) for size in demand}
    ideal_bins = sum(size * count for size, count in demand.items()) / capacity
    while True:
        split_demand: Counter[int] = Counter()
        for size, count in demand.items():
            split_demand.update(dict.fromkeys(parts_by_size[size], count))
        plan = plan_patterns(split_demand, capacity)
        underfilled = [
            pattern for pattern in plan if sum(pattern) * (1 + max_waste) < capacity
        ]
        sizes_to_split = {
            max(size * (size.bit_count() > 1) for size in pattern)
            for pattern in underfilled
        }
        if plan.total() <= math.ceil(ideal_bins * (1 + max_waste)) + 1 or not any(
            sizes_to_split
        ):
            return {
                size: parts for size, parts in parts_by_size.items() if len(parts) > 1
            }, plan
        for size, (*leading_parts, remainder) in parts_by_size.items():
            if remainder in sizes_to_split:
                power_of_two = 1 << (remainder.bit_length() - 1)
                parts_by_size[size] = (
                    *leading_parts,
                    power_of_two,
                    remainder - power_of_two,
                )


def plan_patterns(demand: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins to fill with each pattern of sizes to cover the demand.

    The LP solution is rounded down, which leaves less than one bin for each size. The remaining
    items are packed first-fit decreasing.
    """
    plan: Counter[Pattern] = Counter()
    remaining = Counter(demand)
    for pattern, amount in solve_relaxation(demand, capacity):
        if (num_bins := int(amount + _TOLERANCE)) > 0:
            plan[pattern] += num_bins
            remaining.subtract(
                {size: count * num_bins for size, count in Counter(pattern).items()}
            )
    plan.update(_first_fit(sorted(remaining.elements(), reverse=True), capacity))
    return plan


def solve_relaxation(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, float]]:
    """Return the fractional pattern amounts that meet the demand exactly with the fewest bins.

    Uses the revised simplex method, generating columns from a knapsack subproblem over the dual
    prices. Of the columns with negative reduced cost, the steepest-edge one enters the basis.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    demand_counts = np.array([demand[size] for size in sizes], float)
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    lower_bound = demand_counts @ sizes / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        amounts = np.maximum(basis_inv @ demand_counts, 0)
        prices = basis_inv.sum(axis=0)
        columns = solve_knapsack(sizes, prices, capacity)
        gains = prices @ columns - 1
        lower_bound = max(lower_bound, amounts.sum() / (1 + gains.max()))
        if amounts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        columns = columns[:, gains > _TOLERANCE]
        gains = gains[gains > _TOLERANCE]
        directions = basis_inv @ columns
        entering = np.argmax(gains / np.linalg.norm(directions, axis=0))
        direction = directions[:, entering]
        eligible = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible[
            np.argmin((amounts[eligible] + _TOLERANCE**2) / direction[eligible])
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        basis_inv[leaving], basis[:, leaving] = pivot_row, columns[:, entering]
    patterns = [tuple(np.repeat(sizes, column).tolist()) for column in basis.T]
    return list(
        zip(patterns, np.linalg.solve(basis, demand_counts).tolist(), strict=True)
    )


def solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return one column per size: the item counts of the highest-value pattern containing it.

    Solves the unbounded knapsack problem by dynamic programming over the remaining capacity.
    """
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    reversed_prices = price_by_size[:0:-1].copy()
    best_values = np.zeros(capacity)
    item_counts = np.zeros((capacity, capacity + 1))
    for remaining in range(1, capacity):
        candidates = best_values[:remaining] + reversed_prices[capacity - remaining :]
        previous = candidates.argmax()
        best_values[remaining], item_counts[remaining] = (
            candidates[previous],
            item_counts[previous],
        )
        item_counts[remaining, remaining - previous] += 1
    residual_counts = item_counts[np.ix_(capacity - sizes, sizes)] * (prices > 0)
    return residual_counts.T + np.eye(len(sizes))


def _first_fit(sizes: list[int], capacity: int) -> list[Pattern]:
    remaining_capacity = np.full(len(sizes), capacity)
    bins: list[list[int]] = [[] for _ in sizes]
    for size in sizes:
        bin_idx = np.argmax(remaining_capacity >= size)
        remaining_capacity[bin_idx] -= size
        bins[bin_idx].append(size)
    return [tuple(pattern) for pattern in bins if pattern]
