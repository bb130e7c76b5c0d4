"""The configuration LP for bin packing with few distinct item sizes (Gilmore and Gomory, 1961).

A configuration specifies how many items of each size go into one bin. The revised simplex method
minimises the number of bins, with columns generated by solving a knapsack over the dual prices.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-7
# Every basis is a feasible packing, so it is safe to stop at this limit before convergence.
_MAX_ITERATIONS = 400


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each size, return the highest-priced configuration containing an item of that size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for start in range(min_size, capacity + 1 - min_size, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + prices, 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[active_rows]]
        configurations[active_rows, items] += 1
        capacities[active_rows] -= sizes[items]
    return configurations


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected configurations, one per row, and the fractional bin count of each."""
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.linalg.inv(basis)
    # Perturb the demands to keep the simplex method from cycling on degenerate bases.
    perturbed_demand = (
        demand / demand.max() * (1 + 1e-9 * np.random.default_rng(0).random(len(sizes)))
    )
    bin_counts = basis_inv @ perturbed_demand

    for _ in range(_MAX_ITERATIONS):
        candidates = _solve_knapsack(sizes, basis_inv.sum(axis=0), capacity)
        for n_pivots in range(len(sizes) + 1):
            gains = candidates @ basis_inv.sum(axis=0) - 1
            if gains.max() <= _TOLERANCE:
                break
            entering = candidates[gains.argmax()]
            direction = basis_inv @ entering
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                np.argmin(bin_counts[eligible_rows] / direction[eligible_rows])
            ]
            step_size = bin_counts[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            bin_counts = np.maximum(bin_counts - step_size * direction, 0)
            affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            basis[leaving], basis_inv[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                step_size,
            )
        if not n_pivots:
            break
    return basis.astype(np.int64), np.maximum(basis_inv @ demand, 0)
