"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

The input is a histogram of item lengths, so the problem size depends only on the capacity, not on the corpus size.
A pattern lists the item lengths packed into one sequence, in descending order.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

# Stop when the solution is provably within this relative gap of the optimum, or within one sequence.
OPTIMALITY_GAP = 0.0001

_EPSILON = 1e-9
_MAX_ROUNDS = 100
_COLUMNS_PER_ROUND = 64


def solve_cutting_stock(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Return the number of sequences to pack with each pattern, so that every item is assigned exactly once.

    The LP solution is rounded down, then rounded up while unassigned items remain. Any remaining items are packed
    greedily, longest first.
    """
    remaining, pattern_counts = Counter(histogram), Counter()

    def apply_pattern(pattern: Pattern, n_sequences: int) -> None:
        required = Counter(pattern)
        n_sequences = min(
            n_sequences,
            *(remaining[length] // count for length, count in required.items()),
        )
        pattern_counts[pattern] += n_sequences
        remaining.subtract(
            {length: count * n_sequences for length, count in required.items()}
        )

    lp_solution = solve_relaxation(histogram, capacity)
    for pattern, fractional_count in lp_solution.items():
        apply_pattern(pattern, int(fractional_count + _EPSILON))
    for pattern in sorted(lp_solution, key=lambda pattern: -(lp_solution[pattern] % 1)):
        apply_pattern(pattern, 1)
    while remaining := +remaining:
        apply_pattern(_build_greedy_pattern(remaining, capacity), remaining.total())
    return +pattern_counts


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, float]:
    """Solve the LP relaxation by the revised simplex method, minimising sequences with fractional pattern counts.

    Starts from a greedy basis. Each round computes dual prices for the lengths and solves a knapsack subproblem to find
    patterns with negative reduced cost. Every basis is feasible, so the result is valid even at the round limit.
    """
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram))
    # Perturb the demands slightly to avoid stalling on degenerate pivots.
    demand = [histogram[length] for length in lengths] + np.random.default_rng(
        0
    ).uniform(1e-5, 1e-4, len(lengths))
    basis, basis_inv, solution = _greedy_basis(lengths, demand, capacity)
    lower_bound = demand @ lengths / capacity
    for _ in range(_MAX_ROUNDS):
        dual_prices = basis_inv.sum(axis=0)
        columns = _generate_columns(lengths, dual_prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (columns @ dual_prices).max())
        if solution.sum() - lower_bound <= max(OPTIMALITY_GAP * lower_bound, 1):
            break
        for _ in range(_COLUMNS_PER_ROUND):
            pattern_values = columns @ dual_prices
            if pattern_values.max() <= 1 + _EPSILON:
                break
            column = columns[pattern_values.argmax()]
            leaving_row = _pivot(basis_inv, solution, column)
            basis[leaving_row] = column
            dual_prices -= (pattern_values.max() - 1) * basis_inv[leaving_row]
    active_rows = np.flatnonzero(solution > _EPSILON)
    return {
        tuple(np.repeat(lengths, basis[row])[::-1].tolist()): float(solution[row])
        for row in active_rows
    }


def _greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an initial feasible basis, its inverse and its basic solution.

    Starts with one sequence per item. Each entering pattern is built greedily, longest first, and replaces the basis
    row of the length whose demand it exhausts.
    """
    basis = np.eye(len(lengths), dtype=np.int64)
    basis_inv = np.eye(len(lengths))
    solution = demand.copy()
    available = dict.fromkeys(lengths.tolist(), capacity)
    while available:
        column = np.bincount(
            lengths.searchsorted(_build_greedy_pattern(available, capacity)),
            minlength=len(lengths),
        )
        leaving_row = _pivot(basis_inv, solution, column)
        basis[leaving_row] = column
        del available[lengths[leaving_row]]
    return basis, basis_inv, solution


def _generate_columns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each length, return the highest-value pattern whose shortest item has that length, as counts per length.

    Solves an unbounded knapsack by dynamic programming, adding one length per stage, longest first. For backtracking,
    `last_item` records the index of the last length added to the best solution for each stage and capacity.
    """
    best_values = np.zeros(capacity + 1)
    last_item = np.full((len(lengths) + 1, capacity + 1), -1, np.int32)
    for stage, length in reversed(list(enumerate(lengths.tolist()))):
        last_item[stage] = last_item[stage + 1]
        for start in range(length, capacity + 1, length):
            end = min(start + length, capacity + 1)
            candidate_values = (
                best_values[start - length : end - length] + dual_prices[stage]
            )
            last_item[stage, start:end][
                candidate_values > best_values[start:end] + _EPSILON
            ] = stage
            np.maximum(
                best_values[start:end], candidate_values, out=best_values[start:end]
            )

    columns = np.eye(len(lengths))
    remaining_capacity = capacity - lengths
    rows = stages = np.arange(len(lengths))
    while (is_active := last_item[stages, remaining_capacity] >= 0).any():
        rows = rows[is_active]
        stages = last_item[stages, remaining_capacity][is_active]
        columns[rows, stages] += 1
        remaining_capacity = remaining_capacity[is_active] - lengths[stages]
    return columns


def _pivot(basis_inv: np.ndarray, solution: np.ndarray, column: np.ndarray) -> int:
    """Pivot `column` into the basis, updating `basis_inv` and `solution` in place. Return the leaving row's index."""
    nonzero_indices = np.flatnonzero(column)
    direction = basis_inv[:, nonzero_indices] @ column[nonzero_indices]
    candidate_rows = np.flatnonzero(direction > 1e-7)
    leaving_row = candidate_rows[
        (solution[candidate_rows] / direction[candidate_rows]).argmin()
    ]
    step_size = solution[leaving_row] / direction[leaving_row]
    pivot_row = basis_inv[leaving_row] / direction[leaving_row]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    np.maximum(solution - step_size * direction, 0, out=solution)
    basis_inv[leaving_row], solution[leaving_row] = pivot_row, step_size
    return leaving_row


def _build_greedy_pattern(available: Mapping[int, int], capacity: int) -> Pattern:
    pattern, remaining_capacity = [], capacity
    for length in sorted(available, reverse=True):
        if length <= remaining_capacity:
            count = min(available[length], remaining_capacity // length)
            pattern += [length] * count
            remaining_capacity -= length * count
    return tuple(pattern)
