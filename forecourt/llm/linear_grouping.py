"""Bin packing by linear grouping, planned from a histogram of item lengths.

This follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear
time" (1981). The linear programme is solved by column generation (Gilmore and Gomory, 1961). Bins with identical
contents are handled as one group, so runtime and plan size depend on the capacity, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class BinGroup(NamedTuple):
    """A group of ``bins`` identical bins, each holding items of the given ``lengths``."""

    bins: int
    lengths: tuple[int, ...]


def plan_bins(
    counts: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[BinGroup]:
    """Return bin groups that hold exactly ``counts[length]`` items of each length.

    Items longer than ``small_fraction`` of the capacity are large. They are rounded up within ``n_groups`` groups
    of equal cardinality and packed using the best configurations of the rounded sizes. Their original lengths are
    then restored, and the remaining items are packed by best fit. Items that fill a whole bin skip the LP.
    """
    remaining = Counter(counts)
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_fraction * capacity < length < capacity
    }
    size_groups = round_up_sizes(large_counts, n_groups)
    demand = {
        size: sum(count for _, count in group) for size, group in size_groups.items()
    }
    bin_groups = [
        group
        for rounded in solve_configuration_lp(demand, capacity)
        for group in _restore_original_sizes(rounded, size_groups)
    ]
    for bin_group in bin_groups:
        for length in bin_group.lengths:
            remaining[length] -= bin_group.bins
    return best_fit_decreasing(bin_groups, remaining, capacity)


def round_up_sizes(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split the items, longest first, into equal-sized groups and return the lengths and counts per rounded size."""
    cardinality = -(-sum(counts.values()) // n_groups)
    size_groups = defaultdict(deque)
    size = 0
    free_slots = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            size_groups[size].append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return dict(size_groups)


def solve_configuration_lp(demand: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Solve the LP relaxation that minimises the bins needed for ``demand``, then round each bin count down.

    Uses the revised simplex method with configurations as columns. There are at most as many bin groups as
    sizes, so rounding down leaves at most one bin's worth of items unpacked per size.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    counts = np.array(list(demand.values()), float)
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal demands cause ties that can make the simplex method cycle; a small perturbation breaks them.
    solution = _matvec(
        inverse,
        counts
        / counts.max()
        * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes))),
    )
    while _pivot_into_basis(
        _solve_pricing_knapsack(sizes, inverse.sum(axis=0), capacity),
        basis,
        inverse,
        solution,
    ):
        continue

    bin_groups = []
    for configuration, fractional_bins in zip(basis.T, _matvec(inverse, counts)):
        is_used = configuration > 0
        n_bins = int(
            min(fractional_bins + 1e-6, *counts[is_used] // configuration[is_used])
        )
        if n_bins > 0:
            counts -= n_bins * configuration
            bin_groups.append(
                BinGroup(
                    n_bins, tuple(np.repeat(sizes, configuration.astype(int)).tolist())
                )
            )
    return bin_groups


def best_fit_decreasing(
    bin_groups: list[BinGroup], counts: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Place each item, longest first, in the fullest bin where it fits, opening a new bin if needed."""
    by_free_space = [[] for _ in range(capacity + 1)]
    for group in bin_groups:
        by_free_space[capacity - sum(group.lengths)].append(group)
    by_free_space[capacity].append(BinGroup(sum(counts.values()), ()))

    for length, count in sorted(counts.items(), reverse=True):
        free_space = length
        while count:
            while not by_free_space[free_space]:
                free_space += 1
            group = by_free_space[free_space].pop()
            # The chosen bin remains the best fit for items of this length until no more of them fit.
            items_per_bin = min(free_space // length, count)
            n_bins = min(group.bins, count // items_per_bin)
            by_free_space[free_space - items_per_bin * length].append(
                BinGroup(n_bins, group.lengths + (length,) * items_per_bin)
            )
            if n_bins < group.bins:
                by_free_space[free_space].append(
                    BinGroup(group.bins - n_bins, group.lengths)
                )
            count -= n_bins * items_per_bin
    return [group for bucket in by_free_space[:capacity] for group in bucket]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration that contains it."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size_index in np.flatnonzero(dual_prices > _TOLERANCE):
        size = sizes[size_index]
        for start in range(size, capacity + 1, size):
            stop = min(start + size, capacity + 1)
            candidate_values = (
                best_values[start - size : stop - size] + dual_prices[size_index]
            )
            improved = start + np.flatnonzero(
                candidate_values > best_values[start:stop]
            )
            best_values[improved], last_item[improved] = (
                candidate_values[improved - start],
                size_index,
            )

    configurations = np.eye(len(sizes))
    for configuration, free_space in zip(configurations, capacity - sizes):
        while (size_index := last_item[free_space]) >= 0:
            configuration[size_index] += 1
            free_space -= sizes[size_index]
    return configurations


def _pivot_into_basis(
    candidates: np.ndarray, basis: np.ndarray, inverse: np.ndarray, solution: np.ndarray
) -> bool:
    """Pivot candidates into the basis in place while any has a negative reduced cost. Return whether any entered."""
    improved = False
    while (
        values := _matvec(candidates, inverse.sum(axis=0))
    ).max() > 1 + 1e3 * _TOLERANCE:
        entering = candidates[values.argmax()]
        direction = _matvec(inverse, entering)
        eligible_rows = np.flatnonzero(direction > 1e2 * _TOLERANCE)
        leaving = eligible_rows[
            (solution[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        solution -= direction * step
        basis[:, leaving], inverse[leaving], solution[leaving], improved = (
            entering,
            pivot_row,
            step,
            True,
        )
    return improved


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a vector without OpenBLAS, whose threads can hang after the fork that starts the JVM."""
    return np.einsum("ij,j", matrix, vector)


def _restore_original_sizes(
    rounded: BinGroup, size_groups: Mapping[int, deque[tuple[int, int]]]
) -> Iterator[BinGroup]:
    """Replace rounded sizes with original item lengths, splitting the bin group wherever those lengths differ."""
    if not rounded.lengths:
        yield rounded
        return
    size_group = size_groups[rounded.lengths[0]]
    n_bins = rounded.bins
    while n_bins:
        length, count = size_group.popleft()
        if count > n_bins:
            size_group.appendleft((length, count - n_bins))
        for bin_group in _restore_original_sizes(
            BinGroup(min(count, n_bins), rounded.lengths[1:]), size_groups
        ):
            yield BinGroup(bin_group.bins, (length, *bin_group.lengths))
        n_bins -= min(count, n_bins)
