"""Plan the bin packing of chunks into sequences using only a histogram of chunk lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker (1981), solving the
configuration LP with the column generation of Gilmore and Gomory (1961). Sequences with the same
chunk lengths are planned together as one run, so the cost depends on the capacity and the number
of groups, not on the number of chunks.
"""

import bisect
import math
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_SMALL_CHUNK_FRACTIONS = (1 / 4, 1 / 8, 1 / 16)
_TOLERANCE = 1e-7
# Every basis is a valid packing, so hitting this limit may use more sequences but drops no chunks.
_MAX_PRICING_ITERATIONS = 1000


class Run(NamedTuple):
    """``count`` sequences that each hold the same ``(length, copies)`` in the same order."""

    count: int
    contents: tuple[tuple[int, int], ...] = ()


def find_best_plan(
    histogram: Mapping[int, int], capacity: int, groups: int
) -> list[Run]:
    """Return the best plan over decreasing small-chunk thresholds, stopping once waste is low.

    The configuration LP ignores small chunks and may leave gaps that they cannot fill. Lowering
    the threshold reduces this waste but makes the LP slower to solve.
    """
    lower_bound = sum(length * count for length, count in histogram.items()) / capacity
    plans = {}
    for small_fraction in _SMALL_CHUNK_FRACTIONS:
        runs = plan_sequences(histogram, capacity, groups, small_fraction)
        plans.setdefault(sum(run.count for run in runs), runs)
        if min(plans) <= math.ceil(lower_bound * (1 + 1 / groups)):
            break
    return plans[min(plans)]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small_fraction: float
) -> list[Run]:
    """Pack ``histogram[length]`` chunks of each length into sequences of ``capacity`` tokens.

    Lengths above ``small_fraction`` of the capacity are large, and are rounded up within ``groups``
    groups of equal chunk count. Rounding wastes at most as many sequences as one group has chunks.
    """
    remaining = dict(histogram)
    runs = (
        [Run(remaining.pop(capacity), ((capacity, 1),))]
        if capacity in remaining
        else []
    )
    large_counts = {
        length: remaining.pop(length)
        for length in list(remaining)
        if length > small_fraction * capacity
    }
    queues_by_size = _build_linear_groups(large_counts, groups)
    sizes = list(queues_by_size)
    demand = [sum(count for _, count in queues_by_size[size]) for size in sizes]
    for count, copies in _solve_configuration_lp(
        np.array(sizes), np.array(demand), capacity
    ):
        runs += _assign_actual_lengths(
            count, [queues_by_size[size] for size in np.repeat(sizes, copies)]
        )
    # The LP solution is rounded down; leftover chunks are packed together with the small ones.
    for queue in queues_by_size.values():
        for length, count in queue:
            remaining[length] = remaining.get(length, 0) + count
    return _pack_best_fit_decreasing(runs, remaining, capacity)


def _build_linear_groups(histogram: Mapping[int, int], groups: int) -> dict[int, deque]:
    """Split chunks, longest first, into equal-count groups keyed by their maximum length."""
    pending = deque(sorted(histogram.items(), reverse=True))
    chunks_per_group = -(-sum(histogram.values()) // groups)
    queues_by_size: dict[int, deque] = {}
    while pending:
        queues_by_size.setdefault(pending[0][0], deque()).extend(
            _dequeue_chunks(pending, chunks_per_group)
        )
    return queues_by_size


def _dequeue_chunks(queue: deque, num_chunks: int) -> Iterator[tuple[int, int]]:
    """Pop up to ``num_chunks`` chunks from the front of a queue of ``(length, count)`` pairs."""
    while num_chunks and queue:
        length, count = queue.popleft()
        if count > num_chunks:
            queue.appendleft((length, count - num_chunks))
        yield length, min(count, num_chunks)
        num_chunks -= min(count, num_chunks)


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Minimize the number of sequences and yield ``(count, configuration)``, rounding counts down.

    The revised simplex method starts from single-size configurations. Dual prices then drive
    column generation until no configuration has a negative reduced cost.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands to prevent cycling among degenerate bases.
    solution = inverse @ (demand + np.linspace(1e-4, 2e-4, len(sizes)))
    for _ in range(_MAX_PRICING_ITERATIONS):
        configurations = _solve_pricing_knapsack(sizes, inverse.sum(0), capacity)
        if (configurations @ inverse.sum(0)).max() <= 1 + _TOLERANCE:
            break
        for _ in sizes:
            values = configurations @ inverse.sum(0)
            if values.max() <= 1 + _TOLERANCE:
                break
            entering = configurations[values.argmax()]
            direction = inverse @ entering
            candidates = np.flatnonzero(direction > _TOLERANCE)
            leaving = candidates[
                np.argmin(solution[candidates] / direction[candidates])
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - step * direction, 0)
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
    unmet_demand = demand.copy()
    for copies, lp_count in zip(basis, solution, strict=True):
        count = int(
            min(lp_count, (unmet_demand[copies > 0] // copies[copies > 0]).min())
        )
        if count:
            unmet_demand -= count * copies
            yield count, copies


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    stride = min(sizes.min(), 1024)
    for start in range(sizes.min(), capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(
            remaining >= 0, best_value.take(remaining, mode="clip") + prices, 0
        )
        best_value[capacities] = values.max(1).clip(0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_idx := np.flatnonzero(last_item[capacities] >= 0)):
        size_idx = last_item[capacities[active_idx]]
        configurations[active_idx, size_idx] += 1
        capacities[active_idx] -= sizes[size_idx]
    return configurations


def _assign_actual_lengths(count: int, slot_queues: list[deque]) -> list[Run]:
    """Fill each slot of ``count`` sequences with the unrounded lengths of its group's chunks."""
    runs = [Run(count)]
    for queue in slot_queues:
        runs = [
            Run(num_chunks, (*run.contents, (length, 1)))
            for run in runs
            for length, num_chunks in _dequeue_chunks(queue, run.count)
        ]
    return runs


def _pack_best_fit_decreasing(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Pack each chunk, longest first, into the fullest sequence it fits in, or into a new one."""
    sorted_runs = sorted(
        (capacity - sum(size * n for size, n in run.contents), run) for run in runs
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect.bisect_left(sorted_runs, (length,))
            free_space, run = (
                sorted_runs.pop(idx)
                if idx < len(sorted_runs)
                else (capacity, Run(remaining))
            )
            copies = min(free_space // length, remaining)
            num_filled = min(run.count, remaining // copies)
            contents = (*run.contents, (length, copies))
            bisect.insort(
                sorted_runs, (free_space - copies * length, Run(num_filled, contents))
            )
            if run.contents and num_filled < run.count:
                bisect.insort(
                    sorted_runs, (free_space, Run(run.count - num_filled, run.contents))
                )
            remaining -= num_filled * copies
    return [run for _, run in sorted_runs]
