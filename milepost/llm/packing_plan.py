"""Bin packing on a length histogram, using linear grouping (de la Vega and Lueker, 1981).

1. Sort large chunks by descending length, split them into equal-sized groups and round each up to
   its group's maximum length, leaving few distinct sizes.
2. Solve a linear program for how many times to use each configuration of those sizes.
3. Substitute the actual chunks for the rounded ones.
4. Use best fit to place the small chunks and any left over from rounding the LP solution down.

Chunks are identified only by their rank in descending length order, and identically filled
sequences are processed as one run, so runtime depends on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Pairs of (number of groups, maximum length of a small chunk as a fraction of capacity).
PACKING_SCHEMES = ((256, 1 / 3), (128, 1 / 5), (96, 1 / 8))

_WASTE_TOLERANCE = 0.002
# The LP solver stops within this relative optimality gap, or after this many pivots per size.
_TOLERANCE, _PIVOTS_PER_SIZE = 1e-4, 20


class Placement(NamedTuple):
    """Maps ``count`` chunks from ``first_rank`` to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    first_offset: int
    each: int


class _SequenceRun(NamedTuple):
    """``count`` consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def find_best_plan(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Lower the small-chunk threshold until waste is within tolerance; return the best plan."""
    lower_bound = -(-sum(length * n for length, n in histogram.items()) // capacity)
    plans = []
    for n_groups, small_fraction in PACKING_SCHEMES:
        plans.append(plan_packing(histogram, capacity, n_groups, small_fraction))
        if sequences_in(plans[-1]) <= lower_bound * (1 + _WASTE_TOLERANCE) + 1:
            break
    return min(plans, key=sequences_in)


def sequences_in(plan: list[Placement]) -> int:
    """Return the number of sequences a plan uses."""
    return max((p.first_sequence + p.count // p.each for p in plan), default=0)


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Placement]:
    """Place all chunks, treating lengths up to ``small_fraction`` of the capacity as small."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    packer = _Packer(histogram, capacity)
    n_full = histogram.get(capacity, 0)
    n_large = sum(
        n for length, n in histogram.items() if length > small_fraction * capacity
    )
    group_size = max(1, -(-(n_large - n_full) // n_groups))
    # Merge groups that round up to the same size.
    first_rank_by_size: dict[int, int] = {}
    for rank in range(n_full, n_large, group_size):
        first_rank_by_size.setdefault(packer.length_at(rank), rank)
    pending = [
        range(*bounds) for bounds in pairwise([*first_rank_by_size.values(), n_large])
    ]

    packer.best_fit(range(n_full))
    if pending:
        sizes = np.array(list(first_rank_by_size))
        demands = np.array([len(ranks) for ranks in pending])
        for slots, n_sequences in optimal_configurations(sizes, demands, capacity):
            packer.substitute(slots, n_sequences, pending)
    for ranks in (*pending, range(max(n_large, n_full), sum(histogram.values()))):
        packer.best_fit(ranks)
    return packer.placements


def optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each configuration (slots per size index) with its sequence count, rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        ratios = np.full(len(sizes), np.inf)
        np.divide(inverse @ demands, direction, out=ratios, where=direction > 1e-9)
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering
    for column, n_sequences in zip(basis.T.tolist(), inverse @ demands):
        yield {i: slots for i, slots in enumerate(column) if slots}, int(
            n_sequences + 1e-6
        )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack problem, vectorised over blocks of ``sizes.min()`` capacities."""
    value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, dtype=np.int64)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remainders = capacities[:, None] - sizes
        totals = np.where(
            remainders >= 0, value.take(remainders, mode="clip") + prices, 0
        )
        choice[capacities], value[capacities] = totals.argmax(axis=1), totals.max(
            axis=1, initial=0
        )
    slots = np.zeros(len(sizes), dtype=np.int64)
    remaining = capacity
    while value[remaining] > 0:
        slots[choice[remaining]] += 1
        remaining -= sizes[choice[remaining]]
    return slots


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self._lengths = sorted(histogram, reverse=True)
        self._ends = list(accumulate(histogram[length] for length in self._lengths))
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def length_at(self, rank: int) -> int:
        return self._lengths[bisect_right(self._ends, rank)]

    def substitute(
        self, slots: Mapping[int, int], n_sequences: int, pending: list[range]
    ) -> None:
        """Fill up to ``n_sequences`` sequences of one configuration from the pending groups."""
        n_sequences = min(
            n_sequences, *(len(pending[group]) // n for group, n in slots.items())
        )
        runs = [self._open(n_sequences)] if n_sequences > 0 else []
        for group in (group for group, n in slots.items() for _ in range(n)):
            updated_runs = []
            for run in runs:
                batch, pending[group] = (
                    pending[group][: run.count],
                    pending[group][run.count :],
                )
                for ranks in self._of_one_length(batch):
                    subrun = _SequenceRun(
                        run.room, run.first + ranks.start - batch.start, len(ranks)
                    )
                    updated_runs.append(self._place(ranks, subrun))
            runs = updated_runs
        for run in runs:
            self._keep(run)

    def best_fit(self, chunk_ranks: range) -> None:
        """Place each chunk in the tightest-fitting sequence, opening a new one if none fits."""
        for ranks in self._of_one_length(chunk_ranks):
            length = self.length_at(ranks.start)
            while ranks:
                best_index = bisect_left(self._runs, (length,))
                if best_index < len(self._runs):
                    run = self._runs.pop(best_index)
                else:
                    run = self._open(max(1, len(ranks) // (self.capacity // length)))
                # A sequence remains the best fit as long as another chunk of this length fits.
                per_sequence = min(run.room // length, len(ranks))
                n_used = min(run.count, len(ranks) // per_sequence)
                self._keep(
                    self._place(
                        ranks[: n_used * per_sequence], run._replace(count=n_used)
                    )
                )
                self._keep(
                    _SequenceRun(run.room, run.first + n_used, run.count - n_used)
                )
                ranks = ranks[n_used * per_sequence :]

    def _of_one_length(self, ranks: range) -> Iterator[range]:
        while ranks:
            n_same_length = (
                self._ends[bisect_right(self._ends, ranks.start)] - ranks.start
            )
            yield ranks[:n_same_length]
            ranks = ranks[n_same_length:]

    def _open(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self.capacity, self._sequences - count, count)

    def _place(self, ranks: range, run: _SequenceRun) -> _SequenceRun:
        length = self.length_at(ranks.start)
        per_sequence = len(ranks) // run.count
        offset = self.capacity - run.room
        self.placements.append(
            Placement(length, ranks.start, len(ranks), run.first, offset, per_sequence)
        )
        return run._replace(room=run.room - per_sequence * length)

    def _keep(self, run: _SequenceRun) -> None:
        if run.count and run.room:
            insort(self._runs, run)
