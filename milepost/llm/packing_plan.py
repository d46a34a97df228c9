"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) over a length histogram.

Sequences with the same layout are processed as a single run, so planning time and plan size depend on the
sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Column generation stops when it is provably within this gap of the optimum, or after this many pricing rounds.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICINGS = 200


class Placement(NamedTuple):
    """Positions for the pieces of one length with ranks in [`first_rank`, `end_rank`).

    Each sequence from `first_sequence` onwards gets `per_sequence` pieces, placed contiguously from `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """A run of consecutive sequences, each with `free` tokens of remaining capacity."""

    free: int
    first: int
    sequences: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Placement]:
    """Plan placements for `histogram[length]` pieces of each length. Those up to `small_share * capacity` are small."""
    plan = _Plan(histogram, capacity)
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    size_groups = _group_linearly(large_counts, groups)
    sizes = np.array(list(size_groups), np.int64)
    demands = np.array(
        [sum(count for _, count in group) for group in size_groups.values()], float
    )

    runs = []
    for configuration, num_sequences in _choose_configurations(
        sizes, demands, capacity
    ):
        filled = [plan.open(num_sequences)]
        for size in np.repeat(sizes, configuration).tolist():
            filled = [
                part
                for run in filled
                for part in plan.substitute(run, size_groups[size])
            ]
        runs += filled
    plan.fit_the_rest(sorted(runs))
    return plan.placements


def _group_linearly(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Partition the pieces, longest first, into groups of equal cardinality, keyed by rounded-up length."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    size_groups: dict[int, deque[tuple[int, int]]] = {}
    free_slots = rounded_length = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                free_slots, rounded_length = cardinality, length
            num_assigned = min(free_slots, count)
            size_groups.setdefault(rounded_length, deque()).append(
                (length, num_assigned)
            )
            free_slots = free_slots - num_assigned
            count = count - num_assigned
    return size_groups


def _choose_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (piece counts per size) and the number of sequences to fill with each.

    Minimises the sequence count by solving the LP relaxation with column generation, then rounds down.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands, since equal values can stall the simplex method on degenerate pivots.
    solution = inverse @ (
        demands + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    )
    for _ in range(_MAX_PRICINGS):
        prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        if (candidates @ prices).max() <= 1 + _OPTIMALITY_GAP:
            break
        for candidate in candidates[np.argsort(-candidates @ prices, kind="stable")]:
            support = np.flatnonzero(candidate)
            gain = candidate[support] @ prices[support] - 1
            if gain <= _TOLERANCE:
                continue
            direction = inverse[:, support] @ candidate[support]
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                np.argmin(solution[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            solution -= direction * step
            prices -= gain * pivot_row
            basis[leaving], inverse[leaving], solution[leaving] = (
                candidate,
                pivot_row,
                step,
            )
    sequence_counts = np.floor(solution + 0.01).astype(np.int64).tolist()
    return [
        (configuration, count)
        for configuration, count in zip(basis, sequence_counts)
        if count > 0
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, find the highest-priced configuration containing it by solving an unbounded knapsack."""
    values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity - min_size + 1))
        remaining = capacities[:, None] - sizes
        totals = np.where(
            remaining >= 0, values.take(remaining, mode="clip") + prices, 0
        )
        best = totals.max(axis=1)
        values[capacities], last_item[capacities] = np.maximum(best, 0), np.where(
            best > 0, totals.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes), dtype=np.int64)
    capacities = capacity - sizes
    while len(active := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[active]]
        configurations[active, items] += 1
        capacities[active] -= sizes[items]
    return configurations


class _Plan:
    """Accumulates placements and tracks the sequences and ranks allocated so far."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter[int] = Counter()
        self._sequences = 0

    def open(self, num_sequences: int) -> _SequenceRange:
        self._sequences += num_sequences
        return _SequenceRange(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def substitute(
        self, run: _SequenceRange, group: deque[tuple[int, int]]
    ) -> Iterator[_SequenceRange]:
        """Fill one slot in each sequence with an actual piece from `group`, until the group is exhausted."""
        while run.sequences and group:
            length, count = group.popleft()
            if count > run.sequences:
                group.appendleft((length, count - run.sequences))
            filled, run = self._place(run, length, min(count, run.sequences), 1)
            yield filled
        if run.sequences:
            yield run

    def fit_the_rest(self, runs: list[_SequenceRange]) -> None:
        """Place the remaining pieces using best-fit decreasing. `runs` must be sorted."""
        for length, count in sorted(self._histogram.items(), reverse=True):
            while remaining := count - self._placed[length]:
                best_fit_index = bisect_left(runs, (length,))
                if best_fit_index == len(runs):
                    runs.append(self.open(-(-remaining // (self._capacity // length))))
                run = runs.pop(best_fit_index)
                per_sequence = min(run.free // length, remaining)
                for part in self._place(
                    run,
                    length,
                    min(run.sequences, remaining // per_sequence),
                    per_sequence,
                ):
                    if part.sequences:
                        insort(runs, part)

    def _place(
        self, run: _SequenceRange, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRange, _SequenceRange]:
        """Add `per_sequence` pieces to each of the run's first `num_sequences`. Return that range and the remainder."""
        rank = self._placed[length]
        offset = self._capacity - run.free
        self._placed[length] += num_sequences * per_sequence
        self.placements.append(
            Placement(
                length, rank, self._placed[length], run.first, per_sequence, offset
            )
        )
        filled = _SequenceRange(
            run.free - per_sequence * length, run.first, num_sequences
        )
        return filled, _SequenceRange(
            run.free, run.first + num_sequences, run.sequences - num_sequences
        )
