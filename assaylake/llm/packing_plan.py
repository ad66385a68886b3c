"""Compute packing patterns and their repeat counts from a length histogram (Krell et al., 2021).

All data structures scale with the sequence capacity, not with the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np

from assaylake.llm.arrays import lengths_to_offsets

Pattern = tuple[tuple[int, int], ...]
"""The layout of one sequence, as (chunk length, number of copies) pairs."""

_MAX_COPIES = 8
_MAX_TRIPLES = 1 << 15
_GOLDEN_RATIO = (5**0.5 - 1) / 2
_FIT_TOLERANCE = 1e-5
_KEEP_FRACTIONS = (1, 0.9, 0.5)


@dataclass(frozen=True)
class PackingPlan:
    """Assignment of chunks to sequences. A *slot* holds ``copies`` chunks of one length per pattern repeat.

    Slots are sorted by length. With chunks also indexed in length order, slot ``i`` holds the range
    starting at ``first_piece[i]``.
    """

    first_piece: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, pattern_counts: dict[Pattern, int]) -> PackingPlan:
        slots, sequence_id = [], 0
        for pattern, count in pattern_counts.items():
            offset = 0
            for length, copies in pattern:
                slots.append((length, sequence_id, offset, copies, count))
                offset += length * copies
            sequence_id += count
        length, first_sequence, offset, copies, count = (
            np.array(sorted(slots), np.int64).reshape(-1, 5).T.copy()
        )
        return cls(
            lengths_to_offsets(copies * count)[:-1],
            first_sequence,
            offset,
            length,
            copies,
        )

    def place(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's sequence id and offset, given its zero-based rank among chunks of its length."""
        chunk_indices = self.first_piece[np.searchsorted(self.length, lengths)] + ranks
        slot = np.searchsorted(self.first_piece, chunk_indices, "right") - 1
        repeat_index, copy_index = np.divmod(
            chunk_indices - self.first_piece[slot], self.copies[slot]
        )
        return (
            self.first_sequence[slot] + repeat_index,
            self.offset[slot] + copy_index * lengths,
        )


def compute_pattern_counts(histogram: np.ndarray) -> Counter[Pattern]:
    """Return pattern counts covering ``histogram[n]`` chunks of each length ``n``. The last index is the capacity.

    Chunks not covered by the fitted patterns are packed with best-fit decreasing. Their lengths can be too
    similar to pack well, so a fraction of the fitted sequences is repacked with them if that saves sequences.
    """
    fitted_counts = fit_pattern_counts(histogram)

    def complete_packing(keep_fraction: float) -> Counter[Pattern]:
        retained_counts = Counter(
            {
                pattern: int(count * keep_fraction)
                for pattern, count in fitted_counts.items()
            }
        )
        remaining = histogram.tolist()
        for pattern, count in retained_counts.items():
            _subtract_pattern(remaining, pattern, count)
        return retained_counts + best_fit_decreasing(np.array(remaining))

    return min(map(complete_packing, _KEEP_FRACTIONS), key=Counter.total)


def fit_pattern_counts(histogram: np.ndarray) -> Counter[Pattern]:
    """Approximate the histogram with integer counts of exact-fit patterns.

    Counts are rounded down, then rounded up in largest-remainder order while enough chunks remain.
    """
    lengths, copies = _exact_fit_patterns(histogram)
    solution = nonnegative_least_squares(lengths, copies, histogram)
    selected = np.flatnonzero(solution > 0)
    selected = selected[np.argsort(-(solution[selected] % 1), kind="stable")]
    patterns = [
        _make_pattern(*pair)
        for pair in zip(lengths.T[selected].tolist(), copies.T[selected].tolist())
    ]
    remaining = histogram.tolist()
    pattern_counts = Counter()
    for increments in (
        solution[selected].astype(np.int64).tolist(),
        [1] * len(selected),
    ):
        for pattern, count in zip(patterns, increments):
            if count := min(count, *(remaining[length] // n for length, n in pattern)):
                pattern_counts[pattern] += count
                _subtract_pattern(remaining, pattern, count)
    return pattern_counts


def nonnegative_least_squares(
    row_indices: np.ndarray, values: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||A @ x - target||``.

    Column j of the sparse matrix A has ``values[:, j]`` at ``row_indices[:, j]``. Uses accelerated projected
    gradient descent with restarts, which converges because the problem is convex. Stops when a step
    changes ``A @ x`` by at most a fixed tolerance relative to the norm of ``target``.
    """

    def matvec(x: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices.ravel(), (values * x).ravel(), len(target))

    def rmatvec(y: np.ndarray) -> np.ndarray:
        return (values * y[row_indices]).sum(axis=0)

    curvature = rmatvec(matvec(np.ones(row_indices.shape[1])))
    x = x_lookahead = np.zeros(row_indices.shape[1])
    momentum_steps = 0
    while True:
        gradient = rmatvec(matvec(x_lookahead) - target)
        x_prev, x = x, np.maximum(x_lookahead - gradient / curvature, 0)
        if np.linalg.norm(matvec(x - x_prev)) <= _FIT_TOLERANCE * np.linalg.norm(
            target
        ):
            return x
        momentum_steps = (
            0 if np.sum(gradient * (x - x_prev)) > 0 else momentum_steps + 1
        )
        x_lookahead = x + momentum_steps / (momentum_steps + 3) * (x - x_prev)


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, updating sequences with the same pattern in bulk."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(free_space: int, pattern: Pattern, count: int) -> None:
        if count:
            insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((pattern, count))

    add_bins(capacity, (), int(histogram.sum()))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, count = bins_by_free_space[free_space].pop()
            copies = min(free_space // length, remaining)
            n_updated = min(count, remaining // copies)
            add_bins(free_space, pattern, count - n_updated)
            add_bins(
                free_space - copies * length, (*pattern, (length, copies)), n_updated
            )
            remaining -= n_updated * copies
    pattern_counts: Counter[Pattern] = Counter()
    for free_space in set(free_spaces) - {capacity}:
        for pattern, count in bins_by_free_space[free_space]:
            pattern_counts[pattern] += count
    return pattern_counts


def _exact_fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths and copies of patterns that exactly fill a sequence with up to three observed lengths.

    The first length may repeat a few times, and the last fills the remainder. Two-length patterns are
    enumerated exhaustively. Three-length patterns grow quadratically with capacity, so their first two
    lengths are sampled from a lattice over the histogram's quantiles, which favours frequent lengths.
    """
    capacity = len(histogram) - 1
    observed_lengths = np.flatnonzero(histogram)
    is_usable = np.append(True, histogram[1:] > 0)
    candidates = []
    for copies in range(1, _MAX_COPIES + 1):
        steps = np.arange(_MAX_TRIPLES // copies)
        quantiles = (
            np.stack([steps / len(steps), steps * _GOLDEN_RATIO % 1]) * histogram.sum()
        )
        lattice = np.unique(
            np.searchsorted(np.cumsum(histogram), quantiles, "right"), axis=1
        )
        first, second = np.concatenate(
            [[observed_lengths, np.zeros_like(observed_lengths)], lattice], axis=1
        )
        remainder = capacity - copies * first - second
        fits = (remainder >= second) & is_usable[np.maximum(remainder, 0)]
        candidates.append(
            np.stack(
                [
                    first,
                    second,
                    remainder,
                    np.full(len(remainder), copies),
                    second > 0,
                    remainder > 0,
                ]
            )[:, fits]
        )
    lengths, copies = np.split(np.concatenate(candidates, axis=1), 2)
    return lengths, copies


def _make_pattern(lengths: list[int], copies: list[int]) -> Pattern:
    counts: dict[int, int] = defaultdict(int)
    for length, n in zip(lengths, copies):
        counts[length] += n
    return tuple(
        sorted(((length, n) for length, n in counts.items() if n), reverse=True)
    )


def _subtract_pattern(histogram: list[int], pattern: Pattern, count: int) -> None:
    for length, copies in pattern:
        histogram[length] -= count * copies
