"""Plan sequence packing using only the histogram of piece lengths.

The planner enumerates all combinations of up to three lengths that fill a window exactly, then
uses non-negative least squares to find the repeat counts that best match the histogram (Krell et
al., "Efficient sequence packing without cross-contamination", 2021). The problem size depends only
on the window size, not on the corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The solver stops when no combination would place at least another half a piece.
_TOLERANCE = 0.5
_EPSILON = 1e-9


class Layout(NamedTuple):
    """The ordered piece lengths of a sequence, and the number of sequences that use them."""

    lengths: tuple[int, ...]
    repeats: int


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Return layouts that place each piece exactly once.

    ``histogram[n]`` is the number of pieces of length ``n``, and its last index is the window size.
    Repeat counts are rounded and capped by the available pieces; the rest are packed greedily.
    """
    remaining, layouts = histogram.copy(), []
    combinations = find_exact_fills(histogram)
    repeats = solve_repeats(combinations, histogram)
    for idx in sorted(np.flatnonzero(repeats), key=lambda idx: -repeats[idx]):
        lengths = combinations[idx][combinations[idx] > 0]
        length_counts = np.bincount(lengths, minlength=len(remaining))
        num_sequences = min(
            round(repeats[idx]),
            int((remaining[lengths] // length_counts[lengths]).min()),
        )
        if num_sequences:
            remaining -= num_sequences * length_counts
            layouts.append(Layout(tuple(lengths.tolist()), num_sequences))
    return [*layouts, *_best_fit_decreasing(remaining)]


def find_exact_fills(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that sum to the window (0 = empty slot)."""
    window = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    middle, shortest = (
        grid.ravel() for grid in np.mgrid[: window // 2 + 1, : window // 3 + 1]
    )
    triples = np.column_stack([window - middle - shortest, middle, shortest])
    return triples[
        (np.diff(triples) <= 0).all(axis=1) & is_available[triples].all(axis=1)
    ]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts to the histogram using non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. It selects at most as many combinations as there are
    lengths, so rounding the solution introduces little error.
    """
    target = np.append(0.0, histogram[1:])
    slot_lengths = np.ascontiguousarray(combinations.T)
    solver = _LeastSquares(target)
    for _ in range(5 * len(target) if len(combinations) else 0):
        gains = solver.residual().take(slot_lengths).sum(axis=0)
        best_idx = int(gains.argmax())
        if gains[best_idx] < _TOLERANCE or not solver.admit(
            best_idx, combinations[best_idx], gains[best_idx]
        ):
            break
    repeats = np.zeros(len(combinations))
    repeats[solver.members[solver.members >= 0]] = solver.repeats[solver.members >= 0]
    return repeats


class _LeastSquares:
    """An incremental least-squares fit over the selected combinations, with inverse Gram matrix."""

    def __init__(self, target: np.ndarray):
        self.target = target
        self.members = np.full(len(target), -1)
        self.lengths = np.zeros((len(target), 3), np.int64)
        self.repeats = np.zeros(len(target))
        self.inverse = np.zeros((len(target), len(target)))

    def residual(self) -> np.ndarray:
        fitted_counts = np.bincount(
            self.lengths.ravel(), np.repeat(self.repeats, 3), len(self.target)
        )
        return np.append(0.0, (self.target - fitted_counts)[1:])

    def admit(self, combination_idx: int, lengths: np.ndarray, gain: float) -> bool:
        """Add a combination to the fit and remove any whose coefficients become negative.

        Returns False if the combination is linearly dependent on those already selected.
        """
        column = np.bincount(lengths[lengths > 0], minlength=len(self.target))
        dot_products = column[self.lengths].sum(axis=1)
        nonzero_slots = np.flatnonzero(dot_products)
        direction = -dot_products[nonzero_slots] @ self.inverse[nonzero_slots]
        schur_complement = column @ column + dot_products @ direction
        if schur_complement < _EPSILON:
            return False
        slot = int(self.members.argmin())
        self.members[slot], self.lengths[slot], direction[slot] = (
            combination_idx,
            lengths,
            1.0,
        )
        self._update(direction, 1 / schur_complement)
        solution = self.repeats + direction * gain / schur_complement
        while len(negative_slots := np.flatnonzero(solution < -_EPSILON)):
            step_sizes = self.repeats[negative_slots] / (
                self.repeats[negative_slots] - solution[negative_slots]
            )
            self.repeats += step_sizes.min() * (solution - self.repeats)
            slot = negative_slots[step_sizes.argmin()]
            direction = self.inverse[slot].copy()
            solution -= direction * solution[slot] / direction[slot]
            self._update(direction, -1 / direction[slot])
            (
                self.members[slot],
                self.lengths[slot],
                self.repeats[slot],
                solution[slot],
            ) = (-1, 0, 0, 0)
            self.inverse[slot] = self.inverse[:, slot] = 0
        self.repeats = np.maximum(solution, 0)
        return True

    def _update(self, direction: np.ndarray, scale: float) -> None:
        rows = np.flatnonzero(np.abs(direction) > _EPSILON**1.5)
        if len(rows) < len(direction) // 4:
            self.inverse[np.ix_(rows, rows)] += np.outer(
                direction[rows] * scale, direction[rows]
            )
        else:
            self.inverse += np.outer(direction * scale, direction)


def _best_fit_decreasing(histogram: np.ndarray) -> Iterator[Layout]:
    """Pack pieces longest first, placing each in the fullest sequence with enough capacity."""
    window = len(histogram) - 1
    layouts_by_capacity = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                (
                    size
                    for size in range(length, window)
                    if layouts_by_capacity.get(size)
                ),
                window,
            )
            lengths, repeats = (
                layouts_by_capacity[capacity].pop()
                if capacity < window
                else ((), remaining)
            )
            if repeats > remaining:
                layouts_by_capacity[capacity].append(
                    Layout(lengths, repeats - remaining)
                )
            # Fill new sequences with as many equal-length pieces as fit, as if placed one by one.
            per_sequence = 1 if lengths else min(window // length, remaining)
            repeats = min(repeats, remaining // per_sequence)
            layouts_by_capacity[capacity - per_sequence * length].append(
                Layout(lengths + (length,) * per_sequence, repeats)
            )
            remaining -= per_sequence * repeats
    return (
        layout
        for capacity in sorted(layouts_by_capacity)
        for layout in layouts_by_capacity[capacity]
    )
