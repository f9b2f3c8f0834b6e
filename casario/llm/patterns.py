"""Plan how to pack chunks into sequences using only a histogram of chunk lengths.

The problem size depends on the sequence length, not on the corpus size. The method follows
Krell et al., "Efficient sequence packing without cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

from casario.llm.arrays import expand_run_lengths

SOLVER_STEPS = 400


class PackingPattern(NamedTuple):
    """A combination of chunk `lengths` shared by `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns that provide exactly `histogram[n]` slots of length n.

    No pattern exceeds the sequence capacity, which is the last index of the histogram.
    """
    capacity = len(histogram) - 1
    candidates = enumerate_full_patterns(capacity)
    available = np.concatenate(([True], histogram[1:] > 0))
    candidates = candidates[available[candidates].all(axis=1)]
    repeats = solve_pattern_repeats(candidates, histogram)

    # Rounding the cumulative sum prevents the many small fractions from all rounding to zero.
    # Rounding down leaves more chunks to fill gaps with, which is better when there are few.
    roundings = (np.diff(np.round(np.cumsum(repeats)), prepend=0), np.floor(repeats))
    plans = (
        _complete_packing_plan(candidates, rounded.astype(np.int64), histogram)
        for rounded in roundings
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def enumerate_full_patterns(capacity: int) -> np.ndarray:
    """List all patterns of up to three chunks that sum to `capacity`, descending and 0-padded."""
    longest = np.arange(capacity, (capacity - 1) // 3, -1)
    remaining = capacity - longest
    min_second = (remaining + 1) // 2
    longest_indices, increments = expand_run_lengths(
        np.minimum(longest, remaining) - min_second + 1
    )
    second = min_second[longest_indices] + increments
    return np.column_stack(
        (longest[longest_indices], second, remaining[longest_indices] - second)
    )


def solve_pattern_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the patterns' repeat counts to the histogram by non-negative least squares.

    Uses accelerated projected gradient descent, without materialising the matrix.
    """
    columns = np.ascontiguousarray(patterns.T)
    non_padding_mask = np.arange(len(histogram)) > 0

    def compute_histogram(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(column, repeats, len(histogram)) for column in columns)

    def compute_gradient(residuals: np.ndarray) -> np.ndarray:
        return (residuals * non_padding_mask)[columns].sum(axis=0)

    # The row sums of the normal matrix bound its curvature, so these step sizes cannot overshoot.
    step_sizes = 1 / compute_gradient(compute_histogram(np.ones(len(patterns))))
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(SOLVER_STEPS):
        updated = np.maximum(
            lookahead
            - step_sizes * compute_gradient(compute_histogram(lookahead) - histogram),
            0,
        )
        repeats, lookahead = updated, updated + (updated - repeats) * step / (step + 3)
    return repeats


def best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, batching equal-length chunks and identical sequences."""
    capacity = len(histogram) - 1
    groups = []  # (free space, lengths, repeats), sorted by ascending free space
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_fit_index = bisect_left(groups, (length,))
            is_new_group = best_fit_index == len(groups)
            free_space, lengths, repeats = (
                (capacity, (), remaining)
                if is_new_group
                else groups.pop(best_fit_index)
            )
            chunks_per_sequence = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // chunks_per_sequence)
            insort(
                groups,
                (
                    free_space - chunks_per_sequence * length,
                    lengths + (length,) * chunks_per_sequence,
                    n_filled,
                ),
            )
            if n_filled < repeats and not is_new_group:
                insort(groups, (free_space, lengths, repeats - n_filled))
            remaining -= n_filled * chunks_per_sequence
    return [PackingPattern(lengths, repeats) for _, lengths, repeats in groups]


def _complete_packing_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[PackingPattern]:
    """Cap each pattern's repeats by the available chunks, then pack the remainder by best fit."""
    remaining, plan = histogram.tolist(), []
    for row, target_repeats in zip(
        patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        lengths = tuple(filter(None, row))
        feasible_repeats = min(
            target_repeats,
            *(remaining[n] // count for n, count in Counter(lengths).items())
        )
        if feasible_repeats:
            plan.append(PackingPattern(lengths, feasible_repeats))
            for length in lengths:
                remaining[length] -= feasible_repeats
    return plan + best_fit_decreasing(remaining)
