"""Plan sequence packing using only the histogram of piece lengths (Krell et al., 2021).

The planner enumerates all combinations of up to three lengths that fill a window, then uses
non-negative least squares (NNLS) to find the repeat counts that best match the histogram. The counts
are rounded, and the remaining pieces are packed with best-fit decreasing.

Planning cost and plan size depend on the window size, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Container, Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many buckets for NNLS. With n buckets, the matrix has one row per
# bucket and about n**2 / 12 columns. Best-fit packing uses exact lengths.
LENGTH_BUCKETS = 256
# Maximum best-fit padding, as a fraction of total tokens, before pieces are split further.
MAX_PADDING = 0.01


class Run(NamedTuple):
    """Assigns pieces starting at ``first_piece`` to consecutive sequences, ``per_sequence`` each."""

    first_piece: int
    first_sequence: int
    per_sequence: int


class PackingPlan(NamedTuple):
    """The planned ``runs``, and best-fit ``padding`` keyed by each sequence's longest piece length."""

    runs: list[Run]
    padding: Counter[int]


def plan_with_cuts(histogram: np.ndarray) -> tuple[set[int], PackingPlan]:
    """Return the lengths that ``cut_lengths`` should split to reduce padding, and the resulting plan.

    Usually no lengths need splitting. It is needed when many pieces have no complementary lengths to
    fill a window, such as duplicates of a text that is just over half a window long.
    """
    window = len(histogram) - 1
    lengths_to_split = set()
    padding_budget = window + MAX_PADDING * (histogram @ np.arange(window + 1))
    while True:
        counts = np.zeros_like(histogram)
        for length in np.flatnonzero(histogram).tolist():
            np.add.at(
                counts,
                list(cut_lengths(length, window, lengths_to_split)),
                histogram[length],
            )
        plan = plan_packing(counts)
        previous_count = len(lengths_to_split)
        excess = plan.padding.total() - padding_budget
        for length, padding in plan.padding.most_common() if excess > 0 else ():
            lengths_to_split.add(length)
            # The split pieces also leave some padding, so aim well below the budget.
            if (excess := excess - padding) < -padding_budget / 2:
                break
        if len(lengths_to_split) == previous_count:
            return lengths_to_split, plan


def cut_lengths(
    num_tokens: int, window: int, awkward: Container[int] = ()
) -> Iterator[int]:
    """Yield a document's piece lengths: full windows followed by the remainder.

    A remainder whose length is in ``awkward`` is split further by taking off half a window, a
    quarter, and so on, whichever is the largest that fits.
    """
    while num_tokens:
        length = min(num_tokens, window)
        if length in awkward:
            length = next(
                window >> shift
                for shift in range(window)
                if window >> shift <= num_tokens
            )
        yield length
        num_tokens -= length


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Build a plan that assigns every piece, given the piece count for each length up to the window.

    Pieces are numbered from 0 in ascending length order, and each run ends where the next begins.
    Sequences are numbered consecutively from 0.
    """
    window = len(histogram) - 1
    bucket_width = -(-window // LENGTH_BUCKETS)
    capacity = window // bucket_width
    length_to_bucket = np.minimum(-(-np.arange(window + 1) // bucket_width), capacity)
    remaining = np.zeros(capacity + 1, np.int64)
    np.add.at(remaining, length_to_bucket, histogram)
    bucket_starts = np.cumsum(remaining) - remaining
    length_starts = np.cumsum(histogram) - histogram

    combinations = find_exact_fit_triples(capacity)
    packing_matrix = np.zeros((capacity + 1, len(combinations)))
    np.add.at(packing_matrix, (combinations, np.arange(len(combinations))[:, None]), 1)
    # Weight by length so that the residual measures tokens rather than pieces.
    weights = np.arange(capacity + 1) / capacity
    repeats = non_negative_least_squares(
        packing_matrix * weights[:, None], remaining * weights
    )

    runs, num_sequences = [], 0
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        bucket_counts = Counter(filter(None, combinations[idx].tolist()))
        count = min(
            round(repeats[idx]),
            *(remaining[bucket] // n for bucket, n in bucket_counts.items()),
        )
        for bucket, n in bucket_counts.items() if count else ():
            # Assign the longest pieces in a bucket first, as they leave the least padding.
            remaining[bucket] -= count * n
            runs.append(
                Run(int(bucket_starts[bucket] + remaining[bucket]), num_sequences, n)
            )
        num_sequences += int(count)

    residual = np.clip(
        (bucket_starts + remaining)[length_to_bucket] - length_starts, 0, histogram
    )
    residual_plan = _best_fit(residual.tolist(), length_starts.tolist(), num_sequences)
    return PackingPlan(sorted(runs + residual_plan.runs), residual_plan.padding)


def find_exact_fit_triples(capacity: int) -> np.ndarray:
    """Return all non-decreasing triples that sum to ``capacity``. A zero means no piece."""
    return np.array(
        [
            (shortest, middle, capacity - shortest - middle)
            for shortest in range(capacity // 3 + 1)
            for middle in range(shortest, (capacity - shortest) // 2 + 1)
        ]
    )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimizes ``||matrix @ x - target||`` with the Lawson-Hanson algorithm.

    The solution has at most as many positive entries as the matrix has rows, so rounding it
    introduces little error.
    """
    active = np.zeros(0, np.int64)
    values = np.zeros(0)
    tolerance = 1e-9 * np.abs(target).max()
    for _ in range(10 * len(target)):
        neg_gradient = (target - matrix[:, active] @ values) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        values = np.append(values, 0.0)
        while ((unconstrained := _least_squares(matrix[:, active], target)) < 0).any():
            # Move towards the unconstrained solution until the first entry reaches zero.
            negative_idx = np.flatnonzero(unconstrained < 0)
            steps = values[negative_idx] / (
                values[negative_idx] - unconstrained[negative_idx]
            )
            values = np.delete(
                values + steps.min() * (unconstrained - values),
                negative_idx[steps.argmin()],
            )
            active = np.delete(active, negative_idx[steps.argmin()])
        values = unconstrained
    solution = np.zeros(matrix.shape[1])
    solution[active] = values
    return solution


def _least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    ridge = 1e-12 * np.eye(matrix.shape[1])
    return np.linalg.solve(matrix.T @ matrix + ridge, target @ matrix)


def _best_fit(
    counts: list[int], first_pieces: list[int], start_sequence: int
) -> PackingPlan:
    """Run best-fit decreasing on groups of sequences, numbering new ones from ``start_sequence``."""
    window = len(counts) - 1
    plan = PackingPlan([], Counter())
    # Each group is (free space, first sequence id, size, longest piece). Unused sequences sort last.
    groups = [(window, start_sequence, sum(counts), 0)]
    for length in range(window, 0, -1):
        piece_idx = first_pieces[length]
        remaining = counts[length]
        while remaining:
            free_space, first_sequence, group_size, longest = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(group_size, remaining // per_sequence)
            plan.runs.append(Run(piece_idx, first_sequence, per_sequence))
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    first_sequence,
                    num_filled,
                    longest or length,
                ),
            )
            if num_filled < group_size:
                insort(
                    groups,
                    (
                        free_space,
                        first_sequence + num_filled,
                        group_size - num_filled,
                        longest,
                    ),
                )
            piece_idx = piece_idx + num_filled * per_sequence
            remaining = remaining - num_filled * per_sequence
    for free_space, _, group_size, longest in groups:
        if free_space and longest:
            plan.padding[longest] += free_space * group_size
    return plan
