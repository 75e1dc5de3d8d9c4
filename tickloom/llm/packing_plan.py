"""Plan sequence packing from the chunk length histogram alone, based on Krell et al. (2021).

A *pattern* is a combination of lengths that fill one sequence, and a *plan* gives each pattern's repeat count. Both
runtime and plan size are bounded by the sequence capacity, regardless of the number of chunks.
"""

from bisect import bisect_left, insort

import numpy as np

type Plan = list[tuple[tuple[int, ...], int]]


def plan_packing(
    histogram: np.ndarray, max_depth: int = 8, num_passes: int = 3
) -> tuple[Plan, Plan]:
    """Return the fitted plan and the residual plan, which together cover exactly the chunks in the histogram.

    ``histogram[n]`` counts the chunks of length ``n``, from 1 to the capacity. Chunks remaining after rounding are
    refitted with new patterns, for ``num_passes`` passes in total, and the rest are packed by best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    fitted_plan = []
    for seed in range(num_passes):
        patterns = enumerate_patterns(remaining, max_depth, seed)
        fitted_plan += round_repeats(
            patterns, fit_repeats(patterns, remaining), remaining
        )
    return fitted_plan, best_fit_decreasing(remaining)


def enumerate_patterns(
    histogram: np.ndarray, max_depth: int, seed: int = 0, num_variants: int = 8
) -> np.ndarray:
    """Return patterns of up to ``max_depth`` observed lengths that fill a sequence exactly, as zero-padded rows.

    Patterns of one or two chunks are enumerated exhaustively. Three-chunk patterns alone would number over a million,
    so each length starts ``num_variants`` longer ones, extended with lengths sampled in proportion to the histogram.
    """
    capacity = len(histogram) - 1
    cumulative = histogram.cumsum()
    rng = np.random.default_rng(seed)
    first_lengths = np.repeat(np.flatnonzero(histogram), num_variants)
    partial = np.zeros((len(first_lengths), max_depth), np.intp)
    partial[:, 0] = first_lengths
    complete = [partial[first_lengths == capacity]]
    for depth in range(1, max_depth):
        partial = partial[cumulative[capacity - partial.sum(axis=1)] > 0]
        free_space = capacity - partial.sum(axis=1)
        partial[:, depth] = free_space
        complete.append(partial[histogram[free_space] > 0])
        partial[:, depth] = np.searchsorted(
            cumulative, rng.integers(cumulative[free_space]), side="right"
        )
    return np.unique(-np.sort(-np.concatenate(complete)), axis=0)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = 100
) -> np.ndarray:
    """Fit repeat counts ``x >= 0`` that minimise ``|W (A x - histogram)|``, where ``A`` counts each pattern's lengths.

    ``W`` is ``1 / sqrt(histogram)``, so rare lengths are not dominated by one that accounts for a third of all chunks.
    The multiplicative update of Daube-Witherspoon and Muehllehner keeps ``x`` non-negative and never raises the error.
    """
    rows, cols = np.nonzero(patterns)
    lengths = patterns[rows, cols]
    depths = np.count_nonzero(patterns, axis=1)
    repeats = np.ones(len(patterns))
    for _ in range(steps if len(patterns) else 0):
        usage_ratio = np.bincount(lengths, repeats[rows], len(histogram)) / np.maximum(
            histogram, 1
        )
        repeats *= depths / np.bincount(rows, usage_ratio[lengths])
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> Plan:
    """Round repeat counts by largest remainder, capped by the chunks in ``remaining``, which is updated in place."""
    integer_parts, fractions = np.divmod(repeats, 1)
    requests = [(row, int(integer_parts[row])) for row in np.flatnonzero(integer_parts)]
    requests += [
        (row, 1)
        for row in np.argsort(-fractions, kind="stable")[: round(fractions.sum())]
    ]
    plan = []
    for row, requested in requests:
        pattern = patterns[row][patterns[row] > 0]
        lengths, counts = np.unique(pattern, return_counts=True)
        if allocated := min(requested, int((remaining[lengths] // counts).min())):
            remaining[lengths] -= allocated * counts
            plan.append((tuple(pattern.tolist()), allocated))
    return plan


def best_fit_decreasing(histogram: np.ndarray) -> Plan:
    """Place each chunk, longest first, where it leaves the least free space. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    groups = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, pattern, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            remaining -= per_sequence * num_filled
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, pattern, num_sequences - num_filled))
    return [(pattern, num_sequences) for _, pattern, num_sequences in groups if pattern]
