"""Vectorized operations on runs, sliding windows and ragged arrays."""

from collections.abc import Callable

import numpy as np

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * GOLDEN_GAMMA
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each pair of unsigned 64-bit integers."""
    hashes = left * GOLDEN_GAMMA
    hashes ^= hashes >> 32
    hashes += right
    hashes *= _MIX_MULTIPLIER
    return hashes


def number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense id to each distinct (left, right) pair. Inputs must be between 0 and 2**31."""
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining subwindows that double in length and may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parents = np.repeat(np.arange(len(counts)), counts)
    return parents, np.arange(len(parents)) - counts_to_offsets(counts)[parents]


def parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each position."""
    return offsets.searchsorted(positions, "right") - 1


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Groups must occupy consecutive, disjoint ranges."""
    order = np.argsort(starts)
    groups = groups[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    span_ids = np.cumsum(starts > np.roll(max_ends, 1))
    bounds = run_bounds(groups, span_ids)
    return groups[bounds[:-1]], starts[bounds[:-1]], max_ends[bounds[1:] - 1]
