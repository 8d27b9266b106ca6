"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): fingerprint each window by its minimum seed (k-gram) hash."""

from typing import NamedTuple

import numpy as np

from cohortspark.llm.kernels.arrays import (
    hash_pairs,
    counts_to_offsets,
    parent_indices,
    ragged_indices,
    run_bounds,
    sliding_reduce,
)
from cohortspark.llm.kernels.texts import Texts

_WINDOWS_PER_BATCH = 1 << 15
_LOW_BITS = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Consecutive windows of text ``row`` that share an ``anchor`` and together cover bytes ``start`` to ``end``.

    Segments that can be merged have consecutive ``number`` values. ``hits`` counts the occurrences
    of the anchor's seed not already counted by an earlier segment.
    """

    row: np.ndarray
    number: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hits: np.ndarray


def minimizers(
    tokens: np.ndarray, window: int, seed_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, seed position and seed hash for each run of windows that share a minimizer."""
    results = [(np.empty(0, np.int64),) * 3]
    for offset in range(0, len(tokens) - window + 1, _WINDOWS_PER_BATCH):
        hashes = sliding_reduce(
            tokens[offset : offset + _WINDOWS_PER_BATCH + window - 1].astype(np.uint64),
            seed_length,
            hash_pairs,
        )
        packed = hashes & ~_LOW_BITS | np.arange(len(hashes), dtype=np.uint64)
        window_mins = sliding_reduce(packed, window - seed_length + 1, np.minimum)
        run_starts = run_bounds(window_mins)[:-1]
        seed_starts = (window_mins[run_starts] & _LOW_BITS).view(np.int64)
        results.append(
            (
                offset + run_starts,
                offset + seed_starts,
                hashes[seed_starts].view(np.int64),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def winnow(
    texts: Texts, by_word: bool, window: int, seed_length: int, block: int
) -> Segments:
    """Group all word or byte windows into segments, splitting at every multiple of ``block``."""
    words = texts.words() if by_word else None
    tokens, offsets = (
        (texts.hashes(words.starts, words.ends), words.offsets) if by_word else texts
    )
    run_starts, seed_starts, anchors = minimizers(tokens, window, seed_length)

    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    limits = offsets[:-1] + window_counts
    block_rows, block_indices = ragged_indices(-(-window_counts // block))
    split_points = np.sort(
        np.concatenate(
            [run_starts, offsets[block_rows] + block_indices * block, limits]
        )
    )
    split_points = split_points[run_bounds(split_points)[:-1]]
    row = parent_indices(offsets, split_points[:-1])
    in_bounds = split_points[:-1] < limits[row]
    row = row[in_bounds]
    first = split_points[:-1][in_bounds]
    stop = split_points[1:][in_bounds]

    run_ids = parent_indices(run_starts, first)
    block_no = (first - offsets[row]) // block
    bounds = run_bounds(row, block_no, anchors[run_ids])
    hits = np.diff(
        counts_to_offsets(np.diff(seed_starts[run_ids], prepend=-1) != 0)[bounds]
    )
    group_starts = bounds[:-1]
    row = row[group_starts]
    first = first[group_starts]
    last = stop[bounds[1:] - 1] + window - 2
    start, end = (
        (words.starts[first], words.ends[last]) if by_word else (first, last + 1)
    )
    segment_no = np.arange(len(row)) - row.searchsorted(row) + block_no[group_starts]
    return Segments(
        row,
        segment_no,
        anchors[run_ids[group_starts]],
        start - texts.offsets[row],
        end - texts.offsets[row],
        hits,
    )
