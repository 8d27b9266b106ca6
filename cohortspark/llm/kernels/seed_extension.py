"""Find repeated spans of a minimum length using seed-and-extend matching."""

import numpy as np

from cohortspark.llm.kernels.arrays import (
    merge_spans,
    mix64,
    number_pairs,
    parent_indices,
)
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.kernels.winnowing import minimizers


def find_repeated_spans(
    texts: Texts, window: int, seed_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and byte span of each maximal run of ``window``-word sequences that also occur earlier.

    All occurrences of a seed are extended together, one word at a time, and their equivalence class splits
    wherever they differ. Unlike pairwise extension, the cost per occurrence does not grow with their number.
    Occurrences that share both a left and a right class match across both extensions.
    """
    words = texts.words()
    word_ids = texts.numbers(words.starts, words.ends)
    seed_starts = np.unique(
        minimizers(mix64(word_ids.astype(np.uint64)), window, seed_length)[1]
    )
    rows = parent_indices(words.offsets, seed_starts)
    sentinel_ids = len(word_ids) + np.arange(len(seed_starts))

    def extend(classes: np.ndarray, steps: range) -> list[np.ndarray]:
        extended = [classes]
        for step in steps:
            in_bounds = (seed_starts + step >= words.offsets[rows]) & (
                seed_starts + step < words.offsets[rows + 1]
            )
            next_words = np.where(
                in_bounds, word_ids.take(seed_starts + step, mode="clip"), sentinel_ids
            )
            extended.append(number_pairs(extended[-1], next_words))
        return extended

    seed_classes = extend(np.zeros(len(seed_starts), np.int64), range(seed_length))[-1]
    left_classes = extend(seed_classes, range(-1, seed_length - window - 1, -1))
    right_classes = extend(seed_classes, range(seed_length, window))

    duplicate_starts = []
    for left_length, (left, right) in enumerate(
        zip(left_classes, reversed(right_classes))
    ):
        first_occurrences = np.unique(left << 32 | right, return_index=True)[1]
        duplicate_starts.append(np.delete(seed_starts, first_occurrences) - left_length)
    starts = np.concatenate(duplicate_starts)
    rows, starts, stops = merge_spans(
        parent_indices(words.offsets, starts), starts, starts + window
    )
    return rows, words.starts[starts], words.ends[stops - 1]
