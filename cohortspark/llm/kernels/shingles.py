"""MinHash signatures and exact sets of word shingles."""

from collections.abc import Callable

import numpy as np

from cohortspark.llm.kernels.arrays import (
    hash_pairs,
    mix64,
    number_pairs,
    counts_to_offsets,
    ragged_indices,
    run_bounds,
    sliding_reduce,
)
from cohortspark.llm.kernels.texts import Texts

_CELLS_AT_ONCE = 1 << 22


def minhash(texts: Texts, width: int, num_hashes: int, seed: int) -> np.ndarray:
    """Compute the MinHash signature of each text's shingles using ``num_hashes`` hash functions."""
    words = texts.words()
    hashes, offsets = _shingles(
        texts.hashes(words.starts, words.ends), words.offsets, width, hash_pairs
    )
    values = (mix64(hashes + np.uint64(seed + 1)) >> 32).astype(np.uint32) | 1
    multipliers = (mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) >> 32).astype(
        np.uint32
    ) | 1
    return np.column_stack(
        [
            np.minimum.reduceat(values * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
    )


def shingle_hashes(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct shingle in each text. Hashes are stable across batches."""
    words = texts.words()
    hashes, offsets = _shingles(
        texts.hashes(words.starts, words.ends), words.offsets, width, hash_pairs
    )
    shingle_ids, _ = _shingles(
        texts.numbers(words.starts, words.ends) + 1, words.offsets, width, number_pairs
    )
    rows = ragged_indices(np.diff(offsets))[0]
    distinct = np.unique(rows << 32 | shingle_ids, return_index=True)[1]
    return rows[distinct], hashes[distinct].view(np.int64)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle ids and the per-text offsets. Ids are based on exact words, not hashes."""
    words = texts.words()
    shingle_ids, offsets = _shingles(
        texts.numbers(words.starts, words.ends) + 1, words.offsets, width, number_pairs
    )
    packed = np.sort(ragged_indices(np.diff(offsets))[0] << 32 | shingle_ids)
    packed = packed[run_bounds(packed)[:-1]]
    return packed & 0xFFFFFFFF, run_bounds(packed >> 32)


def jaccard_similarities(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each ``left`` set to each ``right`` set, given concatenated sets of ``sizes``."""
    packed = np.sort(shingles << 32 | np.repeat(np.arange(len(sizes)), sizes))
    doc_freqs = np.diff(run_bounds(packed >> 32))
    shared_freqs = doc_freqs[doc_freqs > 1]
    set_ids = packed[np.repeat(doc_freqs > 1, doc_freqs)] & 0xFFFFFFFF
    columns = np.repeat(np.arange(len(shared_freqs)), shared_freqs)

    intersections = np.zeros((len(left), len(right)))
    block_size = max(1, _CELLS_AT_ONCE // len(sizes))
    for start in range(0, len(shared_freqs), block_size):
        block = slice(*columns.searchsorted([start, start + block_size]))
        membership = np.zeros(
            (len(sizes), min(block_size, len(shared_freqs) - start)), np.float32
        )
        membership[set_ids[block], columns[block] - start] = 1
        intersections += membership[left] @ membership[right].T
    return intersections / np.maximum(
        sizes[left, None] + sizes[right] - intersections, 1
    )


def _shingles(
    words: np.ndarray, offsets: np.ndarray, width: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle values and per-text offsets. Texts shorter than ``width`` words are zero-padded to one shingle."""
    counts = np.diff(offsets)
    padded = np.insert(words, np.repeat(offsets[1:], np.maximum(width - counts, 0)), 0)
    counts = np.maximum(counts, width)
    rows, positions = ragged_indices(counts - width + 1)
    return sliding_reduce(padded, width, combine)[
        counts_to_offsets(counts)[rows] + positions
    ], counts_to_offsets(counts - width + 1)
