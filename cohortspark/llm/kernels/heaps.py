"""Bounded top-k heaps that merge tiles of candidate scores in any order."""

import heapq

import numpy as np


class TopKHeaps:
    """``count`` heaps that each keep the ``size`` highest scores. Ties are broken by the smaller id.

    The top k of a union is contained in the top k of its parts. Each tile is therefore reduced to its own top k
    first, and heaps from different tasks can be merged by taking the top k of their entries.
    """

    def __init__(self, count: int, size: int):
        # Entries are (score, -id), which puts the lowest-ranked entry at the root.
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(count)]
        self._size = size

    def offer(
        self,
        heap_offset: int,
        scores: np.ndarray,
        ids: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        """Merge the ``eligible`` scores of a tile with one row per heap and one column per id. ``ids`` must be ascending."""
        rows, columns = np.nonzero(self._best_of(scores, eligible))
        candidates = (
            (heap_offset + rows).tolist(),
            scores[rows, columns].tolist(),
            ids[columns].tolist(),
        )
        for heap_index, score, candidate_id in zip(*candidates):
            heap = self._heaps[heap_index]
            push = heapq.heappush if len(heap) < self._size else heapq.heappushpop
            push(heap, (score, -candidate_id))

    def entries(self) -> tuple[np.ndarray, list[int], list[int]]:
        """Return the heap index, id and score of every entry."""
        heap_indices = np.repeat(
            np.arange(len(self._heaps)), [len(heap) for heap in self._heaps]
        )
        entries = [entry for heap in self._heaps for entry in heap]
        return (
            heap_indices,
            [-negated_id for _, negated_id in entries],
            [score for score, _ in entries],
        )

    def _best_of(self, scores: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        if scores.shape[1] <= self._size:
            return eligible
        masked_scores = np.where(eligible, scores, scores.min())
        masked_scores.partition(-self._size, axis=1)
        kth_scores = masked_scores[:, [-self._size]]
        top_mask = eligible & (scores >= kth_scores)
        # Duplicate vectors can produce thousands of ties, and only those with the smallest ids can make the top k.
        overflow_rows = np.flatnonzero(
            np.count_nonzero(top_mask, axis=1) > 2 * self._size
        )
        tied = top_mask[overflow_rows] & (
            scores[overflow_rows] == kth_scores[overflow_rows]
        )
        top_mask[overflow_rows] &= ~tied | (tied.cumsum(axis=1) <= self._size)
        return top_mask
