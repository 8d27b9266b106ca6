"""A KD-tree for exact maximum inner product search over integer points."""

import numpy as np

from cohortspark.llm.kernels.arrays import ragged_indices, run_bounds

_INT64_INFO = np.iinfo(np.int64)
_MIN_SCORE_SENTINEL = np.array(-(2**200), object)
_CELLS_AT_ONCE = 1 << 21


class KdTree:
    """Splits points at the median of their widest dimension. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Each node stores the tight bounding box of its points. Their scores are bounded above by that of the corner
    that takes the upper bound where the query is positive and the lower bound elsewhere.
    """

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        leaf_size: int,
        max_query_magnitude: float,
    ):
        self.first_leaf = 2 ** max(0, (len(points) // leaf_size).bit_length() - 1) - 1
        order = np.arange(len(points))
        self.ranges = [(0, len(points))]
        boxes = []
        for node in range(2 * self.first_leaf + 1):
            start, stop = self.ranges[node]
            node_points = points[order[start:stop]]
            lower = node_points.min(axis=0)
            upper = node_points.max(axis=0)
            boxes.append(np.concatenate([lower, upper]))
            if node < self.first_leaf:
                middle = (stop - start) // 2
                split_dim = np.argmax(upper.astype(np.float64) - lower)
                order[start:stop] = order[start:stop][
                    np.argpartition(node_points[:, split_dim], middle)
                ]
                self.ranges += [(start, start + middle), (start + middle, stop)]

        # float64 is fast and exact up to 2**53. Beyond that, fall back to Python integers to stay exact.
        score_bound = points.shape[1] * max_query_magnitude * largest_magnitude(points)
        self.number = np.float64 if score_bound < 2**53 else object
        self.points = points[order].astype(self.number)
        self.ids = ids[order]
        self.boxes = np.array(boxes).astype(self.number)

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int, floors: np.ndarray
    ) -> np.ndarray:
        """Return the query index, id and score of each query's top ``k`` points that meet its minimum score in ``floors``.

        Ties are broken by the smaller id, and a query never matches its own id. The minimum int64 means no floor.
        """
        if self.number is object:
            floors = np.where(
                floors == _INT64_INFO.min, _MIN_SCORE_SENTINEL, floors.astype(object)
            )
        results = [np.empty((3, 0), np.int64)]
        num_queries = len(queries)
        batch_size = max(
            1,
            _CELLS_AT_ONCE
            // (len(self.boxes) + len(self.points) // (self.first_leaf + 1)),
        )
        for batch in np.split(
            np.arange(num_queries), range(batch_size, num_queries, batch_size)
        ):
            top_k = _BestHits(query_ids[batch], k, floors[batch])
            self._traverse(queries[batch].astype(self.number), top_k)
            results.append(
                np.vstack([batch[top_k.hits[0].astype(np.int64)], top_k.hits[1:]])
            )
        return np.hstack(results)

    def _traverse(self, queries: np.ndarray, top_k: "_BestHits") -> None:
        """Run a best-first search for each query, until the highest bound is below its current ``k``-th score.

        Queries advance in lockstep, so that those at the same node share one matrix product.
        """
        corner_weights = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        # Upper bounds of the nodes still to visit. Rounding to float64 preserves order, so no valid hit is pruned.
        frontier = np.full((len(queries), len(self.boxes)), -np.inf)
        frontier[:, :1] = self._products(self.boxes[:1], corner_weights)
        while len(
            active := np.flatnonzero(
                frontier.max(axis=1) >= top_k.floors.astype(np.float64)
            )
        ):
            nodes = frontier.argmax(axis=1)
            frontier[active, nodes[active]] = -np.inf
            active = active[np.argsort(nodes[active])]
            new_hits = []
            for query_indices in np.split(active, run_bounds(nodes[active])[1:-1]):
                node = int(nodes[query_indices[0]])
                if node < self.first_leaf:
                    children = slice(2 * node + 1, 2 * node + 3)
                    frontier[query_indices, children] = self._products(
                        self.boxes[children], corner_weights[query_indices]
                    )
                    continue
                start, stop = self.ranges[node]
                scores = self._products(self.points[start:stop], queries[query_indices])
                rows, columns = np.divmod(
                    np.flatnonzero(scores >= top_k.floors[query_indices, None]),
                    stop - start,
                )
                new_hits.append(
                    np.array(
                        [
                            query_indices[rows],
                            self.ids[start + columns],
                            scores[rows, columns],
                        ]
                    )
                )
            if new_hits:
                top_k.offer(np.hstack(new_hits))

    def _products(self, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
        products = queries @ rows.T
        return products if self.number is object else products.astype(np.int64)


class _BestHits:
    """Tracks each query's top ``k`` hits as (query index, id, score) columns, and the minimum score for a new hit."""

    def __init__(self, query_ids: np.ndarray, k: int, floors: np.ndarray):
        self.hits = np.empty((3, 0), np.int64)
        self.floors = floors.copy()
        self._own_ids = query_ids
        self._k = k
        self._last_ids = np.full(len(floors), _INT64_INFO.max)

    def offer(self, new_hits: np.ndarray) -> None:
        """Merge hits that meet their minimum score. Losing ties are dropped before sorting, as duplicates produce many."""
        (query_indices, ids), scores = (
            new_hits[:2].astype(np.int64, copy=False),
            new_hits[2],
        )
        eligible = (ids != self._own_ids[query_indices]) & (
            (scores > self.floors[query_indices])
            | (ids <= self._last_ids[query_indices])
        )
        needs_rerank = np.isin(
            self.hits[0].astype(np.int64), query_indices[eligible], kind="table"
        )
        candidates = np.hstack([self.hits[:, needs_rerank], new_hits[:, eligible]])
        candidates = candidates[
            :, np.lexsort((candidates[1], ~candidates[2], candidates[0]))
        ]
        ranks = ragged_indices(np.bincount(candidates[0].astype(np.int64)))[1]
        full_queries, kth_ids, kth_scores = candidates[:, ranks == self._k - 1]
        full_queries = full_queries.astype(np.int64)
        self._last_ids[full_queries], self.floors[full_queries] = kth_ids, kth_scores
        self.hits = np.hstack(
            [self.hits[:, ~needs_rerank], candidates[:, ranks < self._k]]
        )


def largest_magnitude(points: np.ndarray) -> float:
    return max(float(points.max()), -float(points.min()))
