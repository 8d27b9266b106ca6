"""An LSH forest (Bawa, Condie and Ganesan, 2005) with its tries stored as sorted lists of labels."""

from dataclasses import dataclass
from functools import reduce

import numpy as np

from cohortspark.llm.kernels.arrays import hash_pairs


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` prefix tries, each labelling a text with a separate set of ``depth`` MinHash values.

    Two texts are a candidate pair if their labels share a long enough prefix in any tree. Recall is the probability
    of this for a pair at the similarity ``threshold``. Matching starts with full labels and shortens the prefix,
    merging adjacent nodes, until ``target_recall`` is met. This guarantee holds regardless of node size.
    """

    threshold: float = 0.8
    trees: int = 32
    depth: int = 7
    target_recall: float = 0.99999

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.depth < 1
            or self.recall(1) < self.target_recall
        ):
            raise ValueError(
                "the threshold is above 0 and at most 1, with enough trees for the recall"
            )

    def recall(self, depth: int) -> float:
        return 1 - (1 - self.threshold**depth) ** self.trees

    def match(
        self, labels: np.ndarray, names: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows of a sorted forest slice that may share a node, with their node hashes and comparison group ids.

        Each row of ``labels`` is the tree index followed by the label. The group id is the minimum of the node's
        ``names``, so nodes with the same texts usually share a group. The first and last node may extend into other
        slices, so they use their node hash as the group id. It is the same in every slice, so slicing changes no candidates.
        """
        prefix_lengths = np.append(
            0, np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1)
        )
        depth = self.depth
        node_starts = np.flatnonzero(prefix_lengths <= depth)
        while self.recall(depth) < self.target_recall:
            depth -= 1
            node_starts = node_starts[prefix_lengths[node_starts] <= depth]

        nodes = reduce(
            hash_pairs,
            labels[node_starts, 1 : depth + 1].T,
            labels[node_starts, 0].astype(np.uint64) + 1,
        )
        nodes = nodes.view(np.int64)
        sizes = np.diff(node_starts, append=len(labels))
        group_ids = np.minimum.reduceat(names, node_starts)
        is_shared = sizes > 1
        group_ids[[0, -1]], is_shared[[0, -1]] = nodes[[0, -1]], True
        rows = np.flatnonzero(np.repeat(is_shared, sizes))
        return rows, np.repeat(nodes, sizes)[rows], np.repeat(group_ids, sizes)[rows]
