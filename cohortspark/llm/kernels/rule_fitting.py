"""Fit a sparse rule ensemble (Friedman and Popescu, 2008) to a bounded sample."""

from typing import NamedTuple

import numpy as np

_CUTS_PER_FEATURE = 128
_LEARNING_RATE = 0.2
_MIN_SAMPLES_LEAF = 2
_FEATURE_SAMPLE_FRACTION = 0.5
_ROW_SAMPLE_FRACTION = 0.7
_LASSO_STEPS = 2000


class Condition(NamedTuple):
    """Threshold test on column ``feature``: ``value > cut`` if ``above``, otherwise ``value <= cut``."""

    feature: int
    above: bool
    cut: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.feature] > self.cut) == self.above


Path = tuple[Condition, ...]


def fit_tree_paths(
    features: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int, seed: int
) -> list[Path]:
    """Fit gradient-boosted trees with row and feature subsampling, and return the path to every non-root node."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    quantiles = np.linspace(0, 1, _CUTS_PER_FEATURE)
    bin_edges = [
        np.unique(np.quantile(column, quantiles, method="lower"))
        for column in features.T
    ]
    bins = np.stack(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, features.T)]
    )
    margins, paths = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        is_sampled = rng.random(len(labels)) < _ROW_SAMPLE_FRACTION
        feature_subset = rng.permutation(num_features)[
            : max(1, round(_FEATURE_SAMPLE_FRACTION * num_features))
        ]
        stack: list[tuple[Path, np.ndarray]] = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            sampled_rows = rows[is_sampled[rows]]
            split = (
                _best_split(
                    features,
                    bins,
                    sampled_rows,
                    residuals[sampled_rows],
                    feature_subset,
                )
                if len(path) < max_depth
                else None
            )
            if split is None:
                margins[rows] += (
                    _LEARNING_RATE
                    * residuals[sampled_rows].sum()
                    / (hessians[sampled_rows].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=True)):
                paths.append((*path, condition))
                stack.append((paths[-1], rows[condition.holds(features[rows])]))
    return paths


def deduplicate_rules(
    paths: list[Path], features: np.ndarray
) -> tuple[list[Path], np.ndarray]:
    """Return the shortest path for each distinct set of matched rows, and a boolean row mask for each."""
    path_by_mask = {}
    for path in sorted(paths, key=len):
        mask = np.logical_and.reduce([condition.holds(features) for condition in path])
        path_by_mask.setdefault(mask.tobytes(), path)
    return list(path_by_mask.values()), np.frombuffer(
        b"".join(path_by_mask), bool
    ).reshape(len(path_by_mask), len(features))


def fit_lasso_logistic(
    rule_masks: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the weights' L1 norm.

    Uses accelerated proximal gradient descent. Rows that match the same rules are aggregated.
    """
    _, first_rows, group_ids = np.unique(
        np.packbits(rule_masks.T, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    group_fractions = np.bincount(group_ids) / len(labels)
    positive_fractions = np.bincount(group_ids, labels) / len(labels)
    means = rule_masks.mean(axis=1)
    design = np.column_stack(
        [np.ones(len(first_rows)), rule_masks.T[first_rows] - means]
    )
    step_size = 4 / np.linalg.norm(design * np.sqrt(group_fractions)[:, None], 2) ** 2
    shrinkage = np.append(0, np.full(len(rule_masks), step_size * penalty))

    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        updated = lookahead - step_size * (
            (group_fractions * sigmoid(design @ lookahead) - positive_fractions)
            @ design
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return float(weights[0] - weights[1:] @ means), weights[1:]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _best_split(
    features: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    residuals: np.ndarray,
    feature_subset: np.ndarray,
) -> Condition | None:
    """Find the split that most reduces squared error, with its threshold midway between the adjacent values."""
    best = None
    best_gain = residuals.sum() ** 2 / max(len(rows), 1) + 1e-6
    for feature in feature_subset.tolist():
        row_bins = bins[feature, rows]
        counts = np.cumsum(np.bincount(row_bins))
        sums = np.cumsum(np.bincount(row_bins, residuals))
        valid_splits = np.flatnonzero(
            (counts >= _MIN_SAMPLES_LEAF) & (len(rows) - counts >= _MIN_SAMPLES_LEAF)
        )
        if len(valid_splits):
            left_sums = sums[valid_splits]
            left_counts = counts[valid_splits]
            gains = left_sums**2 / left_counts + (sums[-1] - left_sums) ** 2 / (
                len(rows) - left_counts
            )
            if gains.max() > best_gain:
                is_left = row_bins <= valid_splits[gains.argmax()]
                values = features[rows, feature]
                best = Condition(
                    feature,
                    False,
                    float(values[is_left].max() + values[~is_left].min()) / 2,
                )
                best_gain = gains.max()
    return best
