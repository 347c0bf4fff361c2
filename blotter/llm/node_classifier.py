"""Gradient-boosted trees with logistic loss, fitted on a bounded sample of nodes and applied inside tasks."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 5.0
_FEATURE_FRACTION = 0.4


@dataclass(frozen=True)
class NodeClassifier:
    """Complete binary trees as arrays: node n has the children 2n and 2n + 1, and the root is 1."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 80,
        depth: int = 5,
        rate: float = 0.25,
    ) -> "NodeClassifier":
        """Each tree takes a Newton step on a random share of the features, so that no single cue decides."""
        cuts = np.quantile(
            features, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=0, method="lower"
        ).T
        bins = np.array(
            [np.searchsorted(own, values) for own, values in zip(cuts, features.T)],
            np.uint8,
        )
        cuts[:, -1] = np.inf
        shape = (n_trees, 2**depth)
        rows = np.arange(len(labels))
        model = cls(
            np.zeros(shape, np.int64),
            np.zeros(shape, np.float32),
            np.zeros(shape, np.float32),
        )
        log_odds = np.zeros(len(labels))
        random = np.random.default_rng(0)
        for tree in range(n_trees):
            probability = 1 / (1 + np.exp(-log_odds))
            slope = labels - probability
            curvature = probability * (1 - probability)
            usable = random.permutation(len(bins))[
                : max(1, round(_FEATURE_FRACTION * len(bins)))
            ]
            node = np.zeros(len(labels), np.int64)
            for width in 2 ** np.arange(depth):
                choice, cut = _best_splits(bins[usable], node, width, slope, curvature)
                model.feature[tree, width : 2 * width] = usable[choice]
                model.threshold[tree, width : 2 * width] = cuts[usable[choice], cut]
                node = 2 * node + (bins[usable[choice][node], rows] > cut[node])
            step = np.bincount(node, slope, 2**depth) / (
                np.bincount(node, curvature, 2**depth) + _L2_REGULARIZATION
            )
            model.leaf_value[tree] = rate * step
            log_odds += model.leaf_value[tree, node]
        return model

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        values = features.ravel()
        row_starts = np.arange(len(features)) * features.shape[1]
        total = np.zeros(len(features))
        n_leaves = self.leaf_value.shape[1]
        for feature, threshold, leaf_value in zip(
            self.feature, self.threshold, self.leaf_value
        ):
            node = np.ones(len(features), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (values[row_starts + feature[node]] > threshold[node])
            total += leaf_value[node - n_leaves]
        return total


def _best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    width: int,
    slope: np.ndarray,
    curvature: np.ndarray,
):
    """For each of a level's nodes, the feature and the last bin on the left that gain the most."""
    cells = [node * _NUM_BINS + own for own in bins]

    def left_sums(weights: np.ndarray) -> np.ndarray:
        per_feature = [
            np.bincount(own, weights, width * _NUM_BINS).reshape(width, _NUM_BINS)
            for own in cells
        ]
        return np.stack(per_feature, axis=1).cumsum(axis=2)

    slopes = left_sums(slope)
    curvatures = left_sums(curvature)
    right = (slopes[..., -1:] - slopes) ** 2 / (
        curvatures[..., -1:] - curvatures + _L2_REGULARIZATION
    )
    return np.divmod(
        (slopes**2 / (curvatures + _L2_REGULARIZATION) + right)
        .reshape(width, -1)
        .argmax(axis=1),
        _NUM_BINS,
    )
