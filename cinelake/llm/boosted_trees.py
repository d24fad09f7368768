"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. ``l2`` shrinks leaf values toward 0; ``min_leaf_rows`` curbs overfitting."""

    n_trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel arrays with one entry per node.

    A row moves from a node to ``child``, or to ``child + 1`` if its ``feature`` exceeds the
    ``threshold``. A leaf is its own child and has an infinite threshold, so all rows can traverse
    all trees in ``depth`` vectorized steps.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.child[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss.

    ``constraints`` gives each feature's monotonic constraint: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training rows, every prediction is 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        features, np.array(constraints), settings, np.full(len(labels), prior)
    )
    roots = [builder.add_tree(labels) for _ in range(settings.n_trees)]
    return Forest(
        prior, settings.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Appends trees to ``nodes``, a list of ``(feature, threshold, child, value)``."""

    def __init__(
        self, features, constraints, settings: BoostingSettings, margins: np.ndarray
    ):
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._columns = features.T.copy()
        self._directions = constraints
        self._settings = settings
        self._margins, self._presorted = margins, np.argsort(
            self._columns, axis=1, kind="stable"
        )

    def add_tree(self, labels: np.ndarray) -> int:
        probs = sigmoid(self._margins)
        self._residuals, self._curvatures = labels - probs, probs * (1 - probs)
        root = len(self.nodes)
        self.nodes.append(None)
        self._grow(root, self._presorted, self._settings.depth, -np.inf, np.inf)
        return root

    def _grow(
        self, node: int, rows: np.ndarray, depth: int, low: float, high: float
    ) -> None:
        """Grow a subtree, clipping its Newton steps to ``[low, high]``.

        ``rows`` holds the node's row indices once per feature, sorted by that feature.
        """
        split = self._best_split(rows, low, high) if depth else None
        if split is None:
            regularized_hessian = self._curvatures[rows[0]].sum() + self._settings.l2
            step = np.clip(
                self._residuals[rows[0]].sum() / regularized_hessian, low, high
            )
            self.nodes[node] = (0, np.inf, node, self._settings.learning_rate * step)
            self._margins[rows[0]] += self._settings.learning_rate * step
            return
        feature, threshold, mid = split
        child = len(self.nodes)
        self.nodes[node] = (feature, threshold, child, 0.0)
        self.nodes += [None, None]
        # Under a monotonic constraint, the two subtrees' leaf value ranges must not cross.
        constraint = self._directions[feature]
        bounds = (
            [(low, mid), (mid, high)][::constraint] if constraint else [(low, high)] * 2
        )
        is_right = (self._columns[feature] > threshold)[rows]
        for side, mask in enumerate((~is_right, is_right)):
            self._grow(
                child + side,
                rows[mask].reshape(len(rows), -1),
                depth - 1,
                *bounds[side]
            )

    def _best_split(self, rows: np.ndarray, low: float, high: float) -> tuple | None:
        """Return the best split's feature, threshold and midpoint of its child values, or None."""
        min_rows = self._settings.min_leaf_rows
        if rows.shape[1] < 2 * min_rows:
            return None

        def compute_step_and_gain(residual, hessian):
            regularized_hessian = hessian + self._settings.l2
            step = np.clip(residual / regularized_hessian, low, high)
            return step, step * (residual - step * regularized_hessian / 2)

        values = np.take_along_axis(self._columns, rows, axis=1)
        cumsums = np.cumsum([self._residuals[rows], self._curvatures[rows]], axis=2)
        left, left_gain = compute_step_and_gain(*cumsums[..., :-1])
        right, right_gain = compute_step_and_gain(
            *(cumsums[..., -1:] - cumsums[..., :-1])
        )
        is_valid = (np.diff(values) > 0) & (
            self._directions[:, None] * (right - left) >= 0
        )
        is_valid[:, : min_rows - 1] = is_valid[:, rows.shape[1] - min_rows :] = False
        gains = np.where(is_valid, left_gain + right_gain, -np.inf)
        feature, split_idx = np.unravel_index(np.argmax(gains), gains.shape)
        if (
            gains[feature, split_idx]
            <= compute_step_and_gain(*cumsums[:, 0, -1])[1] + 1e-6
        ):
            return None
        mid = (left[feature, split_idx] + right[feature, split_idx]) / 2
        return int(feature), values[feature, split_idx : split_idx + 2].mean(), mid
