"""Gradient-boosted trees for binary classification with monotonic constraints, stored in flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_ROUNDING_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Forest:
    """A flattened tree ensemble. A row goes to ``child + 1`` if ``feature`` exceeds ``threshold``, else to ``child``.

    A leaf is its own child and has an infinite threshold, so traversal is ``depth`` steps, vectorized over all rows
    and trees.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.prior + self.value[nodes].sum(1))


@dataclass(frozen=True)
class Booster:
    """Fits a ``Forest`` by Newton boosting on the logistic loss, finding splits from histograms of quantile bins."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit a model with per-feature monotonic ``constraints``: 1 is non-decreasing, -1 non-increasing, 0 none.

        With no training rows, the model always predicts 0.5.
        """
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        quantiles = np.arange(1, self.bins) / self.bins
        edges = (
            np.quantile(features, quantiles, axis=0).T
            if len(features)
            else np.zeros((len(constraints), len(quantiles)))
        )
        binned = np.stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, features.T)
            ],
            1,
        )
        margins = np.full(len(features), prior)
        nodes: list[tuple[int, float, int, float] | None] = []
        roots = []
        for _ in range(self.trees):
            probabilities = sigmoid(margins)
            gradients = probabilities - labels
            hessians = probabilities * (1 - probabilities)
            roots.append(len(nodes))
            nodes.append(None)
            stack = [(roots[-1], np.arange(len(features)), 0, (-np.inf, np.inf))]
            while stack:
                node, row_indices, depth, bounds = stack.pop()
                grad = gradients[row_indices]
                hess = hessians[row_indices]
                split = depth < self.depth and self._best_split(
                    binned[row_indices], grad, hess, constraints, bounds
                )
                if not split:
                    leaf_value = (
                        self.learning_rate
                        * self._step(grad.sum(), hess.sum(), bounds)[0]
                    )
                    nodes[node] = (0, np.inf, node, leaf_value)
                    margins[row_indices] += leaf_value
                    continue
                feature, split_bin, child_bounds = split
                right_mask = binned[row_indices, feature] > split_bin
                nodes[node] = (feature, edges[feature, split_bin], len(nodes), 0.0)
                for side_mask, side_bounds in zip(
                    (~right_mask, right_mask), child_bounds
                ):
                    stack.append(
                        (len(nodes), row_indices[side_mask], depth + 1, side_bounds)
                    )
                    nodes.append(None)
        return Forest(np.array(roots), *map(np.array, zip(*nodes)), self.depth, prior)

    def _step(
        self, grad, hess, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        value = np.clip(-grad / (hess + self.l2), *bounds)
        return value, -value * (grad + 0.5 * (hess + self.l2) * value)

    def _best_split(
        self,
        binned: np.ndarray,
        grad: np.ndarray,
        hess: np.ndarray,
        constraints: Sequence[int],
        bounds: tuple[float, float],
    ) -> tuple[int, int, list[tuple[float, float]]] | None:
        """Return the split feature, the left child's last bin and both children's bounds; None if no split has gain.

        A constrained split divides the bounds between its children, so later splits cannot violate monotonicity.
        """
        num_features = binned.shape[1]
        flat_bins = (binned + self.bins * np.arange(num_features)).ravel()
        left_grad, left_hess = (
            np.bincount(
                flat_bins, np.repeat(values, num_features), num_features * self.bins
            )
            .reshape(num_features, -1)
            .cumsum(1)[:, :-1]
            for values in (grad, hess)
        )
        left_value, left_gain = self._step(left_grad, left_hess, bounds)
        right_value, right_gain = self._step(
            grad.sum() - left_grad, hess.sum() - left_hess, bounds
        )
        gain = left_gain + right_gain - self._step(grad.sum(), hess.sum(), bounds)[1]
        gain[np.array(constraints)[:, None] * (right_value - left_value) < 0] = -np.inf
        feature, split_bin = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[feature, split_bin] < _ROUNDING_TOLERANCE:
            return None
        if not constraints[feature]:
            return feature, split_bin, [bounds, bounds]
        midpoint = (
            left_value[feature, split_bin] + right_value[feature, split_bin]
        ) / 2
        return (
            feature,
            split_bin,
            [(bounds[0], midpoint), (midpoint, bounds[1])][:: constraints[feature]],
        )
