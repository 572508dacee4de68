"""Gradient-boosted trees for binary classification, small enough to broadcast to every task."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_RIDGE = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node ``i`` has children ``2i`` and ``2i + 1``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 80,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss, with histogram-based splits."""
        edges = np.array([_bin_edges(column) for column in samples.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)]
        )
        shape = (n_trees, 2**depth)
        sample_indices = np.arange(len(samples))
        model = cls(np.zeros(shape, int), np.zeros(shape), np.zeros(shape))
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            model.features, model.cuts, model.leaves
        ):
            probs = sigmoid(margins)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            nodes = np.zeros(len(samples), int)
            for n_nodes in 2 ** np.arange(depth):
                feature, split_bin = _best_splits(
                    bins, nodes, n_nodes, residuals, hessians
                )
                features[n_nodes : 2 * n_nodes] = feature
                thresholds[n_nodes : 2 * n_nodes] = edges[feature, split_bin]
                nodes = 2 * nodes + (
                    bins[sample_indices, feature[nodes]] > split_bin[nodes]
                )
            hessian_sums = np.bincount(nodes, hessians, len(leaves)) + _RIDGE
            leaves[:] = (
                learning_rate
                * np.bincount(nodes, residuals, len(leaves))
                / hessian_sums
            )
            margins += leaves[nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of each sample."""
        margins = np.zeros(len(samples))
        sample_indices = np.arange(len(samples))
        n_leaves = self.leaves.shape[1]
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            nodes = np.ones(len(samples), int)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[sample_indices, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - n_leaves]
        return margins


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the scale and intercept mapping held-out margins to calibrated log odds (Platt, 1999)."""
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _RIDGE * np.eye(2)
        weights += np.linalg.solve(
            hessian, inputs.T @ (targets - probs) - _RIDGE * weights
        )
    return tuple(weights)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the inclusive upper edge of each bin. The most frequent values are always edges."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = np.sort(distinct[np.argsort(-counts, kind="stable")[: _BINS // 2]])
    quantiles = np.linspace(0, 1, _BINS // 2 - 1)
    if len(remaining := np.setdiff1d(distinct, edges)):
        edges = np.union1d(edges, np.quantile(remaining, quantiles, method="nearest"))
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_features = bins.shape[1]
    hist_indices = (
        (nodes[:, None] * n_features + np.arange(n_features)) * _BINS + bins
    ).ravel()
    cum_resid, cum_hess = (
        np.bincount(
            hist_indices, np.repeat(weights, n_features), n_nodes * n_features * _BINS
        )
        .reshape(n_nodes, n_features, _BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    left_gain = cum_resid**2 / (cum_hess + _RIDGE)
    right_gain = (cum_resid[..., -1:] - cum_resid) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _RIDGE
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), _BINS
    )
