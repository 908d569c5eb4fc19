"""The two classifiers that the operators fit on bounded samples of labelled rows, and apply inside tasks."""

from dataclasses import dataclass
from typing import Self

import numpy as np

BINS = 32
NEWTON_STEPS = 25
GRADIENT_STEPS = 30


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix as the row, column and value of each entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> Self:
        return cls(*np.nonzero(dense), dense[dense != 0], dense.shape)

    def beside(self, other: Self) -> Self:
        columns = np.append(self.columns, other.columns + self.shape[1])
        shape = (self.shape[0], self.shape[1] + other.shape[1])
        return type(self)(
            np.append(self.rows, other.rows),
            columns,
            np.append(self.values, other.values),
            shape,
        )

    def only(self, entries: np.ndarray) -> Self:
        return type(self)(
            self.rows[entries], self.columns[entries], self.values[entries], self.shape
        )

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * column_weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, used: np.ndarray, penalty: float
) -> np.ndarray:
    """Weights of a ridge logistic regression on the ``used`` rows, by Newton steps with conjugate gradients."""
    features, weights = features.only(used[features.rows]), np.zeros(features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        margins = features.row_sums(candidate)
        return (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + penalty / 2 * candidate @ candidate

    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(features.row_sums(weights))
        residual = features.column_sums(labels - predicted) - penalty * weights
        step = np.zeros_like(weights)
        direction = residual
        size = residual @ residual
        if (initial := size) < 1e-4:
            break
        for _ in range(GRADIENT_STEPS):
            curved = features.column_sums(
                predicted * (1 - predicted) * features.row_sums(direction)
            )
            curved = curved + penalty * direction
            length = size / (direction @ curved)
            step = step + length * direction
            residual = residual - length * curved
            previous = size
            if (size := residual @ residual) < 1e-3 * initial:
                break
            direction = residual + size / previous * direction
        current = loss(weights)
        while loss(weights + step) > current:
            step /= 2
        weights = weights + step
    return weights


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. Node ``n`` sends a row right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        rate: float = 0.4,
    ) -> Self:
        """Gradient boosting for the logistic loss, with second-order gains taken from histograms."""
        cuts = np.array([_compute_bin_edges(column) for column in rows.T])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(cuts, rows.T, strict=True)]
        )
        model = cls(
            np.zeros((trees, 1 << depth), np.int64), *np.zeros((2, trees, 1 << depth))
        )
        margins = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves, strict=True
        ):
            predicted, nodes = sigmoid(margins), np.zeros(len(rows), np.int64)
            slopes, curvatures = labels - predicted, predicted * (1 - predicted)
            for width in 1 << np.arange(depth):
                feature, last_left = _find_best_splits(
                    binned + nodes * BINS, slopes, curvatures, width
                )
                features[width : 2 * width], thresholds[width : 2 * width] = (
                    feature,
                    cuts[feature, last_left],
                )
                nodes = 2 * nodes + (
                    binned[feature[nodes], np.arange(len(rows))] > last_left[nodes]
                )
            pull, weight = (
                np.bincount(nodes, values, len(leaves))
                for values in (slopes, curvatures)
            )
            leaves[:] = rate * pull / (weight + 1)
            margins += leaves[nodes]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of each row."""
        total = np.zeros(len(rows))
        index = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (rows[index, features[nodes]] > thresholds[nodes])
            total += leaves[nodes - len(leaves)]
        return total


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """The upper ends of a feature's bins: its distinct values if they are few, else quantiles."""
    cuts = np.unique(values)
    if len(cuts) >= BINS:
        cuts = np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="lower"))
    return np.pad(cuts, (0, BINS - len(cuts)), constant_values=np.inf)


def _find_best_splits(
    cells: np.ndarray, slopes: np.ndarray, curvatures: np.ndarray, nodes: int
) -> tuple:
    """For each node, the feature and the last bin on the left of the split with most gain."""
    pull, weight = (
        np.reshape(
            [np.bincount(row, values, nodes * BINS) for row in cells], (-1, nodes, BINS)
        ).cumsum(axis=2)
        for values in (slopes, curvatures)
    )
    gains = pull**2 / (weight + 1) + (pull[..., -1:] - pull) ** 2 / (
        weight[..., -1:] - weight + 1
    )
    return np.divmod(gains.transpose(1, 0, 2).reshape(nodes, -1).argmax(axis=1), BINS)
