"""Sparse logistic regression with a penalty on the score differences of paired rows, for a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format with `height` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], num_columns)

    def minus(self, other: SparseRows) -> SparseRows:
        coords = np.concatenate(
            [self.rows << 32 | self.columns, other.rows << 32 | other.columns]
        )
        coords, inverse = np.unique(coords, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate([self.values, -other.values]), len(coords)
        )
        coords = coords[values != 0]
        values = values[values != 0]
        return SparseRows(coords >> 32, coords.astype(np.int32), values, self.height)

    def narrowed(self, columns: np.ndarray) -> SparseRows:
        """Select the given columns, in the order given."""
        new_columns = (
            pc.index_in(self.columns, pa.array(columns, pa.int32()))
            .fill_null(-1)
            .to_numpy()
        )
        selected = np.flatnonzero(new_columns >= 0)
        return SparseRows(
            self.rows[selected],
            new_columns[selected],
            self.values[selected],
            self.height,
        )

    def curvature_bound(self, num_columns: int) -> np.ndarray:
        """Return a diagonal upper bound on X'X."""
        abs_matrix = SparseRows(
            self.rows, self.columns, np.abs(self.values), self.height
        )
        return abs_matrix.transposed_times(
            abs_matrix.times(np.ones(num_columns)), num_columns
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def loss_gradient(
    features: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pair_weight: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of log loss + pair_weight * sum((pair_diffs @ w)^2). The last weight is the bias."""
    residuals = sigmoid(features.times(weights) + weights[-1]) - labels
    num_features = len(weights) - 1
    pair_gradient = (
        2
        * pair_weight
        * pair_diffs.transposed_times(pair_diffs.times(weights), num_features)
    )
    return np.append(
        features.transposed_times(residuals, num_features) + pair_gradient,
        residuals.sum(),
    )


def fit_paired_logistic(
    features: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pair_weight: float,
    l1_penalties: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit weights minimising the paired loss plus `l1_penalties @ |w|` by accelerated proximal gradient (FISTA).

    Each weight has its own step size, because features differ widely in frequency.
    """
    curvature = features.curvature_bound(
        len(l1_penalties)
    ) / 2 + 2 * pair_weight * pair_diffs.curvature_bound(len(l1_penalties))
    step_sizes = 1 / np.append(curvature + 1e-9, features.height / 2)
    shrinkage = np.append(l1_penalties, 0) * step_sizes
    weights = lookahead = initial_weights
    for step in range(_MAX_ITERATIONS):
        new_weights = lookahead - step_sizes * loss_gradient(
            features, labels, pair_diffs, pair_weight, lookahead
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - shrinkage, 0
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
