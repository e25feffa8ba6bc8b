"""Sparse multinomial logistic regression and score calibration."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from crewmart.llm.kernels.arrays import SparseRows, lengths_to_offsets, row_sums


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-coordinate learning rates and elastic net regularization (McMahan et al., 2013)."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, rows: SparseRows, labels: np.ndarray, num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train online and return one row of weights per class. The L1 penalty leaves most weights exactly 0."""
        z, grad_sq_sums = np.zeros((2, num_features, num_classes), np.float32)
        offsets = lengths_to_offsets(rows.lengths)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(rows)):
                entries = slice(offsets[row], offsets[row + 1])
                columns = rows.columns[entries]
                values = rows.values[entries]
                row_z = z.take(columns, axis=0)
                old_sq_sums = grad_sq_sums.take(columns, axis=0)
                weights = self._leader(row_z, old_sq_sums)
                error = softmax(values @ weights)
                error[labels[row]] -= 1
                gradient = np.outer(values, error)
                grad_sq_sums[columns] = new_sq_sums = old_sq_sums + gradient * gradient
                z[columns] = (
                    row_z
                    + gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        return np.ascontiguousarray(self._leader(z, grad_sq_sums).T)

    def _leader(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus the regularization terms."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


def compute_logits(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return logits with one row per example and one column per class."""
    return np.stack(
        [row_sums(rows.values * w.take(rows.columns), rows.lengths) for w in weights],
        axis=1,
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature on held-out examples (Guo et al., 2017). Return 1 if there are none.

    Targets use Laplace smoothing, since perfect predictions would otherwise drive the temperature to 0.
    """
    count, num_classes = logits.shape
    if not count or num_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (count + 2) / (num_classes - 1))
    targets[np.arange(count), labels] = (count + 1) / (count + 2)
    logits = logits.astype(np.float64)
    return float(
        np.exp(
            -_find_root(
                lambda scale: (
                    (softmax(logits * np.exp(scale)) - targets) * logits
                ).sum(),
                -5,
                5,
            )
        )
    )


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a non-negative slope and an intercept that map scores in [0, 1] to probabilities (Platt, 1999).

    Soft labels between 0 and 1 are allowed. With no examples, every score maps to 0.5.
    """
    if not len(scores):
        return 0.0, 0.0
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )

    def fit_intercept(slope: float) -> float:
        return _find_root(
            lambda intercept: (sigmoid(slope * scores + intercept) - targets).sum(),
            -100,
            50,
        )

    slope = _find_root(
        lambda slope: (sigmoid(slope * scores + fit_intercept(slope)) - targets)
        @ scores,
        0,
        50,
    )
    return slope, fit_intercept(slope)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _find_root(
    increasing_fn: Callable[[float], float], low: float, high: float
) -> float:
    """Find the root of an increasing function by bisection, or the nearest endpoint if it is out of range."""
    for _ in range(30):
        middle = (low + high) / 2
        low, high = (middle, high) if increasing_fn(middle) < 0 else (low, middle)
    return (low + high) / 2
