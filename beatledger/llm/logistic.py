"""Logistic regression on a small sample of sparse rows, with probabilities calibrated by Platt scaling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A sparse feature vector: unique feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

_FOLDS = 3
_LEARNING_RATE = 0.5
_MIN_EPOCHS = 3
_MIN_STEPS = 4_000

# Initial value of AdaGrad's squared-gradient accumulator, so that a rare feature does not take a full step.
_DAMPING = 1e-5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _fit(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    train_indices: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Fit weights on the training rows using AdaGrad with balanced class weights."""
    weights = np.zeros(num_features)
    grad_sq_sums = np.full(num_features, _DAMPING)
    class_weights = len(train_indices) / (
        2 * np.maximum(np.bincount(labels[train_indices], minlength=2), 1)
    )
    rng = np.random.default_rng(0)
    for _ in range(max(_MIN_EPOCHS, _MIN_STEPS // len(train_indices))):
        for row in rng.permutation(train_indices):
            indices = rows[row][0].astype(np.intp)
            values = rows[row][1]
            active_weights = weights[indices]
            gradient = (
                class_weights[labels[row]]
                * (sigmoid(active_weights @ values) - labels[row])
                * values
            )
            grad_sq_sums[indices] = updated_sums = (
                grad_sq_sums[indices] + gradient * gradient
            )
            weights[indices] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                updated_sums
            )
    return weights


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log-odds.

    Labels are smoothed towards 0.5, which keeps the fit finite when the classes are separable.
    """
    negatives, positives = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    params = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ params)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        params = min(
            (params + newton_step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(params[0]), float(params[1])


def fit_calibrated(
    rows: Sequence[SparseRow],
    is_positive: np.ndarray,
    calibration_mask: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that produce calibrated log-odds for the positive class.

    Weights are averaged across folds and calibrated on the out-of-fold margins of the rows selected by
    ``calibration_mask``. If those rows do not include both classes, all rows are used instead.
    """
    labels = is_positive.astype(np.intp)
    weights = np.zeros(num_features)
    margins = np.zeros(len(rows))
    if len(set(labels)) == 2:
        fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
        for fold in range(_FOLDS):
            fold_weights = _fit(
                rows, labels, np.flatnonzero(fold_ids != fold), num_features
            )
            weights += fold_weights / _FOLDS
            for row in np.flatnonzero(fold_ids == fold):
                margins[row] = fold_weights[rows[row][0]] @ rows[row][1]
    if len(set(labels[calibration_mask])) == 2:
        margins = margins[calibration_mask]
        labels = labels[calibration_mask]
    slope, bias = platt_scaling(margins, labels)
    return slope * weights, bias
