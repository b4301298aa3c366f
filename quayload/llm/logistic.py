"""Logistic regression on a training sample that fits in memory."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

LinearMap = Callable[[np.ndarray], np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a model on boolean features with per-weight L1 penalties, returning the intercept and sparse weights."""
    packed = np.packbits(np.column_stack([features, labels > 0]), axis=1)
    _, unique_idx, counts = np.unique(
        packed.view(f"V{packed.shape[1]}").ravel(),
        return_index=True,
        return_counts=True,
    )
    means = features.mean(axis=0)
    centred = features[unique_idx] - means

    def soft_threshold(weights: np.ndarray, step: float) -> np.ndarray:
        return np.sign(weights) * np.maximum(np.abs(weights) - step * penalties, 0)

    intercept, weights = _proximal_gradient_descent(
        centred.dot,
        centred.T.dot,
        labels[unique_idx],
        counts / len(labels),
        soft_threshold,
        2000,
    )
    return intercept - float(means @ weights), weights


def fit_ridge(
    matvec: LinearMap, rmatvec: LinearMap, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a model with an L2 penalty, returning the intercept and weights.

    ``matvec`` and ``rmatvec`` multiply a vector by the feature matrix and its transpose, respectively.
    """
    sample_weights = np.full(len(labels), 1 / len(labels))
    return _proximal_gradient_descent(
        matvec,
        rmatvec,
        labels,
        sample_weights,
        lambda weights, step: weights / (1 + step * penalty),
        300,
    )


def _proximal_gradient_descent(
    matvec: LinearMap,
    rmatvec: LinearMap,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prox: Callable[[np.ndarray, float], np.ndarray],
    max_iter: int,
) -> tuple[float, np.ndarray]:
    """Minimize logistic loss with accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009).

    Element 0 of the parameter vector is the unpenalized intercept.
    """

    def log_loss(logits: np.ndarray) -> float:
        return float(sample_weights @ (np.logaddexp(0, logits) - labels * logits))

    params = lookahead = np.zeros(len(rmatvec(sample_weights)) + 1)
    current_logits = lookahead_logits = np.zeros(len(labels))
    step, t = 1.0, 1.0
    for _ in range(max_iter):
        residuals = sample_weights * (sigmoid(lookahead_logits) - labels)
        gradient = np.append(residuals.sum(), rmatvec(residuals))
        lookahead_loss = log_loss(lookahead_logits)
        step *= 1.1
        while True:
            next_params = lookahead - step * gradient
            next_params[1:] = prox(next_params[1:], step)
            next_logits = next_params[0] + matvec(next_params[1:])
            delta = next_params - lookahead
            if (
                log_loss(next_logits)
                <= lookahead_loss
                + gradient @ delta
                + delta @ delta / (2 * step)
                + 1e-15
            ):
                break
            step /= 2
        if delta @ (next_params - params) < 0:
            t = 1.0
        next_t = (1 + math.sqrt(1 + 4 * t**2)) / 2
        momentum = (t - 1) / next_t
        lookahead = next_params + momentum * (next_params - params)
        lookahead_logits = next_logits + momentum * (next_logits - current_logits)
        params = next_params
        current_logits = next_logits
        t = next_t
        if np.abs(delta).max() < 1e-7 * step:
            break
    return float(params[0]), params[1:]
