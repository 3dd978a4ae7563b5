"""Cumulative-link regression with the logit link (McCullagh, 1980), on an in-memory sparse matrix.

All levels share one score, and ``P(level > k) = logistic(score - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from pacemark.llm.text_features import SparseFeatures

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_ENTRIES_PER_CHUNK = 1 << 17

# Typical second derivative of the per-row loss once most rows are classified with high confidence.
_TYPICAL_CURVATURE = 0.002


def logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit_cumulative_link(
    features: SparseFeatures, num_features: int, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``num_features`` weights and ascending thresholds by maximum likelihood with a ridge ``penalty``.

    ``levels`` holds each row's level, numbered consecutively from 0. Thresholds are parameterized as the first
    threshold and the logarithms of the gaps between them, which keeps them ordered.
    """
    rows, columns, values = features
    num_thresholds = int(levels.max())

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gaps = np.exp(np.minimum(parameters[num_features + 1 :], 50))
        return (
            parameters[:num_features],
            np.cumsum(np.append(parameters[num_features], gaps)),
            gaps,
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack(parameters)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = _sparse_matvec(rows, len(levels), values, weights, columns)
        lower_cdf = logistic(edges[levels] - scores)
        upper_cdf = logistic(edges[levels + 1] - scores)
        likelihoods = np.maximum(upper_cdf - lower_cdf, 1e-15)
        weight_grad = (
            _sparse_matvec(
                columns, num_features, values, 1 - lower_cdf - upper_cdf, rows
            )
            + penalty * weights
        )
        edge_grad = np.bincount(
            levels, lower_cdf * (1 - lower_cdf) / likelihoods, num_thresholds + 2
        )
        edge_grad -= np.bincount(
            levels + 1, upper_cdf * (1 - upper_cdf) / likelihoods, num_thresholds + 2
        )
        gap_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(1, gaps)
        return penalty / 2 * weights @ weights - np.log(likelihoods).sum(), np.append(
            weight_grad, gap_grad
        )

    # Precondition for much faster convergence: center the features and scale them to roughly equal curvature.
    means, sum_squares = (
        _sparse_matvec(columns, num_features, moment, np.ones(len(levels)), rows)
        for moment in (values, values**2)
    )
    means /= len(levels)
    centered_sum_squares = np.append(
        np.maximum(sum_squares - len(levels) * means**2, 0),
        np.full(num_thresholds, len(levels)),
    )
    scales = 1 / np.sqrt(_TYPICAL_CURVATURE * centered_sum_squares + penalty)

    def unscale(point: np.ndarray) -> np.ndarray:
        parameters = point * scales
        parameters[num_features] += means @ parameters[:num_features]
        return parameters

    def scaled_objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(unscale(point))
        gradient[:num_features] += gradient[num_features] * means
        return loss, gradient * scales

    return unpack(
        unscale(
            _minimize_lbfgs(scaled_objective, np.zeros(num_features + num_thresholds))
        )
    )[:2]


def _sparse_matvec(
    out_indices: np.ndarray,
    size: int,
    values: np.ndarray,
    vector: np.ndarray,
    in_indices: np.ndarray,
) -> np.ndarray:
    """Sum ``values * vector[in_indices]`` by ``out_indices``, in chunks that fit in the CPU cache."""
    sums = np.zeros(size)
    for start in range(0, len(values), _ENTRIES_PER_CHUNK):
        chunk = slice(start, start + _ENTRIES_PER_CHUNK)
        sums += np.bincount(
            out_indices[chunk], values[chunk] * vector.take(in_indices[chunk]), size
        )
    return sums


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_direction(gradient, history)
        while True:
            if -gradient @ step < 1e-9 * (1 + loss):
                return point
            next_loss, next_gradient = objective(point + step)
            if next_loss <= loss + 1e-4 * gradient @ step:
                break
            step /= 2
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        point = point + step
        loss = next_loss
        gradient = next_gradient
    return point


def _newton_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
