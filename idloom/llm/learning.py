"""Training utilities shared by the lightweight classifiers. All operate on samples of bounded size."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weight_matrix(
    rng: np.random.Generator, n_inputs: int, n_outputs: int
) -> np.ndarray:
    """Return random weights that preserve the input variance (LeCun normal initialisation)."""
    return rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs)).astype(np.float32)


def optimise_with_adam(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update `weights` in place with Adam, decaying the learning rate to zero. Each `gradient_fn` call samples a new batch."""
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate
            * min(1.0, 2 - 2 * step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn().items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-6)
            )


def fit_svm(
    features: np.ndarray,
    row_indices: np.ndarray,
    is_positive: np.ndarray,
    cost: float = 1.0,
    epochs: int = 8,
) -> np.ndarray:
    """Fit a linear SVM on the rows at `row_indices` using dual coordinate descent (Hsieh et al., 2008)."""
    rng, ridge = np.random.default_rng(0), 0.5 / cost
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(row_indices)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    for _ in range(epochs):
        for i in rng.permutation(len(row_indices)).tolist():
            example = features[row_indices[i]]
            gradient = signs[i] * float(example @ weights) - 1 + ridge * duals[i]
            if gradient < 0 or duals[i]:
                delta = max(-duals[i], -gradient / (float(example @ example) + ridge))
                duals[i] += delta
                weights += delta * signs[i] * example
    return weights


def fit_platt_scaling(
    scores: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and offset that map held-out scores to log odds (Platt, 1999).

    Falls back to the identity mapping if either class is missing or the fitted slope is not positive.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    target = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    params = np.zeros(2)
    for _ in range(30):
        predicted = sigmoid(design @ params)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-3 * np.eye(2)
        params -= np.linalg.solve(hessian, design.T @ (predicted - target))
    return (float(params[0]), float(params[1])) if params[0] > 0 else (1.0, 0.0)
