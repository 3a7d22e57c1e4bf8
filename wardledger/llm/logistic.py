"""Iterative logistic regression whose per-step statistics can be summed across any number of tasks."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Append an intercept column of ones to ``features``."""
    return np.column_stack([features, np.ones(len(features))])


def compute_step_statistics(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a batch's contribution to the linear system for the next update of ``weights``.

    Returns an augmented matrix whose last column is the right-hand side. The update minimises the
    quadratic bound on the loss from Jaakkola and Jordan (2000). Unlike a Newton step it cannot
    overshoot, so it needs no line search, which would require extra passes over the data.
    """
    abs_logits = np.maximum(np.abs(features @ weights), 1e-6)
    curvature = np.tanh(abs_logits / 2) / (2 * abs_logits)
    return features.T @ np.column_stack([features * curvature[:, None], labels - 0.5])


def solve_weights(
    stats: np.ndarray, penalty: float, prior: np.ndarray | float = 0.0
) -> np.ndarray:
    """Solve for the weights from `compute_step_statistics`, with a ridge ``penalty`` towards ``prior``."""
    return np.linalg.solve(
        stats[:, :-1] + penalty * np.eye(len(stats)), stats[:, -1] + penalty * prior
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
    steps: int = 200,
) -> np.ndarray:
    """Fit weights on in-memory data. Empty input returns ``prior``, which defaults to zeros."""
    weights = prior = (
        np.zeros(features.shape[1]) if prior is None else np.asarray(prior, float)
    )
    for _ in range(steps):
        weights = solve_weights(
            compute_step_statistics(features, labels, weights), penalty, prior
        )
    return weights
