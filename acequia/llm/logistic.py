"""Logistic regression on a few features, for tables whose size is bounded."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ITERATIONS = 100
TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities of some log-odds, without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def sigmoid_column(log_odds: Column) -> Column:
    """`sigmoid` of a column."""
    return 0.5 * (1 + F.tanh(0.5 * log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """The intercept and weights with the least log loss plus ridge `penalty`, by Newton's method.

    A row stands for `counts` examples, and its target may be any probability. No rows give all zeros.
    """
    design = np.column_stack([np.ones(len(features)), features])

    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate
        return (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty / 2 * candidate @ candidate
        )

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_ITERATIONS):
        fitted = sigmoid(design @ weights)
        gradient = design.T @ (counts * (fitted - targets)) + penalty * weights
        curvature = (
            design.T * (counts * fitted * (1 - fitted))
        ) @ design + penalty * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        while np.abs(step).max() > TOLERANCE and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() <= TOLERANCE:
            break
    return float(weights[0]), weights[1:]
