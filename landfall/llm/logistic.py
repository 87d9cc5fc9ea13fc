"""Logistic regression on a bounded sample, and probability calibration for classifier margins."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

_NEWTON_STEPS = 50


class Calibration(NamedTuple):
    """A linear mapping from a classifier's margin to log odds."""

    slope: float
    intercept: float

    def log_odds[T: (np.ndarray, Column)](self, margin: T) -> T:
        """Return calibrated log odds for an array or column of margins."""
        return margin * self.slope + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert an array of log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def sigmoid_column(log_odds: Column) -> Column:
    """Convert a column of log odds to probabilities."""
    return 1 / (1 + exp(-log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression to targets in [0, 1] using Newton's method.

    Return the weights and bias, which are all zero for empty input.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (predicted - targets) + penalty * weights
        scaled = design * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalty), gradient)
        if gradient @ step < 1e-6:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])


def calibrate(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling on held-out rows, smoothing targets to avoid overfitting small samples."""
    n_pos = np.count_nonzero(labels)
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    (slope,), intercept = fit_logistic(margins[:, None], targets, ridge=0.1)
    return Calibration(float(slope), intercept)
