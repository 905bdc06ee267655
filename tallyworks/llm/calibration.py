"""Probability calibration and decision threshold selection from a classifier's raw scores on held-out examples."""

from __future__ import annotations

import numpy as np

_L2_PENALTY = 0.01


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def log_loss(log_odds: np.ndarray, targets: np.ndarray) -> float:
    return float((np.logaddexp(0, log_odds) - targets * log_odds).sum())


def platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit one slope per score column and an intercept that map the scores to log odds (Platt 1999).

    Platt's smoothed targets keep the coefficients finite even when the classes are perfectly separable.
    """
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        return log_loss(design @ coefs, targets) + _L2_PENALTY * (coefs @ coefs) / 2

    coefs = np.zeros(design.shape[1])
    while True:
        probability = sigmoid(design @ coefs)
        hessian = design.T * (
            probability * (1 - probability)
        ) @ design + _L2_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design.T @ (targets - probability) - _L2_PENALTY * coefs
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) < 1e-10:
            return coefs
        coefs += step


def best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the best F-score, midway between observed probabilities; 0.5 if a class is missing."""
    if not 0 < labels.sum() < len(labels):
        return 0.5
    thresholds, threshold_idx = np.unique(probabilities, return_inverse=True)
    predicted_positives = np.bincount(threshold_idx)[::-1].cumsum()[::-1]
    true_positives = np.bincount(threshold_idx, labels)[::-1].cumsum()[::-1]
    best = int(
        np.argmax(
            true_positives / (recall_weight**2 * labels.sum() + predicted_positives)
        )
    )
    return float(thresholds[best] + (thresholds[best - 1] if best else 0)) / 2
