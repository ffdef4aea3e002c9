"""Calibrate model scores into probabilities."""

from dataclasses import dataclass

import numpy as np

from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

_MAX_STEPS = 100


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: the log odds of the positive class are ``slope * score + offset``."""

    slope: float = 0.0
    offset: float = 0.0

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
    ) -> "Calibration":
        """Fit to held-out ``scores``, given the positive and negative row counts for each score.

        Labels are smoothed by one row per class, so separable scores still give a finite slope.
        With no rows, every probability is 0.5.
        """
        targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
            negatives.sum() + 2
        )
        counts = positives + negatives
        features = np.column_stack([scores, np.ones(len(scores))])

        def log_loss(params: np.ndarray) -> float:
            return counts @ np.logaddexp(0, features @ params) - targets @ (
                features @ params
            )

        params = np.zeros(2)
        for _ in range(_MAX_STEPS):
            probs = sigmoid(features @ params)
            hessian = (
                features.T * (counts * probs * (1 - probs))
            ) @ features + 1e-9 * np.eye(2)
            step = np.linalg.lstsq(
                hessian, features.T @ (targets - counts * probs), rcond=None
            )[0]
            while log_loss(params + step) > log_loss(params):
                step /= 2
            params += step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*params.tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores.astype(np.float64) + self.offset)
