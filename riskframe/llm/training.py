"""Optimiser and probability calibration shared by the small text models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Adam's moment decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8
_NEWTON_STEPS = 60


class Adam:
    """Adam optimiser that updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - _SQUARE_DECAY**self._steps)) + _EPSILON
            )
            param -= (
                learning_rate
                / (1 - _MEAN_DECAY**self._steps)
                * first_moment
                / denominator
            )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class PlattCalibration:
    """Platt scaling: a logistic mapping from raw scores to probabilities (Platt, 1999)."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores.astype(float) + self.intercept)

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> PlattCalibration:
        """Fit with damped Newton steps. Label smoothing keeps the coefficients finite if the classes are separable."""
        positives = weights[labels == 1].sum()
        negatives = weights[labels == 0].sum()
        if not positives or not negatives:
            return cls(0.0, float(np.log((positives + 1) / (negatives + 1))))
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])

        def loss(coefs: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs)
            )

        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ coefs)
            hessian = inputs.T @ (
                inputs * (weights * probs * (1 - probs))[:, None]
            ) + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (weights * (probs - targets)))
            coefs = min(
                [coefs, *(coefs - step / 2**halvings for halvings in range(8))],
                key=loss,
            )
        return cls(*coefs.tolist())
