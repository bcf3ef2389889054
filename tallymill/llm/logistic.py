"""Calibrated logistic regression for a training sample of bounded size."""

from dataclasses import dataclass

import numpy as np

CALIBRATION_FOLDS = 3

_MAX_NEWTON_STEPS = 50
_TOLERANCE = 1e-3

# Scale up the constant feature so that the ridge penalty has little effect on the intercept.
_INTERCEPT_SCALE = 10.0

# Rows far from the decision boundary are equally certain. Without clipping, outliers would flatten the calibration.
_MAX_MARGIN = 5.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    ridge: float,
    initial_coef: np.ndarray | None = None,
) -> np.ndarray:
    """Return the coefficients that minimize weighted log loss plus a ridge penalty, using damped Newton steps."""

    def compute_loss(coefficients: np.ndarray) -> float:
        margins = features @ coefficients
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + ridge / 2 * coefficients @ coefficients
        )

    coef = np.zeros(features.shape[1]) if initial_coef is None else initial_coef
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(features @ coef)
        gradient = features.T @ (weights * (probabilities - targets)) + ridge * coef
        scaled = (
            features * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(scaled.T @ scaled + ridge * np.eye(len(coef)), gradient)
        if gradient @ step < _TOLERANCE:
            break
        current_loss = compute_loss(coef)
        while compute_loss(coef - step) > current_loss:
            step = step / 2
        coef = coef - step
    return coef


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the slopes and offset that map columns of held-out ``scores`` to log odds, using Platt scaling.

    A column with a negative slope is treated as noise, and its slope is set to 0.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    means = scores.mean(axis=0)
    is_active = np.ones(scores.shape[1], bool)
    while True:
        design = np.c_[
            (scores - means) * is_active, np.full(len(labels), _INTERCEPT_SCALE)
        ]
        *slopes, offset = fit_logistic(
            design, smoothed_labels, np.ones(len(labels)), ridge=1.0
        )
        slopes = np.array(slopes) * is_active
        if (slopes >= 0).all():
            return slopes, float(offset * _INTERCEPT_SCALE - means @ slopes)
        is_active &= slopes >= 0


@dataclass(frozen=True)
class CalibratedClassifier:
    """A linear classifier whose margins are calibrated to log odds on held-out labels."""

    coefficients: np.ndarray
    intercept: float
    slope: float
    offset: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        n_labelled: int,
        ridge: float,
    ) -> tuple["CalibratedClassifier", np.ndarray]:
        """Train on all rows and calibrate on the first ``n_labelled``, which have true labels, not pseudo-labels.

        Calibration rows are scored out of fold. Return the classifier and the calibrated log odds of those rows.
        """
        means = np.average(features, axis=0, weights=weights)
        design = np.c_[features - means, np.full(len(features), _INTERCEPT_SCALE)]
        coef = fit_logistic(design, labels, weights, ridge)
        fold_ids = np.arange(n_labelled) % CALIBRATION_FOLDS
        margins = np.zeros(n_labelled)
        for holdout_idx in (
            np.flatnonzero(fold_ids == fold) for fold in range(CALIBRATION_FOLDS)
        ):
            train_weights = weights * CALIBRATION_FOLDS / (CALIBRATION_FOLDS - 1)
            train_weights[holdout_idx] = 0
            margins[holdout_idx] = design[holdout_idx] @ fit_logistic(
                design, labels, train_weights, ridge, coef
            )
        margins = np.clip(margins, -_MAX_MARGIN, _MAX_MARGIN)
        (slope,), offset = calibrate(margins[:, None], labels[:n_labelled])
        intercept = coef[-1] * _INTERCEPT_SCALE - means @ coef[:-1]
        return cls(coef[:-1], intercept, slope, offset), slope * margins + offset

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        margins = (features * self.coefficients).sum(axis=1) + self.intercept
        return self.slope * np.clip(margins, -_MAX_MARGIN, _MAX_MARGIN) + self.offset
