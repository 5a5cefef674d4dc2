"""Single-machine NumPy implementations of scaling and logistic regression, used to verify the distributed fits."""

from functools import partial

import numpy as np
import pandas as pd

from lapsewatch.columns import COUNT_COLUMNS, MODEL_INPUT_COLUMNS

INPUTS = list(MODEL_INPUT_COLUMNS)


def usable(features: pd.DataFrame) -> pd.DataFrame:
    filled = features.fillna(dict.fromkeys(INPUTS, 0))
    return filled[(filled[INPUTS] >= 0).all(axis=1)]


def box_cox(counts: np.ndarray, power: float) -> np.ndarray:
    return np.log(counts + 1) if power == 0 else ((counts + 1) ** power - 1) / power


def log_likelihood(counts: np.ndarray, power: float) -> float:
    shifted = counts + 1
    variance = (
        np.log(shifted).var() if power == 0 else (shifted**power).var() / power**2
    )
    return (power - 1) * np.log(shifted).sum() - len(counts) / 2 * np.log(variance)


def scaled(features: pd.DataFrame, fitted_on: pd.DataFrame | None = None) -> np.ndarray:
    """Return the eight model inputs for valid rows, fitting the scaler on ``fitted_on`` (default: ``features``)."""
    fitted_on = features if fitted_on is None else fitted_on
    column_params = []
    for name in COUNT_COLUMNS:
        counts = fitted_on[name].to_numpy(float)
        power = (
            max(np.arange(-500, 501) / 100, key=partial(log_likelihood, counts))
            if np.ptp(counts)
            else 1.0
        )
        column_params.append(
            (
                name,
                power,
                box_cox(counts[counts > 0], power).mean() if counts.any() else 0.0,
            )
        )

    def transform_and_normalize(df):
        imputed = [
            np.where(df[col] == 0, fill_value, box_cox(df[col].to_numpy(float), p))
            for col, p, fill_value in column_params
        ]
        norms = np.linalg.norm(imputed, axis=0)
        return (imputed / np.where(norms == 0, 1, norms)).T

    train_normalized = transform_and_normalize(fitted_on)
    std = (
        train_normalized.std(axis=0, ddof=1)
        if len(train_normalized) > 1
        else np.zeros(4)
    )
    standardized = (
        transform_and_normalize(features) - train_normalized.mean(axis=0)
    ) / np.where(std < 1e-12, np.inf, std)
    other_inputs = features[INPUTS[4:]].to_numpy(float)
    return np.column_stack(
        [standardized, other_inputs[:, :3], np.log1p(other_inputs[:, 3])]
    )


def cross_entropy(labels, probabilities) -> float:
    labels = np.asarray(labels)
    clipped = np.clip(np.asarray(probabilities), 1e-7, 1 - 1e-7)
    return float(
        -np.mean(labels * np.log(clipped) + (1 - labels) * np.log(1 - clipped))
    )


def accuracy(labels, probabilities) -> float:
    return float(np.mean((np.asarray(probabilities) > 0.5) == np.asarray(labels)))


def probabilities(inputs: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(inputs @ coefficients[:-1] + coefficients[-1])))


def fit_optimal_coefficients(inputs: np.ndarray, labels) -> np.ndarray:
    """Fit the weights and intercept by iteratively reweighted least squares with a line search over fixed step sizes."""
    labels, design = np.asarray(labels), np.column_stack([inputs, np.ones(len(inputs))])
    coefficients = np.zeros(design.shape[1])
    for _ in range(80):
        p = probabilities(inputs, coefficients)
        step = np.linalg.lstsq(
            design.T * (p * (1 - p)) @ design, design.T @ (labels - p), rcond=None
        )[0]
        candidates = [
            coefficients + step_size * step for step_size in (0, 0.01, 0.1, 0.5, 1)
        ]
        coefficients = min(
            candidates,
            key=lambda c: np.mean(np.logaddexp(0, design @ c) - labels * (design @ c)),
        )
    return coefficients


def compute_newton_iterates(
    inputs: np.ndarray, labels, num_iterations: int
) -> list[np.ndarray]:
    """Return the weights and intercept after each of ``num_iterations`` full Newton steps, starting from zero."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    iterates = [np.zeros(inputs.shape[1] + 1)]
    for _ in range(num_iterations):
        p = probabilities(inputs, iterates[-1])
        step = np.linalg.lstsq(
            design.T * (p * (1 - p)) @ design,
            design.T @ (np.asarray(labels) - p),
            rcond=1e-12,
        )[0]
        iterates.append(iterates[-1] + step)
    return iterates[1:]


def compute_min_loss(inputs: np.ndarray, labels) -> float:
    return cross_entropy(
        labels, probabilities(inputs, fit_optimal_coefficients(inputs, labels))
    )


def recover_coefficients(inputs: np.ndarray, predictions) -> np.ndarray:
    """Recover the logistic coefficients that produce ``predictions`` from ``inputs``. Fail if none exist."""
    predictions = np.asarray(predictions)
    design = np.column_stack([inputs, np.ones(len(inputs))])
    coefficients = np.linalg.lstsq(
        design, np.log(predictions / (1 - predictions)), rcond=None
    )[0]
    np.testing.assert_allclose(
        probabilities(inputs, coefficients), predictions, atol=1e-8
    )
    return coefficients
