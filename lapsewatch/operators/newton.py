"""Newton's method for unregularized logistic regression, using Spark aggregations.

Each pass is one aggregation, whether it fits a single model or one per group, and convergence takes about six
passes. The final coefficients of a fit have always been evaluated on the data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import MODEL_INPUT_COLUMNS

LOG_ODDS_SQL = "intercept + " + " + ".join(
    f"weights[{i}] * {name}" for i, name in enumerate(MODEL_INPUT_COLUMNS)
)

# A fit fails if it exhausts these passes. Even perfectly separable data needs fewer than a third of them.
MAX_PASSES = 200

# Stop once the predicted loss reduction is below this fraction of the loss, or below the absolute tolerance (slack).
RELATIVE_TOLERANCE = 1e-4
DEFAULT_TOLERANCE = 1e-4
# For losses that are reported or compared, which need a small relative error even when close to 0.
STRICT_TOLERANCE = 1e-12

_TERMS = (*MODEL_INPUT_COLUMNS, "1")
_UPPER_TRIANGLE = np.triu_indices(len(_TERMS))
# Upper bound on the relative error in the loss caused by summation order.
_ROUNDING_TOLERANCE = 1e-12

TRIAL_METRICS = ("row_count", "label_share", "loss", "gradient", "curvature")
ZERO_COEFFICIENTS = {"weights": [0.0] * len(MODEL_INPUT_COLUMNS), "intercept": 0.0}
INITIAL_TRIAL = {
    **ZERO_COEFFICIENTS,
    "step": [0.0] * len(_TERMS),
    "best_loss": np.inf,
    "promised": np.inf,
}


def training_columns(label: str) -> list[str]:
    """Return non-nullable input and label expressions. None is ever null, and this skips null checks in 57 sums."""
    return [f"coalesce({name}, 0) AS {name}" for name in (*MODEL_INPUT_COLUMNS, label)]


def measure(rows: DataFrame, key: Sequence[str], label: str) -> DataFrame:
    """Compute each group's mean cross-entropy at its rows' coefficients, and the summed loss's gradient and Hessian."""
    predictions = (
        rows.selectExpr("*", f"{LOG_ODDS_SQL} AS z")
        .selectExpr("*", "coalesce(1 / (1 + exp(-z)), 0) AS p")
        .selectExpr("*", f"p - {label} AS miss", "p * (1 - p) AS spread")
    )
    gradient_sql = ", ".join(f"sum(miss * {term})" for term in _TERMS)
    hessian_sql = ", ".join(
        f"sum(spread * {_TERMS[i]} * {_TERMS[j]})" for i, j in zip(*_UPPER_TRIANGLE)
    )
    return predictions.groupBy(*key).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"avg({label}) AS label_share"),
        F.expr(f"avg(greatest(z, 0) - {label} * z + log1p(exp(-abs(z)))) AS loss"),
        F.expr(f"array({gradient_sql}) AS gradient"),
        F.expr(f"array({hessian_sql}) AS curvature"),
    )


def has_converged(trial: dict, slack: float) -> bool:
    """Return whether an evaluated trial's predicted loss reduction is within tolerance and its loss did not rise."""
    return trial["promised"] <= max(
        slack, RELATIVE_TOLERANCE * trial["loss"]
    ) and not _has_overshot(trial)


def next_trial(trial: dict) -> dict:
    """Return the next trial to evaluate: take a Newton step, or backtrack by half if the last step overshot."""
    coefficients = np.array([*trial["weights"], trial["intercept"]])
    if _has_overshot(trial):
        step = np.array(trial["step"]) / 2
        return trial | _build_trial(coefficients - step, step)

    gradient = np.array(trial["gradient"])
    hessian = np.zeros((len(_TERMS), len(_TERMS)))
    hessian[_UPPER_TRIANGLE] = hessian.T[_UPPER_TRIANGLE] = trial["curvature"]
    # The pseudo-inverse handles collinearity from constant inputs and from indicators that always sum to one.
    step = -np.linalg.pinv(hessian, rcond=1e-12, hermitian=True) @ gradient
    progress = {
        "best_loss": trial["loss"],
        "promised": float(-gradient @ step / trial["row_count"]),
    }
    return trial | _build_trial(coefficients + step, step) | progress


def _has_overshot(trial: dict) -> bool:
    return trial["loss"] > trial["best_loss"] * (1 + _ROUNDING_TOLERANCE)


def _build_trial(coefficients: np.ndarray, step: np.ndarray) -> dict:
    return {
        "weights": coefficients[:-1].tolist(),
        "intercept": float(coefficients[-1]),
        "step": step.tolist(),
    }
