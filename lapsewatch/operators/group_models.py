"""Fit many logistic regression models at once: one per site, week, fold or feature subset.

MLlib fits one model per call, and fitting each group in a single task fails for large groups.
Newton's method needs only sums over the rows, so each pass updates every model, regardless of group size.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL_COLUMN, MODEL_INPUT_COLUMNS
from lapsewatch.errors import ConvergenceError
from lapsewatch.functions.literals import with_parameters
from lapsewatch.operators import newton
from lapsewatch.operators.joins import GroupValues


def fit_group_models(
    scaled_df: DataFrame,
    key: Sequence[str],
    label: str = LABEL_COLUMN,
    slack: float = newton.DEFAULT_TOLERANCE,
) -> GroupValues:
    """Fit unregularized ``weights`` and ``intercept`` per group; both are null for single-class groups.

    ``scaled_df`` is read once per pass, so it should be cheap to recompute.
    """
    passthrough_columns = (
        name for name in scaled_df.columns if name not in (*MODEL_INPUT_COLUMNS, label)
    )
    training_df = scaled_df.selectExpr(
        *passthrough_columns, *newton.training_columns(label)
    )
    initial_metrics = newton.measure(
        with_parameters(training_df, newton.ZERO_COEFFICIENTS), key, label
    )
    evaluated_df = with_parameters(
        initial_metrics.withColumn("is_open", F.lit(True)), newton.INITIAL_TRIAL
    )
    schema = evaluated_df.drop(*newton.TRIAL_METRICS).schema.toNullable()
    for _ in range(newton.MAX_PASSES):
        trials = GroupValues.of(
            evaluated_df.select(*schema.names, *newton.TRIAL_METRICS), key
        )
        state = trials.map_batches(partial(_update_trial_batch, slack=slack), schema)
        unconverged = state.where("is_open")
        if not unconverged.count():
            return state.select("weights", "intercept")
        evaluated_df = state.frame.join(
            newton.measure(unconverged.attach(training_df), key, label),
            list(key),
            "left",
        )
    raise ConvergenceError(
        f"{unconverged.count()} models have not converged after {newton.MAX_PASSES} passes"
    )


def _update_trial_batch(batch: pa.RecordBatch, slack: float) -> pa.RecordBatch:
    fields = [
        field.with_nullable(True)
        for field in batch.schema
        if field.name not in newton.TRIAL_METRICS
    ]
    return pa.RecordBatch.from_pylist(
        [_update_trial(trial, slack) for trial in batch.to_pylist()], pa.schema(fields)
    )


def _update_trial(trial: dict, slack: float) -> dict:
    if not trial["is_open"]:
        return trial
    if trial["label_share"] in (0, 1):
        return trial | {"weights": None, "intercept": None, "is_open": False}
    return (
        trial | {"is_open": False}
        if newton.has_converged(trial, slack)
        else newton.next_trial(trial)
    )
