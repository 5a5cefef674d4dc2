"""The training run registry and the stored window length settings.

A run appends a pending row when it starts and a valid row when it completes. Every completed run is valid;
loss and accuracy are recorded but do not affect model selection.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.errors import NoValidModelError
from lapsewatch.functions.dates import MICROS_PER_HOUR, utc_day
from lapsewatch.operators.joins import GroupValues
from lapsewatch.operators.logistic import ChurnModel
from lapsewatch.windows import (
    DEFAULT_WINDOW_DAYS,
    PREDICTION_HOUR,
    WINDOW_LENGTHS,
    DayWindow,
)

# Settings keys for the training and prediction window lengths.
SETTINGS_COMPONENT = "churn"
WINDOW_LENGTH_KEYS = ("days_training_interval", "days_prediction_interval")

MAX_LISTED_RUNS = 20


@dataclass(frozen=True)
class RunId:
    """Identifier of a training run and its model: a yyyy-MM-dd date and 20 hex digits."""

    day_as_str: str
    unique_hash: str

    @classmethod
    def new(cls, day: date) -> RunId:
        return cls(day.isoformat(), secrets.token_hex(10))

    def __str__(self) -> str:
        return f"{self.day_as_str}_{self.unique_hash}"

    def owns_row(self) -> Column:
        return (F.col("day_as_str") == self.day_as_str) & (
            F.col("unique_hash") == self.unique_hash
        )


def _latest_first_order() -> list[Column]:
    return [F.desc("day_as_str"), F.desc("tstamp"), F.asc("unique_hash")]


def get_latest_valid_runs(registry: DataFrame, limit: int = 1) -> DataFrame:
    """Return the latest valid registry rows, newest first. Pending runs are ignored."""
    return registry.where("is_model_valid").orderBy(*_latest_first_order()).limit(limit)


def model_statistics(registry: DataFrame, limit: int = MAX_LISTED_RUNS) -> DataFrame:
    """Return accuracy and loss for the latest valid runs. Position 1 is the model used for prediction."""
    position = (
        F.row_number()
        .over(Window.orderBy(*_latest_first_order()))
        .alias("row_position")
    )
    return get_latest_valid_runs(registry, limit).select(
        position, "day_as_str", "unique_hash", "accuracy", "loss"
    )


def get_current_run(registry: DataFrame) -> tuple[RunId, float]:
    """Return the ID and churn threshold of the latest valid run."""
    row = get_latest_valid_runs(registry).first()
    if row is None:
        raise NoValidModelError(
            "the registry has no valid training run; train a model first"
        )
    return RunId(row.day_as_str, row.unique_hash), row.threshold


def load_model(saved_models: DataFrame, run_id: RunId) -> ChurnModel:
    row = saved_models.where(F.col("unique_hash") == run_id.unique_hash).first()
    if row is None:
        raise NoValidModelError(f"training run {run_id} has no saved model")
    return ChurnModel.from_parameters(row)


def load_current_model(
    registry: DataFrame, saved_models: DataFrame
) -> tuple[RunId, ChurnModel]:
    run_id, _ = get_current_run(registry)
    return run_id, load_model(saved_models, run_id)


def get_valid_models(registry: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return the saved models of all runs that were ever marked valid."""
    return saved_models.join(
        registry.where("is_model_valid"), "unique_hash", "left_semi"
    )


def get_models_by_day(
    registry: DataFrame, saved_models: DataFrame, date_range: DayWindow
) -> GroupValues:
    """Return the latest valid model as of the scheduled run time of each ``prediction_date``."""
    # A model validated even a microsecond after the scheduled time is not available until the next day.
    available_from = F.date_add(
        utc_day(F.col("tstamp"), PREDICTION_HOUR * MICROS_PER_HOUR + 1), 1
    )
    available_dates = F.sequence(
        F.greatest(available_from, F.lit(date_range.first)), F.lit(date_range.last)
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("prediction_date").orderBy(*_latest_first_order())
    )
    latest_runs = (
        registry.where(F.col("is_model_valid") & (available_from <= date_range.last))
        .withColumn("prediction_date", F.explode(available_dates))
        .withColumn("place", recency_rank)
        .where("place = 1")
        .select("prediction_date", "unique_hash")
    )
    return GroupValues.of(
        latest_runs.join(saved_models, "unique_hash"), ["prediction_date"]
    )


def run_status(registry: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return each run's start, end, duration and status, and whether it is currently used for prediction."""
    run_keys = ["day_as_str", "unique_hash"]
    run_times = registry.groupBy(run_keys).agg(
        F.expr("min(IF(is_model_valid, NULL, tstamp)) AS opened_at"),
        F.expr("min(IF(is_model_valid, tstamp, NULL)) AS validated_at"),
    )
    saved_hashes = saved_models.selectExpr("unique_hash", "true AS saved").distinct()
    latest_run = get_latest_valid_runs(registry).selectExpr(*run_keys, "true AS newest")
    return (
        run_times.join(saved_hashes, "unique_hash", "left")
        .join(latest_run, run_keys, "left")
        .selectExpr(
            *run_keys,
            "opened_at",
            "validated_at",
            "IF(validated_at IS NULL, 'pending', 'valid') AS status",
            "(unix_micros(validated_at) - unix_micros(opened_at)) / 1e6 AS run_seconds",
            "saved IS NOT NULL AS has_model",
            "newest IS NOT NULL AS is_current",
        )
    )


def get_window_lengths(settings: DataFrame) -> tuple[int, int]:
    """Return the latest valid training and prediction window lengths, each falling back to the default."""
    valid_settings = settings.where(
        (F.col("component_name") == SETTINGS_COMPONENT)
        & F.col("parameter_value").isin([str(length) for length in WINDOW_LENGTHS])
    )
    latest_values = valid_settings.agg(
        *(
            F.max_by(
                "parameter_value",
                F.when(F.col("parameter_name") == name, F.col("written_at")),
            )
            for name in WINDOW_LENGTH_KEYS
        )
    )
    training_days, prediction_days = (
        int(value or DEFAULT_WINDOW_DAYS) for value in latest_values.first()
    )
    return training_days, prediction_days
