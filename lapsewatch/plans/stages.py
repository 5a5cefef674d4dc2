"""Pipeline stages that turn the session log into a saved model or scaled client features.

Each stage reads the stored output of the previous one. This truncates the lineage, so each pass of a fit
rereads per-client files instead of the session log, and it lets an interrupted run resume.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import TrainingDataError
from lapsewatch.operators.captures import consolidate_captures, with_capture_metadata
from lapsewatch.operators.evaluation import evaluate
from lapsewatch.operators.labels import (
    BY_RECENCY,
    compute_churn_threshold,
    prepare_clients_for_labelling,
    label_churn,
)
from lapsewatch.operators.logistic import ChurnModel, Coefficients, fit_logistic
from lapsewatch.operators.scaling import (
    Scaler,
    fit_scaler,
    get_rejected_rows,
    get_valid_rows,
)
from lapsewatch.operators.sessions import extract_features
from lapsewatch.operators.splits import TEST, TRAIN, in_split, with_split
from lapsewatch.session import run_concurrently
from lapsewatch.sources.avro import get_extract_table
from lapsewatch.sources.runs import RunFolder
from lapsewatch.sources.tables import Table
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import PREDICTION, TRAINING, Capture


def build_run_arguments(capture: Capture, **options: object) -> dict:
    """Return a run's arguments in the serializable form that the run records."""
    return asdict(capture) | {"day": capture.day.isoformat()} | options


def truncate_tables(warehouse: Warehouse, mode: str) -> None:
    """Truncate the raw and feature tables. Captures overlap across runs, so stale raw rows would be double-counted."""
    warehouse.raw[mode].clear()
    warehouse.features[mode].clear()


def export_extract(run: RunFolder, sessions: DataFrame, capture: Capture) -> Table:
    """Aggregate the window's sessions per client and write the result as Avro."""
    return store_extract(run, extract_features(sessions, capture, run.mode), capture)


def store_extract(run: RunFolder, clients: DataFrame, capture: Capture) -> Table:
    extract_table = get_extract_table(run.folder, capture, run.mode)
    extract_table.replace(clients)
    return extract_table


def ingest_extract(warehouse: Warehouse, run: RunFolder, capture: Capture) -> Table:
    """Overwrite the raw table with the run's extract, unless it is already loaded.

    The table is shared by all runs, so a resumed run calls this again before reading from it.
    """
    raw_table = warehouse.raw[run.mode]
    if list(raw_table.labels()) != [run.name]:
        capture_df = with_capture_metadata(
            get_extract_table(run.folder, capture, run.mode).read(), capture
        )
        raw_table.replace(
            capture_df.withColumn("landed_at", F.lit(None)), run.name, [capture.day]
        )
    return raw_table


def label_clients(
    warehouse: Warehouse, run: RunFolder, captures: DataFrame, method: str = BY_RECENCY
) -> None:
    """Consolidate and label training captures, then write them to the run's dataset and the feature table."""
    run.features.require_unwritten()
    clients, days_column = prepare_clients_for_labelling(captures, method)
    clients.persist()
    try:
        threshold_artifact = run.save_once(
            "threshold",
            lambda: {"threshold": compute_churn_threshold(clients, days_column)},
        )
        labelled_df = label_churn(clients, threshold_artifact["threshold"])
        warehouse.features[TRAINING].replace(labelled_df)
        run.features.create(labelled_df)
    finally:
        clients.unpersist()


def consolidate_clients(
    warehouse: Warehouse, run: RunFolder, captures: DataFrame
) -> None:
    """Consolidate prediction captures, then write them to the run's dataset and the feature table."""
    run.features.replace(consolidate_captures(captures))
    warehouse.features[PREDICTION].replace(run.features.read())


def fit_and_save_scaler(run: RunFolder, features: DataFrame) -> Scaler:
    """Fit a scaler, save it with the run, and return the reloaded copy."""
    return Scaler(
        **run.save_once("scaler", lambda: asdict(fit_scaler(get_valid_rows(features))))
    )


def scale_clients(
    run: RunFolder, features: DataFrame, scaler: Scaler | None = None
) -> None:
    """Write the scaled features and quarantine invalid rows. If ``scaler`` is omitted, fit one on the valid rows."""
    valid_df = get_valid_rows(
        with_split(features) if run.mode == TRAINING else features
    )
    run_concurrently(
        run.folder.spark,
        lambda: run.set_aside.replace(get_rejected_rows(features)),
        lambda: run.scaled.replace(
            (scaler or fit_scaler(valid_df)).transform(valid_df)
        ),
    )


def scale_training_clients(run: RunFolder, features: DataFrame) -> None:
    """Run :func:`scale_clients` with a new scaler, saved so that prediction applies identical scaling."""
    scale_clients(run, features, fit_and_save_scaler(run, features))


def train_model(run: RunFolder) -> dict[str, dict]:
    """Fit on the train split, save the coefficients, and return each split's loss and accuracy.

    The test metrics are saved as the run's ``scores``. Raises ``TrainingDataError`` if the test split is empty.
    """

    def evaluate_splits() -> dict:
        metric_rows = evaluate(score_training_clients(run), ["split_name"]).collect()
        return {
            row.split_name: {"loss": row.loss, "accuracy": row.accuracy}
            for row in metric_rows
        }

    run.save_once(
        "model", lambda: asdict(fit_logistic(run.scaled.read().where(in_split(TRAIN))))
    )
    metrics = run.save_once("metrics", evaluate_splits)
    if TEST not in metrics:
        raise TrainingDataError(
            "no client fell into the test split, so the model cannot be evaluated"
        )
    run.save_once("scores", lambda: metrics[TEST])
    return metrics


def score_training_clients(run: RunFolder) -> DataFrame:
    """Return the run's scaled clients with their ``split_name`` and the saved model's ``prediction``."""
    return Coefficients(**run.load("model")).predict(run.scaled.read())


def load_model(run: RunFolder) -> ChurnModel:
    return ChurnModel.from_parameters(run.load("scaler") | run.load("model"))
