"""Starting over with new window lengths."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from lapsewatch.errors import SetupError
from lapsewatch.operators.registry import WINDOW_LENGTH_KEYS, SETTINGS_COMPONENT
from lapsewatch.plans.prediction import PredictionRun
from lapsewatch.plans.training import TrainingRun
from lapsewatch.session import create_local_dataframe
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import WINDOW_LENGTHS, Capture


def store_window_lengths(
    warehouse: Warehouse, training_days: int, prediction_days: int
) -> None:
    """Upsert both window lengths into the settings. Raises without writing if either is invalid."""
    lengths = (training_days, prediction_days)
    if not set(lengths) <= set(WINDOW_LENGTHS):
        raise SetupError(
            f"window lengths must be among {WINDOW_LENGTHS}, not {lengths}"
        )
    common_fields = {
        "component_name": SETTINGS_COMPONENT,
        "written_at": datetime.now(UTC),
    }
    rows = [
        common_fields | {"parameter_name": name, "parameter_value": str(length)}
        for name, length in zip(WINDOW_LENGTH_KEYS, lengths)
    ]
    warehouse.settings.upsert(
        create_local_dataframe(warehouse.spark, rows, warehouse.settings.schema)
    )


def reload_history(
    warehouse: Warehouse, sessions: DataFrame, capture: Capture
) -> tuple[TrainingRun, PredictionRun]:
    """Store the capture's window lengths, forget all earlier runs, train a first model and score with it.

    Totals grow with the window, so models trained on other lengths must not be used again.
    """
    store_window_lengths(warehouse, capture.training_days, capture.prediction_days)
    warehouse.registry.clear()
    training_run = TrainingRun(warehouse, capture).run(sessions)
    return training_run, PredictionRun(warehouse, capture).run(sessions)
