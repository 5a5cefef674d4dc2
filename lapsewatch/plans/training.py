"""The weekly training run: from the session log to a saved, evaluated and registered model."""

from __future__ import annotations

from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from lapsewatch.operators.labels import BY_RECENCY
from lapsewatch.operators.registry import RunId
from lapsewatch.plans import stages
from lapsewatch.session import create_local_dataframe
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import TRAINING, Capture

_PLACEHOLDER_METRICS = {"threshold": 0.0, "accuracy": 0.0, "loss": 0.0}


class TrainingRun:
    """A single training run. Pass the ``run_id`` of an interrupted run to have :meth:`run` resume it.

    ``as_of`` backdates the run's registry rows, for backfilling a missed run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        capture: Capture,
        run_id: RunId | None = None,
        as_of: datetime | None = None,
        threshold_method: str = BY_RECENCY,
    ) -> None:
        self.warehouse = warehouse
        self.capture = capture
        self.run_id = run_id or RunId.new(capture.day)
        self.as_of = as_of
        self.threshold_method = threshold_method
        self.files = warehouse.training_run(self.run_id)

    def run(self, sessions: DataFrame) -> TrainingRun:
        """Run the remaining stages. The model is available for prediction only after the last stage marks it valid."""
        warehouse = self.warehouse
        run_folder = self.files
        capture = self.capture
        run_folder.start(
            stages.build_run_arguments(capture, threshold_method=self.threshold_method)
        )
        run_folder.stage("open", self._open)
        run_folder.stage(
            "extract", lambda: stages.export_extract(run_folder, sessions, capture)
        )
        run_folder.stage(
            "raw", lambda: stages.ingest_extract(warehouse, run_folder, capture)
        )
        run_folder.stage("labelled", self._label)
        run_folder.stage(
            "scaled",
            lambda: stages.scale_training_clients(
                run_folder, run_folder.features.read()
            ),
        )
        run_folder.stage("model", self._train)
        run_folder.stage("registry", self._mark_valid)
        return self

    def _open(self) -> None:
        self._register("pending", _PLACEHOLDER_METRICS, self.as_of or datetime.now(UTC))
        stages.truncate_tables(self.warehouse, TRAINING)

    def _label(self) -> None:
        raw_table = stages.ingest_extract(self.warehouse, self.files, self.capture)
        stages.label_clients(
            self.warehouse, self.files, raw_table.read(), self.threshold_method
        )

    def _train(self) -> None:
        stages.train_model(self.files)
        models_table = self.warehouse.saved_models
        row = asdict(self.run_id) | stages.load_model(self.files).parameters()
        models_table.append(
            create_local_dataframe(self.warehouse.spark, [row], models_table.schema),
            label=str(self.run_id),
        )

    def _mark_valid(self) -> None:
        registered_at = (
            self.as_of + timedelta(seconds=1) if self.as_of else datetime.now(UTC)
        )
        self._register(
            "valid",
            self.files.load("threshold") | self.files.load("scores"),
            registered_at,
        )

    def _register(self, status: str, metrics: dict, registered_at: datetime) -> None:
        registry = self.warehouse.registry
        row = (
            asdict(self.run_id)
            | metrics
            | {"tstamp": registered_at, "is_model_valid": status == "valid"}
        )
        registry.append(
            create_local_dataframe(self.warehouse.spark, [row], registry.schema),
            f"{self.run_id}_{status}",
        )
