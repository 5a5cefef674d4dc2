"""The daily prediction run, which reads the session log and publishes scores, history and risk counts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.logistic import ChurnModel
from lapsewatch.operators.registry import load_current_model
from lapsewatch.operators.sessions import extract_features
from lapsewatch.plans import publishing, stages
from lapsewatch.sources.runs import RunFolder
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import PREDICTION, Capture, get_prediction_due_time

_LAST_STAGE = "published"


class PredictionRun:
    """A daily prediction run. Resumes the day's latest run if it is incomplete and has the same arguments.

    Features are scaled with the scaler fitted during training. ``refit_scaler`` fits a new one on the scored
    clients instead, which hides population-wide drift from the model. A ``backdated`` run replaces a missed
    one: it uses the model that was valid at its scheduled time and never overwrites newer scores.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        capture: Capture,
        refit_scaler: bool = False,
        backdated: bool = False,
    ) -> None:
        self.warehouse = warehouse
        self.capture = capture
        self.refit_scaler = refit_scaler
        self.backdated = backdated
        self._arguments = stages.build_run_arguments(capture, refit_scaler=refit_scaler)
        self.files = _resume_or_create_run(warehouse, capture.day, self._arguments)

    def run(self, sessions: DataFrame) -> PredictionRun:
        """Run the remaining stages. Fails before making any changes if there is no valid model.

        A new run truncates the raw and feature tables and writes its own stage datasets.
        """
        return self.run_on_extract(
            lambda: extract_features(sessions, self.capture, PREDICTION)
        )

    def run_on_extract(self, build_extract: Callable[[], DataFrame]) -> PredictionRun:
        """Like :meth:`run`, for callers with a cheaper way to aggregate the window's sessions."""
        warehouse = self.warehouse
        run_folder = self.files
        capture = self.capture
        model = _pin_model(
            warehouse,
            run_folder,
            get_prediction_due_time(capture.day) if self.backdated else None,
        )
        scaler = None if self.refit_scaler else model.scaler
        run_folder.start(self._arguments)
        run_folder.stage("open", lambda: stages.truncate_tables(warehouse, PREDICTION))
        run_folder.stage(
            "extract",
            lambda: stages.store_extract(run_folder, build_extract(), capture),
        )
        run_folder.stage(
            "raw", lambda: stages.ingest_extract(warehouse, run_folder, capture)
        )
        run_folder.stage("consolidated", self._consolidate)
        run_folder.stage(
            "scaled",
            lambda: stages.scale_clients(
                run_folder, run_folder.features.read(), scaler
            ),
        )
        run_folder.stage(_LAST_STAGE, self._publish)
        return self

    def scores(self) -> DataFrame:
        """Return the clients scored by this run, with ``unique_hash`` and ``prediction``."""
        return _scores(self.files)

    def _consolidate(self) -> None:
        raw_table = stages.ingest_extract(self.warehouse, self.files, self.capture)
        stages.consolidate_clients(self.warehouse, self.files, raw_table.read())

    def _publish(self) -> None:
        publishing.publish_run(
            self.warehouse, self.files, self.scores(), self.capture.day, self.backdated
        )


def find_completed_run(warehouse: Warehouse, capture: Capture) -> RunFolder | None:
    """Return the day's latest run if it matches ``capture`` and has been published, otherwise ``None``."""
    last_run = warehouse.prediction_run(
        capture.day, warehouse.prediction_runs_started(capture.day)
    )
    is_complete = (
        last_run.finished_by(_LAST_STAGE)
        and stages.build_run_arguments(capture).items()
        <= last_run.load("arguments").items()
    )
    return last_run if is_complete else None


def score_and_publish(
    warehouse: Warehouse, features: DataFrame, day: date
) -> DataFrame:
    """Score precomputed features with the latest valid model, then publish and return the scores."""
    run_folder = warehouse.prediction_run(
        day, warehouse.prediction_runs_started(day) + 1
    )
    model = _pin_model(warehouse, run_folder)
    run_folder.start({"day": day.isoformat()})
    stages.scale_clients(run_folder, features, model.scaler)
    scores = _scores(run_folder)
    publishing.publish_run(warehouse, run_folder, scores, day)
    return scores


def _pin_model(
    warehouse: Warehouse, run_folder: RunFolder, as_of: datetime | None = None
) -> ChurnModel:
    """Return the run's model, pinning it on first use so that a restart cannot switch to a newer one."""

    def select_model() -> dict:
        registry = warehouse.registry.read()
        snapshot = (
            registry if as_of is None else registry.where(F.col("tstamp") <= as_of)
        )
        run_id, model = load_current_model(snapshot, warehouse.saved_models.read())
        return asdict(run_id) | model.parameters()

    return ChurnModel.from_parameters(run_folder.save_once("model", select_model))


def _scores(run_folder: RunFolder) -> DataFrame:
    model_params = run_folder.load("model")
    scored = ChurnModel.from_parameters(model_params).coefficients.predict(
        run_folder.scaled.read()
    )
    return scored.select(
        "client_id",
        F.lit(model_params["unique_hash"]).alias("unique_hash"),
        "prediction",
    )


def _resume_or_create_run(
    warehouse: Warehouse, day: date, arguments: dict
) -> RunFolder:
    run_count = warehouse.prediction_runs_started(day)
    last_run = warehouse.prediction_run(day, run_count)
    if (
        run_count
        and last_run.load("arguments") in (None, arguments)
        and last_run.finished_by(_LAST_STAGE) is None
    ):
        return last_run
    return warehouse.prediction_run(day, run_count + 1)
