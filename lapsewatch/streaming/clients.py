"""Streaming jobs that update client features, scores and churn alerts as sessions arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lapsewatch.columns import EXTRACT_METRIC_COLUMNS
from lapsewatch.functions.risk import risk_bucket
from lapsewatch.operators.absences import get_due_alerts, find_long_absences
from lapsewatch.operators.logistic import ChurnModel
from lapsewatch.operators.registry import load_current_model, get_current_run
from lapsewatch.operators.scaling import has_valid_features
from lapsewatch.operators.sessions import (
    select_features,
    filter_eligible_sessions,
    returning_clients,
)
from lapsewatch.sources.files import to_safe_filename
from lapsewatch.sources.schemas import (
    CLIENT_SCHEMA,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    each,
    build_schema,
)
from lapsewatch.sources.tables import Table
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.job import BatchId, StreamJob
from lapsewatch.windows import ALL_SITES, DayWindow

LIVE_FEATURES_SCHEMA = build_schema(
    CLIENT_SCHEMA, each(EXTRACT_METRIC_COLUMNS, LONG), last_visit_day=DATE
)
LIVE_SCORES_SCHEMA = build_schema(
    CLIENT_SCHEMA, sessions=LONG, prediction=DOUBLE, risk=TEXT
)
ABSENCES_SCHEMA = build_schema(
    CLIENT_SCHEMA,
    absences=ArrayType(
        build_schema(last_visit_day=DATE, alert_day=DATE, returned_on=DATE)
    ),
)


def _build_stream_name(job_name: str, site: str | None, *days: date) -> str:
    """Build a name unique to the site and window. State cannot be shared, so each needs its own checkpoint."""
    return "_".join(
        [
            job_name,
            *map(str, days),
            to_safe_filename(ALL_SITES if site is None else site),
        ]
    )


class _WindowTotals(StreamJob):
    """Maintains per-client totals for a window in streaming state and emits those updated by each batch.

    State is limited to a few numbers per client, and map-side aggregation reduces hot keys before the shuffle.
    """

    output_mode = "update"

    def __init__(
        self, warehouse: Warehouse, job: str, site: str | None, window: DayWindow
    ) -> None:
        super().__init__(
            warehouse, _build_stream_name(job, site, window.first, window.last)
        )
        self.site = site
        self.window = window

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return returning_clients(
            filter_eligible_sessions(stream_df, self.site, self.window)
        )


class LiveFeatures(_WindowTotals):
    """Maintains the ``features`` table for the returning clients in a window."""

    def __init__(
        self, warehouse: Warehouse, site: str | None, window: DayWindow
    ) -> None:
        super().__init__(warehouse, "live_features", site, window)
        self.features = Table(
            self.home / "features", LIVE_FEATURES_SCHEMA, ["client_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.features.add_changes(batch_df)


class LiveScores(_WindowTotals):
    """Rescores clients as their sessions arrive, using the model pinned when the job first started."""

    def __init__(
        self, warehouse: Warehouse, site: str | None, window: DayWindow
    ) -> None:
        super().__init__(warehouse, "live_scores", site, window)
        self._scores = Table(self.home / "scores", LIVE_SCORES_SCHEMA, ["client_id"])
        self.model = ChurnModel.from_parameters(
            self.home.json_once("model.json", self._choose_model)
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        features_df = select_features(batch_df, "sessions AS session_count").withColumn(
            "usable", has_valid_features()
        )
        # A client that can no longer be scored gets a null score, which acts as a tombstone for its previous one.
        score = F.when(F.col("usable"), F.col("prediction"))
        output_columns = {
            "sessions": F.col("session_count"),
            "prediction": score,
            "risk": risk_bucket(score),
        }
        self._scores.add_changes(
            self.model.score(features_df).withColumns(output_columns)
        )

    def scores(self) -> DataFrame:
        return self._scores.read().where("prediction IS NOT NULL")

    def _choose_model(self) -> dict:
        _, model = load_current_model(
            self.warehouse.registry.read(), self.warehouse.saved_models.read()
        )
        return model.parameters()


class ChurnAlerts(StreamJob):
    """Raises alerts for returning clients inactive for longer than the threshold pinned when the job first started.

    A late-arriving session can add, shorten or invalidate any past absence. The job therefore keeps every
    client's visit days in streaming state and recomputes all absences for the clients in each batch.
    """

    output_mode = "update"

    def __init__(
        self, warehouse: Warehouse, site: str | None, last_day: date | None = None
    ) -> None:
        super().__init__(
            warehouse,
            _build_stream_name("churn_alerts", site, *filter(None, [last_day])),
        )
        self.site = site
        self.last_day = last_day
        self._absences = Table(self.home / "absences", ABSENCES_SCHEMA, ["client_id"])
        self.threshold = self.home.json_once("threshold.json", self._choose_threshold)[
            "threshold"
        ]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        eligible_df = filter_eligible_sessions(stream_df, self.site).select(
            "client_id", "shard_day"
        )
        if self.last_day:
            eligible_df = eligible_df.where(F.col("shard_day") <= self.last_day)
        # Only the first day's session count matters. Differing min and max random tags indicate multiple sessions.
        return (
            eligible_df.withColumn("tag", F.rand())
            .groupBy("client_id")
            .agg(
                F.collect_set("shard_day").alias("days"),
                F.min(F.struct("shard_day", "tag")).tag.alias("least_tag"),
                (-F.min(F.struct("shard_day", (-F.col("tag")).alias("tag"))).tag).alias(
                    "greatest_tag"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        visit_days_df = batch_df.selectExpr(
            "client_id",
            "explode(days) AS shard_day",
            "IF(least_tag = greatest_tag, 1, 2) AS sessions",
        )
        self._absences.add_changes(find_long_absences(visit_days_df, self.threshold))

    def alerts(self, as_of_date: date) -> DataFrame:
        """Return the alerts raised up to ``as_of_date``, with each client's return date, if any."""
        return get_due_alerts(self._absences.read(), as_of_date)

    def _choose_threshold(self) -> dict:
        _, threshold = get_current_run(self.warehouse.registry.read())
        return {"threshold": threshold}
