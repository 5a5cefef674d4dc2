"""Catch up on weekly training runs and daily prediction runs missed during an outage."""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cache, partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import RISK_BUCKETS
from lapsewatch.errors import LapsewatchError, NoValidModelError
from lapsewatch.operators.registry import RunId
from lapsewatch.operators.sessions import build_prediction_extracts
from lapsewatch.plans.prediction import PredictionRun, find_completed_run
from lapsewatch.plans.training import TrainingRun
from lapsewatch.session import create_local_dataframe, stored
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import DEFAULT_WINDOW_DAYS, PREDICTION, Capture, DayWindow

logger = logging.getLogger(__name__)

# Training is scheduled for Sundays at 00:00 UTC. Uses ``date.weekday`` numbering.
TRAINING_WEEKDAY = 6


@dataclass(frozen=True)
class Retries:
    """The maximum number of retries for a failed job and the delay between attempts."""

    times: int = 16
    pause: timedelta = timedelta(minutes=30)

    def run(self, job: Callable[[], object]) -> int:
        """Run ``job`` with retries and return the number of attempts. A ``LapsewatchError`` is not retried."""
        for attempt in count(1):
            try:
                job()
                return attempt
            except Exception as error:
                if isinstance(error, LapsewatchError) or attempt > self.times:
                    raise
                logger.warning(
                    "attempt %d failed, trying again in %s: %s",
                    attempt,
                    self.pause,
                    error,
                )
                time.sleep(self.pause.total_seconds())


def catch_up(
    warehouse: Warehouse,
    sessions: DataFrame,
    site: str | None,
    date_range: DayWindow,
    training_days: int = DEFAULT_WINDOW_DAYS,
    prediction_days: int = DEFAULT_WINDOW_DAYS,
    retries: Retries = Retries(),
) -> DataFrame:
    """Execute the missed runs in ``date_range``, leaving the warehouse as if they had run on schedule.

    Each Sunday without a valid training run starts with one, and each day without a completed prediction run
    gets a full run. A week's prediction extracts share a single scan of the log. Returns one row per day with
    the model used, job attempt counts and risk counts. Days with no valid model yet are skipped. Catching up
    on the same days is idempotent.
    """
    records = []
    for week in _split_into_weeks(date_range):
        captures = [
            Capture(day, site, training_days, prediction_days) for day in week.days()
        ]
        extracts = cache(partial(_extract_all, sessions, captures))
        for capture in captures:
            record = {
                "prediction_date": capture.day,
                "training_attempts": 0,
                "prediction_attempts": 0,
            }
            if _is_training_due(warehouse, capture):
                record["training_attempts"] = retries.run(
                    partial(_train, warehouse, sessions, capture)
                )
            if not find_completed_run(warehouse, capture):
                record["prediction_attempts"] = retries.run(
                    partial(_run_prediction, warehouse, extracts, capture)
                )
            run = find_completed_run(warehouse, capture)
            records.append(record | (run.load("model") if run else {}))

    attempt_columns = ["training_attempts", "prediction_attempts"]
    schema = "prediction_date date, {} int, {} int, day_as_str string, unique_hash string".format(
        *attempt_columns
    )
    summary = create_local_dataframe(warehouse.spark, records, schema).join(
        warehouse.statistics.read(), "prediction_date", "left"
    )
    return summary.selectExpr(
        "prediction_date",
        *attempt_columns,
        "day_as_str AS model_day",
        "unique_hash",
        "scored",
        *RISK_BUCKETS,
    )


def _split_into_weeks(date_range: DayWindow) -> Iterator[DayWindow]:
    """Split ``date_range`` into windows, starting a new one on each training day."""
    starts = [
        day
        for day in date_range.days()
        if day == date_range.first or day.weekday() == TRAINING_WEEKDAY
    ]
    ends = [start - timedelta(1) for start in starts[1:]] + [date_range.last]
    return map(DayWindow, starts, ends)


def _is_training_due(warehouse: Warehouse, capture: Capture) -> bool:
    if capture.day.weekday() != TRAINING_WEEKDAY:
        return False
    valid_runs = warehouse.registry.read().where("is_model_valid")
    return valid_runs.where(valid_runs.day_as_str == capture.day.isoformat()).isEmpty()


def _train(warehouse: Warehouse, sessions: DataFrame, capture: Capture) -> None:
    # Derive the ID from the capture so that retries resume this run instead of creating a new one.
    run_id = RunId(
        capture.day.isoformat(), hashlib.sha256(repr(capture).encode()).hexdigest()[:20]
    )
    scheduled_at = datetime.combine(capture.day, datetime.min.time(), UTC)
    TrainingRun(warehouse, capture, run_id, as_of=scheduled_at).run(sessions)


def _extract_all(sessions: DataFrame, captures: list[Capture]) -> DataFrame:
    windows = [capture.window(PREDICTION) for capture in captures]
    # Sorted files enable data skipping when each day's run filters on its own window.
    return stored(
        build_prediction_extracts(
            sessions, captures[0].site, windows
        ).sortWithinPartitions("window_end")
    )


def _run_prediction(
    warehouse: Warehouse, extracts: Callable[[], DataFrame], capture: Capture
) -> None:
    window_filter = F.col("window_end") == capture.window(PREDICTION).last
    try:
        PredictionRun(warehouse, capture, backdated=True).run_on_extract(
            lambda: extracts().where(window_filter)
        )
    except NoValidModelError as error:
        logger.warning("%s is not scored: %s", capture.day, error)
