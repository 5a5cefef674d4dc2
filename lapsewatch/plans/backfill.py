"""Backfill runs for multiple days. Their windows overlap, so they share a single scan of the session log."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import (
    CAPTURE_DAY_COLUMN,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    RECENCY_COLUMN,
)
from lapsewatch.functions.literals import array_literal
from lapsewatch.operators.labels import label_many_captures
from lapsewatch.operators.logistic import score
from lapsewatch.operators.registry import get_models_by_day
from lapsewatch.operators.scaling import get_valid_rows
from lapsewatch.operators.sessions import select_features, aggregate_totals_by_window
from lapsewatch.operators.statistics import count_risk_buckets
from lapsewatch.plans.publishing import get_next_run_timestamps
from lapsewatch.session import checkpoint, run_concurrently
from lapsewatch.sources.schemas import CLIENT_SCHEMA, DATE, DOUBLE, each, build_schema
from lapsewatch.sources.tables import Table
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import DEFAULT_WINDOW_DAYS, PREDICTION, Capture, DayWindow

logger = logging.getLogger(__name__)

LABELLED_SETS_SCHEMA = build_schema(
    build_schema(day_of_data_capture=DATE),
    CLIENT_SCHEMA,
    each((*FEATURE_COLUMNS, RECENCY_COLUMN, "threshold", LABEL_COLUMN), DOUBLE),
)


def backfill_labels(
    warehouse: Warehouse, sessions: DataFrame, captures: Sequence[Capture]
) -> Table:
    """Write each capture's labelled training set, overwriting only the partitions for those capture days."""
    table = Table(
        warehouse.folder / "labelled_sets",
        LABELLED_SETS_SCHEMA,
        partition_by=CAPTURE_DAY_COLUMN,
    )
    table.replace_partitions(
        label_many_captures(sessions, captures), [capture.day for capture in captures]
    )
    return table


def backfill_scores(
    warehouse: Warehouse,
    sessions: DataFrame,
    site: str | None,
    date_range: DayWindow,
    prediction_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Score each day's window with the model that was valid at the time, and return the scores.

    Upserts the history and risk counts, but not the latest scores table, which may hold newer scores.
    Days with no valid model yet are skipped.
    """
    models = get_models_by_day(
        warehouse.registry.read(), warehouse.saved_models.read(), date_range
    )
    if num_skipped := len(date_range) - models.count():
        logger.warning(
            "%d of the %d days are not scored, because no model was valid by then",
            num_skipped,
            len(date_range),
        )
    windows = [
        Capture(day, site, prediction_days=prediction_days).window(PREDICTION)
        for day in date_range.days()
    ]
    clients = aggregate_totals_by_window(sessions, site, windows)
    features = select_features(
        clients.withColumn("prediction_date", F.date_add("window_end", 1)),
        "prediction_date",
    )
    # Checkpoint before scoring: fusing it with the aggregation generates too much code for the JVM to compile.
    scored = score(models.attach(checkpoint(get_valid_rows(features))))
    scores = scored.select("prediction_date", "client_id", "unique_hash", "prediction")

    run_days = models.frame.select("prediction_date")
    counts = run_days.join(
        count_risk_buckets(scores, ["prediction_date"]), "prediction_date", "left"
    ).fillna(0)
    run_timestamps = array_literal(
        get_next_run_timestamps(warehouse, date_range), "long"
    )
    scored_at = F.timestamp_micros(
        F.get(run_timestamps, F.datediff("prediction_date", F.lit(date_range.first)))
    )
    # Scores are already partitioned by client, with at most one row per client per day, so session skew has no effect.
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.history.upsert_spread(
            scores.withColumn("scored_at", scored_at), date_range.days()
        ),
        lambda: warehouse.statistics.upsert(counts.withColumn("scored_at", scored_at)),
    )
    return scores
