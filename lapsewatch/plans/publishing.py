"""Publish scores to the three serving tables: latest scores, history and risk counts.

Rows are upserted and never deleted. A client missing from a run keeps its previous latest score, and rerunning
a day retains clients that are no longer scored, while the day's risk counts cover only its latest run.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import utc_day
from lapsewatch.operators.lookups import build_access_log
from lapsewatch.operators.paging import with_page_numbers
from lapsewatch.operators.statistics import (
    count_last_run_risk_buckets,
    count_risk_buckets,
)
from lapsewatch.session import checkpoint, run_concurrently
from lapsewatch.sources.runs import RunFolder
from lapsewatch.sources.schemas import (
    DATED_SCORES_SCHEMA,
    INT,
    LONG,
    TEXT,
    build_schema,
)
from lapsewatch.sources.tables import Table
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import DayWindow, get_prediction_due_time

PAGES_SCHEMA = build_schema(
    DATED_SCORES_SCHEMA, page_number=LONG, row_in_page=INT, next_page=TEXT
)


def get_next_run_timestamps(warehouse: Warehouse, date_range: DayWindow) -> list[int]:
    """Return ``scored_at`` for the next run of each day, in epoch microseconds.

    A day's first run uses its scheduled time instead of wall-clock time, so late and on-time runs write the same
    rows. Each rerun adds one microsecond to the previous timestamp to keep runs distinguishable.
    """
    last_scored_at = {}
    if warehouse.statistics.exists():
        risk_counts = warehouse.statistics.read().where(
            date_range.holds("prediction_date") & F.isnotnull("scored_at")
        )
        last_scored_at = dict(
            risk_counts.select("prediction_date", F.unix_micros("scored_at")).collect()
        )
    return [
        max(
            int(get_prediction_due_time(day).timestamp()) * 10**6,
            last_scored_at.get(day, 0) + 1,
        )
        for day in date_range.days()
    ]


def publish_run(
    warehouse: Warehouse,
    run: RunFolder,
    scores: DataFrame,
    day: date,
    backdated: bool = False,
) -> None:
    """Upsert a run's scores over the existing rows. A ``backdated`` run only overwrites scores from older runs.

    Each table is written in a separate stage, so a restart skips the writes that already completed.
    """
    timestamp = run.save_once(
        "scored_at",
        lambda: {"micros": get_next_run_timestamps(warehouse, DayWindow(day, day))[0]},
    )
    run_columns = {
        "prediction_date": F.lit(day),
        "scored_at": F.timestamp_micros(F.lit(timestamp["micros"])),
    }
    writes = {
        "latest": lambda: warehouse.predictions.upsert(
            scores.withColumns(run_columns), ["scored_at"] if backdated else ()
        ),
        "history": lambda: warehouse.history.upsert(
            scores.withColumns(run_columns), partitions=[day]
        ),
        "statistics": lambda: warehouse.statistics.upsert(
            count_risk_buckets(scores).withColumns(run_columns)
        ),
    }
    run_concurrently(
        warehouse.spark,
        *(partial(run.stage, table, write) for table, write in writes.items()),
    )


def publish_batches(warehouse: Warehouse, batches: DataFrame) -> None:
    """Merge complete runs into all three tables, then backfill any missing daily risk counts from the history."""
    merges = (merge_latest, merge_history, merge_statistics)
    run_concurrently(
        warehouse.spark, *(partial(merge, warehouse, batches) for merge in merges)
    )
    days_with_counts = set(
        map(str, warehouse.history.partitions_of(warehouse.statistics.read()))
    )
    if missing_days := warehouse.history.pieces().keys() - days_with_counts:
        warehouse.statistics.upsert(
            count_last_run_risk_buckets(warehouse.history.read(missing_days))
        )


def merge_latest(warehouse: Warehouse, batches: DataFrame) -> None:
    """Upsert scores from completed runs into the latest scores. Handles out-of-order and duplicate input."""
    warehouse.predictions.upsert(batches, newest_by=["scored_at", "prediction_date"])


def merge_history(warehouse: Warehouse, batches: DataFrame) -> None:
    """Upsert scores from completed runs into their daily history partitions."""
    warehouse.history.upsert(batches, newest_by=["scored_at"])


def merge_statistics(warehouse: Warehouse, batches: DataFrame) -> None:
    """Upsert risk counts for each day's latest run. ``batches`` must not contain partial runs."""
    warehouse.statistics.upsert(
        count_last_run_risk_buckets(batches.distinct()), newest_by=["scored_at"]
    )


def export_pages(warehouse: Warehouse, history: DataFrame) -> Table:
    """Write the history as numbered pages, partitioned by day."""
    pages = Table(
        warehouse.folder / "pages",
        PAGES_SCHEMA,
        partition_by="prediction_date",
        sort_by="client_id",
    )
    pages.replace(with_page_numbers(history))
    return pages


def log_access(
    warehouse: Warehouse, requests: DataFrame, predictions: DataFrame
) -> list[date]:
    """Add well-formed single-score lookups to the access log and return the affected partition dates."""
    entries = checkpoint(
        build_access_log(requests, predictions).withColumn(
            "log_day", utc_day(F.col("tstamp"))
        )
    )
    days = warehouse.access_log.partitions_of(entries)
    if days:
        warehouse.access_log.add_changes(entries)
    return days
