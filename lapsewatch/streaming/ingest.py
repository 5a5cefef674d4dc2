"""Streaming jobs that ingest session exports, extract deliveries and computed scores into the warehouse."""

import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import CAPTURE_DAY_COLUMN, RISK_BUCKETS, SUM_COLUMNS
from lapsewatch.functions.risk import nan_to_null
from lapsewatch.operators.captures import capture_totals, filter_by_mode
from lapsewatch.operators.joins import GroupValues, bloom_semi_join, bloom_anti_join
from lapsewatch.operators.keyed import get_latest_per_key
from lapsewatch.operators.statistics import count_risk_buckets
from lapsewatch.session import checkpoint, run_concurrently
from lapsewatch.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    RISK_STATISTICS_SCHEMA,
    TEXT,
    TIMESTAMP,
    each,
    build_schema,
)
from lapsewatch.sources.tables import Table
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.job import BatchId, RunningCounts, StreamJob

CAPTURE_TOTALS_SCHEMA = build_schema(
    build_schema(
        run_mode=TEXT, client_id=TEXT, capture_count=LONG, newest_capture=DATE
    ),
    each(SUM_COLUMNS, DOUBLE),
)

# Each task sorts the sessions it writes, so days with more than this many are salted across multiple tasks.
SESSIONS_PER_PIECE = 200_000


class _BatchSummary(NamedTuple):
    """A batch's per-day salt bucket counts and visit ID flags (``days``) and duplicate visit hashes (``repeated``)."""

    days: GroupValues
    repeated: DataFrame


class SessionIngest(StreamJob):
    """Appends incoming sessions to the daily partitions, keeping the first delivery of each visit.

    Deduplication runs against the table itself, which also covers batch-loaded visits; streaming state would have
    to hold every visit ever seen. Each batch scans the three key columns of the affected partitions and shuffles
    only the existing visits that may match an incoming one.

    Session rows are wide, so candidate duplicates are first identified by hash. Only those are sorted and compared
    by exact key; all other rows are written directly.
    """

    _VISIT = ("visit_id", "client_id", "shard_day")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, "session_ingest")

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        summary = self._census(batch_df)
        new_df = summary.days.attach(self.unseen(batch_df, summary), "left")
        # Salt to avoid skew: Spark cannot split a single shuffle block, and a task's entire input may be from one day.
        salt = F.pmod(F.xxhash64(*self._VISIT, "visit_start"), "pieces")
        salted_df = new_df.withColumn("piece", salt).hint(
            "rebalance", "shard_day", "piece"
        )
        self.warehouse.sessions.without_rebalance().append(salted_df, *batch_id)

    def unseen(
        self, batch_df: DataFrame, summary: _BatchSummary | None = None
    ) -> DataFrame:
        """Return the new sessions to write. Rows without a visit ID are distinct visits and skip deduplication."""
        daily_stats, duplicate_hashes_df = summary or self._census(batch_df)
        hashed_df = self._with_hash(batch_df.where("visit_id IS NOT NULL"))
        existing_df = self._stored_visits(
            hashed_df, daily_stats.where("has_numbered").frame
        )
        candidate_hashes_df = duplicate_hashes_df.union(
            existing_df.select("visit_hash")
        )
        deduplicated_df = self._first_deliveries(
            bloom_semi_join(hashed_df, candidate_hashes_df, ["visit_hash"]), existing_df
        )
        new_df = (
            bloom_anti_join(hashed_df, candidate_hashes_df, ["visit_hash"])
            .union(deduplicated_df)
            .drop("visit_hash")
        )
        return (
            new_df.union(batch_df.where("visit_id IS NULL"))
            if daily_stats.where("has_unnumbered").count()
            else new_df
        )

    def _with_hash(self, sessions_df: DataFrame) -> DataFrame:
        return sessions_df.withColumn(
            "visit_hash", F.when(F.isnotnull("visit_id"), F.xxhash64(*self._VISIT))
        )

    def _census(self, batch_df: DataFrame) -> _BatchSummary:
        """Summarize the batch in a single pass, because Spark does not prune columns when scanning a micro-batch."""
        visit_counts_df = (
            self._with_hash(batch_df).groupBy("shard_day", "visit_hash").count()
        )
        group_columns = F.expr("visit_hash IS NOT NULL AS numbered"), F.expr(
            "IF(count > 1, visit_hash, NULL) AS repeated"
        )
        counts_df = checkpoint(
            visit_counts_df.groupBy("shard_day", *group_columns).agg(
                F.sum("count").alias("sessions")
            )
        )
        daily_stats_df = counts_df.groupBy("shard_day").agg(
            F.expr(f"ceil(sum(sessions) / {SESSIONS_PER_PIECE}) AS pieces"),
            F.expr("any(numbered) AS has_numbered"),
            F.expr("any(NOT numbered) AS has_unnumbered"),
        )
        return _BatchSummary(
            GroupValues.of(daily_stats_df, ["shard_day"]),
            counts_df.selectExpr("repeated AS visit_hash").dropna(),
        )

    def _stored_visits(self, incoming_df: DataFrame, days_df: DataFrame) -> DataFrame:
        """Return the keys and hashes of existing visits whose hash occurs in ``incoming_df``."""
        sessions_table = self.warehouse.sessions
        if not sessions_table.exists():
            return incoming_df.select(*self._VISIT, "visit_hash").limit(0)
        existing_df = self._with_hash(
            sessions_table.read(sessions_table.partitions_of(days_df)).select(
                *self._VISIT
            )
        )
        hashes_df = checkpoint(incoming_df.select("visit_hash").distinct())
        return checkpoint(
            bloom_semi_join(existing_df, hashes_df, ["visit_hash"]).join(
                hashes_df, "visit_hash", "semi"
            )
        )

    def _first_deliveries(
        self, sessions_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        """Return the earliest exported row for each visit in ``sessions_df`` that is not in ``existing_df``."""
        combined_df = sessions_df.unionByName(
            existing_df.withColumn("is_stored", F.lit(True)), allowMissingColumns=True
        )
        # Rebalance because a fully duplicated export makes every scanned row a candidate, too many for a task to sort.
        combined_df = combined_df.hint("rebalance", "visit_hash")
        delivery_rank = F.row_number().over(
            Window.partitionBy(*self._VISIT).orderBy(F.desc("is_stored"), "exported_at")
        )
        # Spark applies this window group limit before the shuffle, so a heavily duplicated visit does not cause skew.
        earliest_df = combined_df.withColumn("delivery", delivery_rank).where(
            "delivery = 1"
        )
        return earliest_df.where("is_stored IS NULL").select(sessions_df.columns)


class DeliveryIngest(StreamJob):
    """Upserts incoming extract rows into the raw tables, keeping the latest ``landed_at`` regardless of arrival order."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, "delivery_ingest")

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        upsert_tasks = (
            partial(
                table.add_changes,
                get_latest_per_key(
                    filter_by_mode(batch_df, mode), table.key, table.newest_by
                ),
            )
            for mode, table in self.warehouse.raw.items()
        )
        run_concurrently(self.warehouse.spark, *upsert_tasks)


class CaptureTotals(StreamJob):
    """Maintains per-client ``totals`` over an initial snapshot of the stored captures and all later deliveries.

    Captures are held in streaming state, so batches do not read any warehouse table. A client's state grows with
    the number of deliveries it appears in, not with its session count.
    """

    output_mode = "update"

    _KEY = ("run_mode", "client_id")
    _CAPTURE = build_schema(
        build_schema(day_of_data_capture=DATE, website_url=TEXT, landed_at=TIMESTAMP),
        each(SUM_COLUMNS, DOUBLE),
    )
    _ROW = build_schema(each(_KEY, TEXT), _CAPTURE)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, "capture_totals")
        self.totals = Table(self.home / "totals", CAPTURE_TOTALS_SCHEMA, self._KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        snapshot_folder = (
            self.home
            / self.home.json_once("first_captures.json", self._copy_stored_captures)[
                "folder"
            ]
        )
        snapshot_df = self.warehouse.spark.readStream.schema(self._ROW).parquet(
            snapshot_folder.path
        )
        incoming_df = stream_df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._ROW)
        )
        captures_agg = F.collect_set(F.struct(*self._CAPTURE.names)).alias("captures")
        return snapshot_df.union(incoming_df).groupBy(*self._KEY).agg(captures_agg)

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        versions_df = batch_df.repartition(*self._KEY).select(
            *self._KEY, F.inline("captures")
        )
        latest_df = get_latest_per_key(
            versions_df, [*self._KEY, CAPTURE_DAY_COLUMN, "website_url"], ["landed_at"]
        )
        self.totals.add_changes(capture_totals(latest_df, self._KEY))

    def _copy_stored_captures(self) -> dict:
        folder_name = f"first_captures_{uuid.uuid4().hex}"
        training_df, prediction_df = (
            table.read().withColumn("run_mode", F.lit(mode)).select(self._ROW.names)
            for mode, table in self.warehouse.raw.items()
        )
        training_df.union(prediction_df).write.parquet((self.home / folder_name).path)
        return {"folder": folder_name}


class ScorePublisher(StreamJob):
    """Upserts incoming scores into the history table and maintains risk counts for each day's latest run.

    Rows are deduplicated in streaming state, so a run's counts can be summed across batches in any order.
    A day's stored counts are replaced only by those of a newer run, or by more complete counts for the same run.
    """

    _RUN = ("prediction_date", "scored_at")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse, "score_publisher")
        self._runs = RunningCounts(
            self.home / "run_counts", RISK_STATISTICS_SCHEMA, self._RUN
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates([*self._RUN, "client_id"])

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        history_table = self.warehouse.history
        scores_df = checkpoint(batch_df)
        history_table.add_changes(
            get_latest_per_key(scores_df, history_table.key, history_table.newest_by)
        )
        self._runs.add(count_risk_buckets(scores_df, self._RUN), batch_id)
        self.warehouse.statistics.upsert(
            self._runs.read(), newest_by=["scored_at", "scored"]
        )

    def summary(self) -> DataFrame:
        """Return the risk counts, ``history_rows`` and ``mean_score`` for each day that has risk counts."""
        history_table = self.warehouse.history
        statistics_df = self.warehouse.statistics.read()
        history_by_date = history_table.read(
            history_table.partitions_of(statistics_df)
        ).groupBy("prediction_date")
        daily_metrics_df = history_by_date.agg(
            F.count("*").alias("history_rows"),
            F.avg(nan_to_null(F.col("prediction"))).alias("mean_score"),
        )
        return daily_metrics_df.join(statistics_df, "prediction_date").select(
            *daily_metrics_df.columns, *RISK_BUCKETS
        )
