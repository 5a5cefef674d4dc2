"""Queries that ingest and validate the session log and aggregate it per client."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import EXTRACT_METRIC_COLUMNS
from lapsewatch.operators.registry import RunId, get_window_lengths
from lapsewatch.operators.sessions import (
    filter_eligible_sessions,
    returning_clients,
    explode_sessions_by_site,
)
from lapsewatch.plans.ingest import load_sessions, quarantine_sessions
from lapsewatch.plans.sliding import SlidingWindowTotals
from lapsewatch.plans.stages import export_extract
from lapsewatch.queries.defaults import CAPTURE, PREDICTION_WINDOW, SITE
from lapsewatch.reports import quality
from lapsewatch.sources.inputs import read_input
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import Capture

SECOND_LOAD_START = datetime(2024, 6, 15, tzinfo=UTC)
AUDITED_RUN_TIMESTAMP = datetime(2024, 6, 24, 12, tzinfo=UTC)


def extract_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training window's returning clients, with their recency, as Avro and read them back."""
    run = Warehouse.scratch(spark).training_run(RunId.new(CAPTURE.day))
    return export_extract(
        run, read_input(spark, data_dir, "web_sessions"), CAPTURE
    ).read()


def extract_prediction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prediction window's returning clients as Avro and read them back."""
    run = Warehouse.scratch(spark).prediction_run(CAPTURE.day)
    return export_extract(
        run, read_input(spark, data_dir, "web_sessions"), CAPTURE
    ).read()


def extract_features_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features for every site's returning clients in the prediction window, in a single scan."""
    eligible_sessions = filter_eligible_sessions(
        read_input(spark, data_dir, "web_sessions"), None, PREDICTION_WINDOW
    )
    clients = returning_clients(
        explode_sessions_by_site(eligible_sessions), by=["website_url"]
    )
    return clients.select(
        "website_url", "client_id", *EXTRACT_METRIC_COLUMNS, "last_visit_day"
    )


def analysis_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured training and prediction windows with their session log coverage."""
    capture = Capture(
        CAPTURE.day,
        SITE,
        *get_window_lengths(read_input(spark, data_dir, "config_writes"))
    )
    return quality.compute_window_coverage(
        read_input(spark, data_dir, "web_sessions"), capture
    )


def session_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and clients remaining after each extraction filter, per window."""
    return quality.compute_filter_funnel(
        read_input(spark, data_dir, "web_sessions"), CAPTURE
    )


def slide_feature_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the previous day's totals, advance the window by one day, and list the returning clients that changed."""
    sessions = read_input(spark, data_dir, "web_sessions")
    totals = SlidingWindowTotals(
        Warehouse.scratch(spark).folder / "window_totals", SITE
    )
    totals.rebuild(sessions, PREDICTION_WINDOW.shifted(-1))
    totals.move_to(sessions, PREDICTION_WINDOW)
    return totals.changes()


def load_session_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session log into daily shards in two batches, and return the prediction window's shard sizes."""
    sessions = read_input(spark, data_dir, "web_sessions")
    warehouse = Warehouse.scratch(spark)
    in_second_load = F.col("exported_at") >= SECOND_LOAD_START
    load_sessions(warehouse, sessions.where(~in_second_load), "first")
    load_sessions(warehouse, sessions.where(in_second_load), "second")
    shard_sizes = quality.compute_shard_sizes(
        warehouse.sessions.read(PREDICTION_WINDOW.days()),
        hit_rows=F.coalesce(F.array_size("hits.hit_number"), F.lit(0)),
        second_load_rows=in_second_load,
    )
    return shard_sizes.select(
        "shard_day", "session_rows", "hit_rows", "client_count", "second_load_rows"
    )


def validate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined sessions separately, and count data quality problems by day."""
    validation_table = quarantine_sessions(
        Warehouse.scratch(spark), read_input(spark, data_dir, "web_sessions")
    )
    return quality.count_quality_problems(validation_table.read())


def late_session_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returning clients with late-arriving sessions that a past daily run missed."""
    capture = replace(CAPTURE, day=AUDITED_RUN_TIMESTAMP.date())
    return quality.find_late_corrections(
        read_input(spark, data_dir, "web_sessions"), capture, AUDITED_RUN_TIMESTAMP
    )


def cross_host_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the hits attributed to the site by hostname."""
    return quality.count_hits_by_host(
        read_input(spark, data_dir, "web_sessions"), SITE, PREDICTION_WINDOW
    )
