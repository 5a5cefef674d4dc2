"""Queries that stream an input table until all available data is processed, then return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.sessions import has_client_id
from lapsewatch.queries.defaults import LAST_FULL_DAY, PREDICTION_WINDOW, SITE
from lapsewatch.reports.quality import compute_shard_sizes
from lapsewatch.sources.inputs import read_input, stream_input
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.clients import ChurnAlerts, LiveFeatures, LiveScores
from lapsewatch.streaming.ingest import (
    CaptureTotals,
    DeliveryIngest,
    ScorePublisher,
    SessionIngest,
)
from lapsewatch.streaming.traffic import LookupTraffic


def stream_session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and ingest session exports into daily shards, then return the shard sizes."""
    warehouse = Warehouse.scratch(spark)
    SessionIngest(warehouse).catch_up(stream_input(spark, data_dir, "web_sessions"))
    shard_sizes_df = compute_shard_sizes(
        warehouse.sessions.read(), anonymous_rows=~has_client_id()
    )
    return shard_sizes_df.selectExpr(
        "shard_day", "session_rows AS stored_rows", "client_count", "anonymous_rows"
    )


def stream_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the prediction features of returning clients as their sessions arrive."""
    job = LiveFeatures(Warehouse.scratch(spark), SITE, PREDICTION_WINDOW)
    return job.catch_up(stream_input(spark, data_dir, "web_sessions")).features.read()


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore clients as their sessions arrive, instead of waiting for the daily batch run."""
    warehouse = Warehouse.scratch(spark).copy_inputs(
        data_dir, "model_registry", "saved_models"
    )
    job = LiveScores(warehouse, SITE, PREDICTION_WINDOW)
    return job.catch_up(stream_input(spark, data_dir, "web_sessions")).scores()


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a returning client's inactivity exceeds the threshold, and record when it returns."""
    warehouse = Warehouse.scratch(spark).copy_inputs(data_dir, "model_registry")
    job = ChurnAlerts(warehouse, SITE, LAST_FULL_DAY)
    return job.catch_up(stream_input(spark, data_dir, "web_sessions")).alerts(
        LAST_FULL_DAY
    )


def stream_capture_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert extracts into the raw tables as they land, and update each client's totals."""
    warehouse = Warehouse.scratch(spark).copy_inputs(data_dir, "raw_captures")
    extracts_stream = stream_input(spark, data_dir, "landed_extracts")
    totals_table = CaptureTotals(warehouse).catch_up(extracts_stream).totals
    DeliveryIngest(warehouse).catch_up(extracts_stream)
    return totals_table.read()


def stream_score_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incoming scores to the prediction history, and keep the daily risk counts in sync."""
    job = ScorePublisher(
        Warehouse.scratch(spark).copy_inputs(data_dir, "prediction_history")
    )
    return job.catch_up(stream_input(spark, data_dir, "score_batches")).summary()


def stream_lookup_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming lookup requests per hour by status: unauthorized, invalid, not found or found."""
    job = LookupTraffic(
        Warehouse.scratch(spark), read_input(spark, data_dir, "predictions")
    )
    return job.catch_up(stream_input(spark, data_dir, "api_requests")).hourly.read()
