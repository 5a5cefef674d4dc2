"""Queries that consolidate captures and label churn."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.columns import LABEL_COLUMN, RECENCY_COLUMN
from lapsewatch.functions.literals import with_parameters
from lapsewatch.operators import labels
from lapsewatch.operators.captures import get_latest_captures, filter_by_mode
from lapsewatch.operators.registry import RunId
from lapsewatch.plans import stages
from lapsewatch.plans.backfill import backfill_labels
from lapsewatch.queries.defaults import CAPTURE, WEEKLY_CAPTURES
from lapsewatch.reports.quality import find_capture_overlaps
from lapsewatch.sources.inputs import read_input
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import PREDICTION, TRAINING


def label_returning_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn labels for the site's returning clients directly from the session log."""
    return labels.label_sessions(read_input(spark, data_dir, "web_sessions"), CAPTURE)


def consolidate_training_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate training captures per client, then store the labelled rows and the run's churn threshold."""
    warehouse = Warehouse.scratch(spark)
    run = warehouse.training_run(RunId.new(CAPTURE.day))
    stages.label_clients(
        warehouse,
        run,
        filter_by_mode(read_input(spark, data_dir, "raw_captures"), TRAINING),
    )
    return with_parameters(warehouse.features[TRAINING].read(), run.load("threshold"))


def consolidate_prediction_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate prediction captures per client and overwrite the prediction features table."""
    warehouse = Warehouse.scratch(spark).copy_inputs(data_dir, "prediction_features")
    captures = filter_by_mode(read_input(spark, data_dir, "raw_captures"), PREDICTION)
    stages.consolidate_clients(
        warehouse, warehouse.prediction_run(CAPTURE.day), captures
    )
    return warehouse.features[PREDICTION].read()


def label_by_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each client's latest training capture, using the mean session gap as the churn threshold."""
    captures = filter_by_mode(read_input(spark, data_dir, "raw_captures"), TRAINING)
    latest_captures = get_latest_captures(captures, ["session_dates", RECENCY_COLUMN])
    clients = labels.with_session_gap(latest_captures).select(
        "client_id", labels.SESSION_GAP_COLUMN, RECENCY_COLUMN
    )
    labelled_clients, _ = labels.label_by_mean(clients, labels.SESSION_GAP_COLUMN)
    return labelled_clients.select(*clients.columns, "threshold", LABEL_COLUMN)


def backfill_weekly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the labelled training sets for nine past weekly runs."""
    sessions = read_input(spark, data_dir, "web_sessions")
    return backfill_labels(Warehouse.scratch(spark), sessions, WEEKLY_CAPTURES).read()


def capture_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose consolidated totals double-count session dates because their captures overlap."""
    return find_capture_overlaps(read_input(spark, data_dir, "raw_captures"))
