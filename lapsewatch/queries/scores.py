"""Queries on the published scores."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.queries.defaults import LAST_FULL_DAY, SITE
from lapsewatch.reports import scores
from lapsewatch.sources.inputs import read_input


def risk_bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client transitions between risk buckets across consecutive run days."""
    return scores.count_bucket_transitions(
        read_input(spark, data_dir, "prediction_history")
    )


def at_risk_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's streaks of consecutive run days in the churning or lost buckets."""
    return scores.compute_risk_streaks(
        read_input(spark, data_dir, "prediction_history")
    )


def reconcile_prediction_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest scores against the history and report stale, missing or mismatched records."""
    predictions = read_input(spark, data_dir, "predictions")
    return scores.reconcile_scores(
        predictions, read_input(spark, data_dir, "prediction_history")
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published churn probabilities with the observed inactivity rate over the following week."""
    history = read_input(spark, data_dir, "prediction_history")
    return scores.compute_calibration(
        history, read_input(spark, data_dir, "web_sessions"), SITE, LAST_FULL_DAY
    )


def top_at_risk_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most engaged at-risk clients per device, for a win-back campaign."""
    predictions = read_input(spark, data_dir, "predictions")
    return scores.get_most_engaged_at_risk(
        predictions, read_input(spark, data_dir, "prediction_features")
    )


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current clients by device and risk bucket, with subtotals."""
    features = read_input(spark, data_dir, "prediction_features")
    return scores.profile_segments(features, read_input(spark, data_dir, "predictions"))
