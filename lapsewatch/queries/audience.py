"""Queries on client retention and return behaviour."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.registry import get_current_run
from lapsewatch.queries.defaults import CAPTURE, LAST_FULL_DAY, PREDICTION_WINDOW, SITE
from lapsewatch.reports import audience, churn
from lapsewatch.sources.inputs import read_input


def rank_clients_by_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank returning clients by session count across all sites."""
    return audience.rank_by_sessions(
        read_input(spark, data_dir, "web_sessions"), None, PREDICTION_WINDOW
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort of new clients in each subsequent week."""
    return audience.compute_weekly_retention(
        read_input(spark, data_dir, "web_sessions"), SITE, LAST_FULL_DAY
    )


def return_gap_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a client has not yet returned, by number of days since a visit."""
    return audience.estimate_return_survival(
        read_input(spark, data_dir, "web_sessions"), SITE, LAST_FULL_DAY
    )


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returning client count, threshold and churn count for each supported window length."""
    return audience.compare_window_lengths(
        read_input(spark, data_dir, "web_sessions"), SITE, LAST_FULL_DAY
    )


def label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both churn definitions by counting the clients of each label that later returned."""
    return audience.backtest_labels(
        read_input(spark, data_dir, "web_sessions"), CAPTURE
    )


def daily_churn_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily churn rate and counts of active and churned returning clients at the current threshold."""
    _, threshold = get_current_run(read_input(spark, data_dir, "model_registry"))
    return churn.compute_daily_churn_flow(
        read_input(spark, data_dir, "web_sessions"), SITE, threshold
    )


def churn_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's churn lift and how often it was the last page a churned client viewed."""
    return churn.compute_page_churn(
        read_input(spark, data_dir, "web_sessions"), CAPTURE
    )
