"""Queries that expose the output of individual pipeline steps on full tables, for tracing how a value is derived."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import (
    CAPTURE_DAY_COLUMN,
    COUNT_COLUMNS,
    EXTRACT_METRIC_COLUMNS,
    DEVICE_FLAG_COLUMNS,
    LABEL_COLUMN,
    RECENCY_COLUMN,
    SUM_COLUMNS,
)
from lapsewatch.functions.literals import with_parameters
from lapsewatch.functions.requests import STATISTICS_ROUTE, is_valid_client_id
from lapsewatch.operators import captures, labels, lookups, scaling, sessions
from lapsewatch.operators.boxcox import fit_lambdas
from lapsewatch.operators.evaluation import evaluate
from lapsewatch.operators.logistic import with_feature_vector
from lapsewatch.operators.paging import build_all_pages
from lapsewatch.operators.statistics import count_risk_buckets
from lapsewatch.plans.publishing import publish_batches
from lapsewatch.plans.serving import read_risk_statistics
from lapsewatch.queries.defaults import CAPTURE, PREDICTION_WINDOW, SITE
from lapsewatch.queries.models import model_in_use
from lapsewatch.sources.inputs import read_input
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import PREDICTION, TRAINING

_VISIT = ("shard_day", "client_id", "visit_id")


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits in the prediction window's shards, with their totals."""
    sessions_df = read_input(spark, data_dir, "web_sessions")
    return sessions_df.where(PREDICTION_WINDOW.holds("shard_day")).select(
        *_VISIT, "totals.*"
    )


def filter_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactive visits."""
    return (
        read_input(spark, data_dir, "web_sessions")
        .where(sessions.is_visit())
        .select(*_VISIT)
    )


def filter_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that have a client ID."""
    return (
        read_input(spark, data_dir, "web_sessions")
        .where(sessions.has_client_id())
        .select(*_VISIT)
    )


def filter_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits with at least one hit on the site."""
    return (
        read_input(spark, data_dir, "web_sessions")
        .where(sessions.is_on_site(SITE))
        .select(*_VISIT)
    )


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events (hits other than page views) in each visit."""
    return sessions.with_session_measures(
        read_input(spark, data_dir, "web_sessions")
    ).select(*_VISIT, "events")


def device_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's device category and its one-hot encoded flags."""
    flagged_df = sessions.with_device_flags(
        sessions.with_session_measures(read_input(spark, data_dir, "web_sessions"))
    )
    return flagged_df.select(*_VISIT, "device.device_category", *DEVICE_FLAG_COLUMNS)


def _load_site_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.aggregate_client_totals(
        sessions.filter_eligible_sessions(
            read_input(spark, data_dir, "web_sessions"), SITE
        )
    )


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's sessions on the site across the full session log."""
    return _load_site_client_totals(spark, data_dir).select("client_id", "sessions")


def bounce_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's bounces on the site across the full session log."""
    return _load_site_client_totals(spark, data_dir).select("client_id", "bounces")


def engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each client's events, duration in seconds and page views on the site across the full session log."""
    return _load_site_client_totals(spark, data_dir).select(
        "client_id", "events", "session_duration", "page_views"
    )


def client_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device flags for each client's latest known device."""
    return _load_site_client_totals(spark, data_dir).select(
        "client_id", *DEVICE_FLAG_COLUMNS
    )


def filter_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients with more than one session on the site."""
    return (
        _load_site_client_totals(spark, data_dir)
        .where(sessions.is_returning())
        .select("client_id", "sessions")
    )


def session_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session dates of each returning client in the prediction window, newest first."""
    extract_df = sessions.extract_features(
        read_input(spark, data_dir, "web_sessions"), CAPTURE, PREDICTION
    )
    return extract_df.select("client_id", "session_dates")


def days_since_last_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency of each returning client in the training window."""
    extract_df = sessions.extract_features(
        read_input(spark, data_dir, "web_sessions"), CAPTURE, TRAINING
    )
    return extract_df.select("client_id", RECENCY_COLUMN)


def stamp_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction extract with the capture date and site that identify it in the raw table."""
    extract_df = sessions.extract_features(
        read_input(spark, data_dir, "web_sessions"), CAPTURE, PREDICTION
    )
    capture_df = captures.with_capture_metadata(extract_df, CAPTURE)
    return capture_df.select(
        "client_id", CAPTURE_DAY_COLUMN, "website_url", *EXTRACT_METRIC_COLUMNS
    )


def _read_training_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.filter_by_mode(
        read_input(spark, data_dir, "raw_captures"), TRAINING
    )


def capture_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each client's metrics across its training captures."""
    return captures.consolidate_captures(
        _read_training_captures(spark, data_dir)
    ).select("client_id", *SUM_COLUMNS)


def latest_capture_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device flags and recency that consolidation takes from each client's latest training capture."""
    return captures.consolidate_captures(
        _read_training_captures(spark, data_dir)
    ).select("client_id", *DEVICE_FLAG_COLUMNS, RECENCY_COLUMN)


def latest_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and site of each client's latest training capture."""
    return captures.get_latest_captures(
        _read_training_captures(spark, data_dir), [CAPTURE_DAY_COLUMN, "website_url"]
    )


def mean_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's mean recency across its training captures."""
    return captures.consolidate_captures(
        _read_training_captures(spark, data_dir)
    ).select("client_id", "mean_recency")


def churn_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn threshold from the training captures."""
    return mean_recency(spark, data_dir).agg(
        labels.mean_days("mean_recency").alias("threshold")
    )


def boxcox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Box-Cox lambda for each count feature on the labelled clients."""
    labelled_df = scaling.get_valid_rows(
        read_input(spark, data_dir, "training_features")
    )
    return fit_lambdas(labelled_df).select("feature", "boxcox_lambda")


def _scale_through_step(
    spark: SparkSession, data_dir: str, last_step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    features_df = scaling.get_valid_rows(
        read_input(spark, data_dir, "prediction_features")
    )
    with_params_df = with_parameters(
        features_df, asdict(model_in_use(spark, data_dir).scaler)
    )
    return scaling.scale(with_params_df, through=last_step).select(
        "client_id", *COUNT_COLUMNS
    )


def shift_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction set's Box-Cox inputs: counts shifted by one to be positive, then log-transformed."""
    features_df = scaling.get_valid_rows(
        read_input(spark, data_dir, "prediction_features")
    )
    return scaling.take_logs(features_df).select("client_id", *COUNT_COLUMNS)


def boxcox_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction set's count features after the Box-Cox transform, using the active scaler's lambdas."""
    return _scale_through_step(spark, data_dir, scaling.boxcox_transform)


def impute_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction set's count features after the zero imputation step."""
    return _scale_through_step(spark, data_dir, scaling.impute_zeros)


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction set's count features after the row-wise L2 normalization step."""
    return _scale_through_step(spark, data_dir, scaling.l2_normalize)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction set's count features after standardization, as passed to the model."""
    return _scale_through_step(spark, data_dir, scaling.standardize)


def log_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction set's log-transformed session durations, as passed to the model."""
    features_df = scaling.get_valid_rows(
        read_input(spark, data_dir, "prediction_features")
    )
    return scaling.take_logs(features_df).select("client_id", "session_duration")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the prediction set's feature vectors, with features in the same order as the model weights."""
    features_df = scaling.get_valid_rows(
        read_input(spark, data_dir, "prediction_features")
    )
    vectors_df = with_feature_vector(
        model_in_use(spark, data_dir).scaler.transform(features_df)
    )
    return vectors_df.select("client_id", vector_to_array("features").alias("features"))


def score_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probabilities for the labelled clients with the active model."""
    labelled_df = scaling.get_valid_rows(
        read_input(spark, data_dir, "training_features")
    )
    return (
        model_in_use(spark, data_dir)
        .score(labelled_df)
        .select("client_id", LABEL_COLUMN, "prediction")
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's loss and accuracy on the labelled clients."""
    return evaluate(score_clients(spark, data_dir))


def risk_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest predictions in each risk bucket."""
    return count_risk_buckets(read_input(spark, data_dir, "predictions"))


def prediction_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending score batches and return the stored risk counts, which reflect each day's latest run."""
    warehouse = Warehouse.scratch(spark).copy_inputs(data_dir, "prediction_history")
    publish_batches(warehouse, read_input(spark, data_dir, "score_batches"))
    return read_risk_statistics(warehouse).drop("scored_at")


def page_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the prediction history, returning each page with its own cursor and the next page's cursor."""
    return build_all_pages(read_input(spark, data_dir, "prediction_history"))


def validate_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the client ID in each single-client request is well-formed."""
    requests_df = lookups.filter_client_requests(
        read_input(spark, data_dir, "api_requests")
    )
    return requests_df.select(
        "request_id",
        "client_id",
        is_valid_client_id(F.col("client_id")).alias("is_valid"),
    )


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date or the validation error for each statistics request."""
    requests_df = read_input(spark, data_dir, "api_requests").where(
        F.col("route") == STATISTICS_ROUTE
    )
    return lookups.with_requested_day(requests_df).select(
        "request_id", "date_arg", "prediction_date", "date_problem"
    )
