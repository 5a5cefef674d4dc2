"""Queries that serve API requests for scores and statistics in batch."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import lookups, registry
from lapsewatch.operators.paging import answer_pages
from lapsewatch.operators.statistics import count_risk_buckets
from lapsewatch.plans.publishing import log_access, publish_batches
from lapsewatch.plans.serving import serve
from lapsewatch.sources.inputs import read_input
from lapsewatch.sources.warehouse import Warehouse


def request_serving_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending score batches, then serve all requests from the stored tables and log the lookups."""
    warehouse = Warehouse.scratch(spark).copy_inputs(
        data_dir, "predictions", "prediction_history", "model_registry"
    )
    publish_batches(warehouse, read_input(spark, data_dir, "score_batches"))
    return serve(warehouse, read_input(spark, data_dir, "api_requests"))


def serve_client_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve single-client lookup requests from the latest scores."""
    requests = lookups.filter_client_requests(
        read_input(spark, data_dir, "api_requests")
    )
    responses = lookups.answer_lookups(
        requests, read_input(spark, data_dir, "predictions")
    )
    return responses.select("request_id", "client_id", "status", "prediction")


def log_lookup_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid single-score lookups to the access log and return the log."""
    warehouse = Warehouse.scratch(spark)
    requests = read_input(spark, data_dir, "api_requests")
    log_access(warehouse, requests, read_input(spark, data_dir, "predictions"))
    return warehouse.access_log.read().drop("log_day")


def lookups_as_of_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published score and its age as of each logged lookup's request time."""
    requests = read_input(spark, data_dir, "api_requests")
    return lookups.scores_as_of(
        requests, read_input(spark, data_dir, "prediction_history")
    )


def serve_prediction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve paginated requests for a day's scores."""
    requests = read_input(spark, data_dir, "api_requests")
    return answer_pages(requests, read_input(spark, data_dir, "prediction_history"))


def serve_statistics_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for a day's risk bucket counts from the prediction history."""
    statistics = count_risk_buckets(
        read_input(spark, data_dir, "prediction_history"), ["prediction_date"]
    )
    return lookups.answer_statistics(
        read_input(spark, data_dir, "api_requests"), statistics
    )


def serve_model_statistics_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests for the latest models' accuracy and loss from the model registry."""
    requests = read_input(spark, data_dir, "api_requests")
    return lookups.answer_model_statistics(
        requests, read_input(spark, data_dir, "model_registry")
    )


def model_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and loss for the 20 most recent valid training runs."""
    return registry.model_statistics(read_input(spark, data_dir, "model_registry"))


def registry_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's status and duration, and flag the run currently used for prediction."""
    runs = read_input(spark, data_dir, "model_registry")
    return registry.run_status(runs, read_input(spark, data_dir, "saved_models"))
