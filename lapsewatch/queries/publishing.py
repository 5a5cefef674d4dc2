"""Queries that publish the scores of completed runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.plans import publishing
from lapsewatch.sources.inputs import read_input
from lapsewatch.sources.warehouse import Warehouse


def publish_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending score batches into the latest scores and return each client's score and merge outcome."""
    warehouse = Warehouse.scratch(spark).copy_inputs(data_dir, "predictions")
    existing_clients = warehouse.predictions.read().selectExpr(
        "client_id", "true AS was_stored"
    )
    publishing.merge_latest(warehouse, read_input(spark, data_dir, "score_batches"))
    outcome = F.when(F.col("scored_at").isNull(), "kept").when(
        F.col("was_stored"), "replaced"
    )
    merged_scores = warehouse.predictions.read().join(
        existing_clients, "client_id", "left"
    )
    return merged_scores.select(
        "client_id", "prediction", outcome.otherwise("inserted").alias("outcome")
    )


def publish_prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending score batches into the daily prediction history and return the updated table."""
    warehouse = Warehouse.scratch(spark).copy_inputs(data_dir, "prediction_history")
    publishing.merge_history(warehouse, read_input(spark, data_dir, "score_batches"))
    return warehouse.history.read().drop("scored_at")


def publish_risk_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the risk bucket counts for each day's latest pending score batch."""
    warehouse = Warehouse.scratch(spark)
    publishing.merge_statistics(warehouse, read_input(spark, data_dir, "score_batches"))
    return warehouse.statistics.read().drop("scored_at")


def export_prediction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's scores with page numbers and pagination cursors, and return the exported rows."""
    history = read_input(spark, data_dir, "prediction_history")
    return publishing.export_pages(Warehouse.scratch(spark), history).read()
