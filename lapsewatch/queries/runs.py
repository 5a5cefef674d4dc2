"""Queries that run training and prediction end to end on copies of the stored tables."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL_COLUMN
from lapsewatch.functions.literals import with_parameters
from lapsewatch.plans.backfill import backfill_scores
from lapsewatch.plans.catch_up import Retries, catch_up
from lapsewatch.plans.prediction import PredictionRun, score_and_publish
from lapsewatch.plans.reload import reload_history
from lapsewatch.plans.stages import score_training_clients
from lapsewatch.plans.training import TrainingRun
from lapsewatch.queries.defaults import CAPTURE, LAST_FULL_DAY, LAST_PUBLISHED_DAY, SITE
from lapsewatch.sources.inputs import read_input
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import PREDICTION, TRAINING, DayWindow

MODEL_TABLES = ("model_registry", "saved_models")
SCORE_TABLES = ("predictions", "prediction_history")


def weekly_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model, then return the scored training clients with the registered metrics."""
    warehouse = Warehouse.scratch(spark).copy_inputs(data_dir, "model_registry")
    run = TrainingRun(warehouse, CAPTURE).run(
        read_input(spark, data_dir, "web_sessions")
    )
    registry_entry = warehouse.registry.read().where(
        run.run_id.owns_row() & F.col("is_model_valid")
    )
    clients = score_training_clients(run.files).select(
        "client_id", "split_name", LABEL_COLUMN, "prediction"
    )
    return with_parameters(
        clients, registry_entry.select("threshold", "loss", "accuracy").first().asDict()
    )


def daily_prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the day's returning clients, publish, and return the latest scores with this run's rows flagged."""
    warehouse = Warehouse.scratch(spark).copy_inputs(
        data_dir, *MODEL_TABLES, *SCORE_TABLES
    )
    run = PredictionRun(warehouse, CAPTURE).run(
        read_input(spark, data_dir, "web_sessions")
    )
    latest_scores = warehouse.predictions.read().join(
        run.scores().drop("prediction"), "client_id", "left"
    )
    return latest_scores.select(
        "client_id", "prediction", F.col("unique_hash").isNotNull().alias("scored_now")
    )


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored prediction features with the latest valid model and publish the scores."""
    warehouse = Warehouse.scratch(spark).copy_inputs(
        data_dir, *MODEL_TABLES, *SCORE_TABLES
    )
    scores = score_and_publish(
        warehouse, read_input(spark, data_dir, "prediction_features"), CAPTURE.day
    )
    return scores.select(
        "client_id",
        F.lit(CAPTURE.day).alias("prediction_date"),
        "unique_hash",
        "prediction",
    )


def historical_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full reload with 90-day training and 30-day prediction windows, and return both runs' clients."""
    warehouse = Warehouse.scratch(spark).copy_inputs(
        data_dir, "model_registry", "config_writes", *SCORE_TABLES
    )
    capture = replace(CAPTURE, training_days=90, prediction_days=30)
    training_run, prediction_run = reload_history(
        warehouse, read_input(spark, data_dir, "web_sessions"), capture
    )

    def with_unscaled_sessions(scores: DataFrame, mode: str) -> DataFrame:
        unscaled_sessions = (
            warehouse.features[mode].read().select("client_id", "sessions")
        )
        return (
            scores.drop("sessions")
            .join(unscaled_sessions, "client_id")
            .withColumn("run_mode", F.lit(mode))
        )

    clients = with_unscaled_sessions(
        score_training_clients(training_run.files), TRAINING
    ).unionByName(
        with_unscaled_sessions(prediction_run.scores(), PREDICTION),
        allowMissingColumns=True,
    )
    registry_rows = (
        F.lit(warehouse.registry.read().count()).cast("long").alias("registry_rows")
    )
    return clients.select(
        "run_mode",
        "client_id",
        "sessions",
        LABEL_COLUMN,
        "split_name",
        "prediction",
        registry_rows,
    )


def replay_run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on the two weeks after the last published day; return each day's model, attempts and risk counts."""
    warehouse = Warehouse.scratch(spark).copy_inputs(
        data_dir, *MODEL_TABLES, *SCORE_TABLES
    )
    missed_days = DayWindow(
        LAST_PUBLISHED_DAY + timedelta(1), LAST_PUBLISHED_DAY + timedelta(weeks=2)
    )
    sessions = read_input(spark, data_dir, "web_sessions")
    return catch_up(
        warehouse,
        sessions,
        SITE,
        missed_days,
        retries=Retries(times=2, pause=timedelta(seconds=5)),
    )


def backfill_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two weeks of daily scores, using the latest valid model as of each day."""
    warehouse = Warehouse.scratch(spark).copy_inputs(data_dir, *MODEL_TABLES)
    days = DayWindow.ending(LAST_FULL_DAY, 14)
    return backfill_scores(
        warehouse, read_input(spark, data_dir, "web_sessions"), SITE, days
    )
