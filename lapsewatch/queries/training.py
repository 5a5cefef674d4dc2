"""Queries that fit churn models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL_COLUMN
from lapsewatch.functions.literals import typed_literal
from lapsewatch.operators.captures import filter_by_mode
from lapsewatch.operators.registry import RunId
from lapsewatch.operators.splits import with_split
from lapsewatch.plans import stages
from lapsewatch.plans.site_models import score_per_site, train_per_site
from lapsewatch.queries.defaults import CAPTURE, WEEKLY_CAPTURES
from lapsewatch.reports import experiments
from lapsewatch.sources.inputs import read_input
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.windows import PREDICTION, TRAINING


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled client to the train, validation or test split."""
    return with_split(
        read_input(spark, data_dir, "training_features").select(
            "client_id", LABEL_COLUMN
        )
    )


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate and save the model, then reload it and return each client's score with its split's metrics."""
    run = Warehouse.scratch(spark).training_run(RunId.new(CAPTURE.day))
    stages.scale_training_clients(run, read_input(spark, data_dir, "training_features"))
    metrics_by_split = typed_literal(
        stages.train_model(run), "map<string, struct<loss: double, accuracy: double>>"
    )
    scored_df = stages.score_training_clients(run).withColumn(
        "metrics", metrics_by_split[F.col("split_name")]
    )
    return scored_df.select(
        "client_id", "split_name", LABEL_COLUMN, "prediction", "metrics.*"
    )


def fit_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all labelled clients and return its eight weights and intercept."""
    return experiments.weight_table(read_input(spark, data_dir, "training_features"))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's contribution by refitting the model without it and reporting the loss."""
    return experiments.ablation(read_input(spark, data_dir, "training_features"))


def cross_validate_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled client's out-of-fold churn probability from five-fold cross-validation."""
    return experiments.cross_validate(read_input(spark, data_dir, "training_features"))


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and validation loss and accuracy after each of 50 epochs."""
    return experiments.learning_curve(read_input(spark, data_dir, "training_features"))


def train_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model per site, each with its own threshold and scaler."""
    captures_df = filter_by_mode(read_input(spark, data_dir, "raw_captures"), TRAINING)
    return train_per_site(Warehouse.scratch(spark), captures_df)


def score_site_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model per site, then score each site's current clients with its own saved model."""
    warehouse = Warehouse.scratch(spark)
    captures_df = read_input(spark, data_dir, "raw_captures")
    train_per_site(warehouse, filter_by_mode(captures_df, TRAINING))
    return score_per_site(warehouse, filter_by_mode(captures_df, PREDICTION))


def train_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training window's features to forecast which clients are inactive in the prediction window."""
    return experiments.forecast_returns(
        read_input(spark, data_dir, "web_sessions"), CAPTURE
    )


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's labelled clients with the previous week's model."""
    return experiments.run_walk_forward_validation(
        read_input(spark, data_dir, "web_sessions"), WEEKLY_CAPTURES
    )
