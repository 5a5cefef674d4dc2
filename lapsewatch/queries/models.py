"""Queries on the saved models."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.logistic import ChurnModel
from lapsewatch.operators.registry import load_current_model, get_valid_models
from lapsewatch.reports import models
from lapsewatch.sources.inputs import read_input


def _read_model_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "model_registry"), read_input(
        spark, data_dir, "saved_models"
    )


def model_in_use(spark: SparkSession, data_dir: str) -> ChurnModel:
    """Load the latest valid model from the input tables."""
    _, model = load_current_model(*_read_model_tables(spark, data_dir))
    return model


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy for every valid saved model on the same labelled clients."""
    training_features = read_input(spark, data_dir, "training_features")
    return models.compare_models(
        training_features, get_valid_models(*_read_model_tables(spark, data_dir))
    )


def decision_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix, precision and recall at each probability cutoff."""
    training_features = read_input(spark, data_dir, "training_features")
    return models.compute_cutoff_metrics(
        training_features, model_in_use(spark, data_dir)
    )


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's ROC AUC, overall and by device."""
    training_features = read_input(spark, data_dir, "training_features")
    return models.compute_roc_auc(training_features, model_in_use(spark, data_dir))


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature with the highest contribution to each current client's score."""
    features = read_input(spark, data_dir, "prediction_features")
    return models.explain_scores(features, model_in_use(spark, data_dir))


def model_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current clients' risk bucket transitions from the previous model to the latest."""
    features = read_input(spark, data_dir, "prediction_features")
    return models.compute_model_change_impact(
        features, *_read_model_tables(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and prediction data."""
    training_features = read_input(spark, data_dir, "training_features")
    return models.compute_feature_drift(
        training_features, read_input(spark, data_dir, "prediction_features")
    )
