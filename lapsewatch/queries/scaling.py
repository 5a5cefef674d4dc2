"""Queries that fit and apply the feature scaler."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.boxcox import refine_lambdas
from lapsewatch.operators.registry import RunId
from lapsewatch.operators.scaling import describe_scaler, get_valid_rows
from lapsewatch.plans import stages
from lapsewatch.queries.defaults import CAPTURE
from lapsewatch.sources.inputs import read_input
from lapsewatch.sources.warehouse import Warehouse


def scale_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the training features, then save the scaler and the scaled features."""
    run = Warehouse.scratch(spark).training_run(RunId.new(CAPTURE.day))
    stages.scale_training_clients(run, read_input(spark, data_dir, "training_features"))
    return run.scaled.read().drop("split_name")


def scale_prediction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the prediction features and apply it, for runs that have no saved scaler."""
    run = Warehouse.scratch(spark).prediction_run(CAPTURE.day)
    stages.scale_clients(run, read_input(spark, data_dir, "prediction_features"))
    return run.scaled.read()


def scale_with_training_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the training features, save and reload it, then apply it to the prediction features."""
    warehouse = Warehouse.scratch(spark)
    training_run = warehouse.training_run(RunId.new(CAPTURE.day))
    prediction_run = warehouse.prediction_run(CAPTURE.day)
    scaler = stages.fit_and_save_scaler(
        training_run, read_input(spark, data_dir, "training_features")
    )
    stages.scale_clients(
        prediction_run, read_input(spark, data_dir, "prediction_features"), scaler
    )
    return prediction_run.scaled.read()


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted scaler parameters for each count feature."""
    return describe_scaler(
        get_valid_rows(read_input(spark, data_dir, "training_features"))
    )


def boxcox_lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the maximum-likelihood Box-Cox lambda for each count feature, to five decimal places."""
    lambdas = refine_lambdas(
        get_valid_rows(read_input(spark, data_dir, "training_features"))
    )
    return lambdas.select("feature", "row_count", "boxcox_lambda", "log_likelihood")
