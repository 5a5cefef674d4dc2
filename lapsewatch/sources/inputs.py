"""Readers for the read-only input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources import schemas
from lapsewatch.sources.files import Folder

INPUT_SCHEMAS = {
    "web_sessions": schemas.SESSIONS_SCHEMA,
    "landed_extracts": schemas.LANDED_EXTRACTS_SCHEMA,
    "raw_captures": schemas.RAW_CAPTURES_SCHEMA,
    "training_features": schemas.CLIENT_FEATURES_SCHEMAS["training"],
    "prediction_features": schemas.CLIENT_FEATURES_SCHEMAS["prediction"],
    "predictions": schemas.SCORES_SCHEMA,
    "prediction_history": schemas.DATED_SCORES_SCHEMA,
    "score_batches": schemas.RUN_SCORES_SCHEMA,
    "api_requests": schemas.API_REQUESTS_SCHEMA,
    "model_registry": schemas.REGISTRY_SCHEMA,
    "saved_models": schemas.SAVED_MODELS_SCHEMA,
    "config_writes": schemas.SETTINGS_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, so no file is opened before the query runs."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    filename = f"{name}.parquet"
    # Spark can stream a single file only if its path is a glob pattern.
    is_file = Folder(spark, data_dir).has_file(filename)
    return reader.parquet(
        f"{data_dir}/{{{filename}}}" if is_file else f"{data_dir}/{filename}"
    )
