"""Approximate queries that accept a small, bounded error in exchange for a much smaller shuffle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL_COLUMN, SUM_COLUMNS
from lapsewatch.queries.defaults import CAPTURE, PREDICTION_WINDOW, SITE
from lapsewatch.reports import sketches
from lapsewatch.sources.inputs import read_input
from lapsewatch.windows import DayWindow

CAPTURE_DAYS = DayWindow(date(2024, 3, 1), CAPTURE.day)
FEATURE_PERCENTILES = (1, 25, 50, 75, 90, 99)
SCORE_PERCENTILES = (5, 25, 50, 75, 95)


def approx_window_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct client count in the trailing 60-day window of each capture day."""
    return sketches.estimate_trailing_audience(
        read_input(spark, data_dir, "web_sessions"), SITE, CAPTURE_DAYS
    )


def approx_site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the client overlap for each pair of sites, to assess whether they need separate models."""
    return sketches.estimate_site_overlap(
        read_input(spark, data_dir, "web_sessions"), PREDICTION_WINDOW
    )


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as kiosks and bots, that each account for more than 0.1% of all sessions."""
    return sketches.find_heavy_hitters(read_input(spark, data_dir, "web_sessions"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each engagement feature, separately for churned and retained clients."""
    labelled_df = read_input(spark, data_dir, "training_features").withColumn(
        LABEL_COLUMN, F.col(LABEL_COLUMN).cast("int")
    )
    unpivoted_df = labelled_df.unpivot(
        LABEL_COLUMN, list(SUM_COLUMNS), "feature", "value"
    )
    return sketches.estimate_percentiles(
        unpivoted_df, ["feature", LABEL_COLUMN], "value", FEATURE_PERCENTILES
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the published scores for each prediction date."""
    history = read_input(spark, data_dir, "prediction_history")
    return sketches.estimate_percentiles(
        history, ["prediction_date"], "prediction", SCORE_PERCENTILES
    )
