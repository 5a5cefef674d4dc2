"""Batch responses to requests for a client's score, daily statistics or model metrics.

Requests are skewed towards a few clients and days, so they are never shuffled by client or by day alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import RISK_BUCKETS
from lapsewatch.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MILLISECOND,
    dashed_day,
    truncate_time,
    utc_day,
)
from lapsewatch.functions.requests import (
    MODEL_STATISTICS_ROUTE,
    SINGLE_SCORE_ROUTE,
    SCORES_ROUTE,
    STATISTICS_ROUTE,
    is_valid_client_id,
    is_unauthorized,
)
from lapsewatch.operators.joins import GroupValues, find_hot_keys, salted_join
from lapsewatch.operators.registry import model_statistics
from lapsewatch.windows import PREDICTION_HOUR

# Sentinel written to the access log when the client has no score.
MISSING_SCORE = -1.0


def filter_client_requests(requests: DataFrame) -> DataFrame:
    """Return the single-client requests, including duplicates."""
    is_single_client = (
        F.col("route").isin(SINGLE_SCORE_ROUTE, SCORES_ROUTE)
        & F.col("client_id").isNotNull()
    )
    return requests.where(is_single_client).select(
        "request_id", "requested_at", "authorized", "client_id"
    )


def refusal() -> Column:
    """Return the rejection reason for a single-client request, or null if it is accepted."""
    return F.when(is_unauthorized(), "unauthorized").when(
        ~is_valid_client_id(F.col("client_id")), "invalid_id"
    )


def answer_lookups(lookups: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add ``status`` and, if ``found``, the stored ``prediction`` to the output of :func:`filter_client_requests`."""
    scores = predictions.selectExpr("client_id", "prediction", "'found' AS status")
    accepted_df = lookups.where(refusal().isNull())
    hot_keys = find_hot_keys(accepted_df, ["client_id"])
    responses = salted_join(
        accepted_df.distinct(), scores, ["client_id"], ["request_id"], hot=hot_keys
    )
    rejected_df = (
        lookups.withColumn("status", refusal()).where("status IS NOT NULL").distinct()
    )
    return responses.fillna({"status": "not_found"}).unionByName(
        rejected_df, allowMissingColumns=True
    )


def filter_logged_requests(requests: DataFrame) -> DataFrame:
    """Return the accepted single-score requests, which go to the access log, with a millisecond ``tstamp``."""
    is_accepted = F.col("authorized") & is_valid_client_id(F.col("client_id"))
    logged_df = requests.where((F.col("route") == SINGLE_SCORE_ROUTE) & is_accepted)
    return logged_df.withColumn(
        "tstamp", truncate_time(F.col("requested_at"), MICROS_PER_MILLISECOND)
    )


def build_access_log(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build one access log row per client and millisecond, with the score that was served."""
    entries = filter_logged_requests(requests).select("client_id", "tstamp").distinct()
    scores = predictions.selectExpr("client_id", "prediction", "true AS found")
    served_score = (
        F.when(F.col("found"), F.col("prediction"))
        .otherwise(MISSING_SCORE)
        .alias("prediction")
    )
    return salted_join(entries, scores, ["client_id"], ["tstamp"]).select(
        "client_id", "tstamp", served_score
    )


def scores_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Join each logged request to the client's latest score as of the request time, and add the score's age."""
    lookups = (
        filter_logged_requests(requests)
        .select("request_id", "client_id", "requested_at")
        .distinct()
    )
    # A client has at most one history row per day, so this list is bounded by the number of days.
    timelines = history.groupBy("client_id").agg(
        F.collect_list(F.struct("prediction_date", "prediction")).alias("timeline")
    )
    cutoff_date = utc_day(F.col("requested_at"), PREDICTION_HOUR * MICROS_PER_HOUR)
    effective_score = F.array_max(
        F.filter("timeline", lambda score: score.prediction_date <= F.col("newest_due"))
    )
    return (
        salted_join(
            lookups.withColumn("newest_due", cutoff_date),
            timelines,
            ["client_id"],
            ["request_id"],
        )
        .withColumn("score", effective_score)
        .select(
            "request_id",
            "client_id",
            "score.*",
            F.datediff(utc_day(F.col("requested_at")), "score.prediction_date").alias(
                "age_days"
            ),
        )
    )


def with_requested_day(requests: DataFrame) -> DataFrame:
    """Parse ``date_arg`` into ``prediction_date`` and set ``date_problem`` if it is missing or invalid."""
    parsed_df = requests.withColumn("prediction_date", dashed_day(F.col("date_arg")))
    date_error = F.when(F.col("date_arg").isNull(), "missing_date")
    return parsed_df.withColumn(
        "date_problem",
        date_error.when(F.col("prediction_date").isNull(), "invalid_date"),
    )


def answer_statistics(requests: DataFrame, statistics: DataFrame) -> DataFrame:
    """Answer the requests for a day's risk counts from ``statistics``, which has one row per day."""
    stats_requests = requests.where(F.col("route") == STATISTICS_ROUTE).select(
        "request_id", "authorized", "date_arg"
    )
    validated_df = with_requested_day(stats_requests.distinct()).select(
        "request_id",
        F.when(is_unauthorized(), "unauthorized")
        .otherwise(F.col("date_problem"))
        .alias("refusal"),
        F.when(F.col("authorized"), F.col("prediction_date")).alias("prediction_date"),
    )
    daily_stats = statistics.selectExpr(
        "prediction_date", *RISK_BUCKETS, "'ok' AS status"
    )
    responses = GroupValues.of(daily_stats, ["prediction_date"]).attach(
        validated_df, "left"
    )
    return responses.selectExpr(
        "request_id",
        "coalesce(refusal, status, 'empty') AS status",
        "prediction_date",
        *RISK_BUCKETS
    )


def answer_model_statistics(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Answer the requests for the latest valid runs with their days, accuracies and losses, newest first."""
    run = F.struct("row_position", "day_as_str", "accuracy", "loss")
    latest_runs = (
        model_statistics(registry).agg(F.sort_array(F.collect_list(run))).scalar()
    )
    stats_requests = (
        requests.where(F.col("route") == MODEL_STATISTICS_ROUTE)
        .select("request_id", "authorized")
        .distinct()
    )
    return stats_requests.withColumn(
        "runs", F.when(F.col("authorized"), latest_runs)
    ).selectExpr(
        "request_id",
        "IF(authorized, 'ok', 'unauthorized') AS status",
        "runs.day_as_str AS days",
        "runs.accuracy AS accuracies",
        "runs.loss AS losses",
    )
