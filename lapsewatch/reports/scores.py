"""Reports on the published scores.

The history has one row per client and day. Window functions over it therefore partition by client, which
bounds partition size by the number of days. Partitioning by day or device would put a large share of the
table in a single partition.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import RISK_BUCKETS
from lapsewatch.functions.devices import device_segment
from lapsewatch.functions.risk import is_at_risk, risk_bucket
from lapsewatch.operators.joins import GroupValues
from lapsewatch.operators.sessions import filter_eligible_sessions
from lapsewatch.windows import DayWindow

ABSENT = "absent"
CAMPAIGN_SIZE = 100


def _get_run_days(history: DataFrame) -> GroupValues:
    """Return the distinct run days, each with its ``run_number`` and the previous and next run day."""
    date_window = Window.orderBy("prediction_date")
    run_days = history.select("prediction_date").distinct()
    window_cols = {
        "run_number": F.row_number().over(date_window),
        "previous_date": F.lag("prediction_date").over(date_window),
        "next_date": F.lead("prediction_date").over(date_window),
    }
    return GroupValues.of(run_days.withColumns(window_cols), ["prediction_date"])


def count_bucket_transitions(history: DataFrame) -> DataFrame:
    """Count clients by risk state transition between consecutive run days."""
    client_window = Window.partitionBy("client_id").orderBy("prediction_date")
    states = history.withColumn("state", risk_bucket(F.col("prediction"))).select(
        "prediction_date",
        "state",
        F.lag("state").over(client_window).alias("last_state"),
        F.lag("prediction_date").over(client_window).alias("last_seen"),
        F.lead("prediction_date").over(client_window).alias("next_seen"),
    )
    # Each row ends one transition, and starts a transition to ABSENT if the client is missing from the next run.
    to_current = F.expr(
        "struct(prediction_date, previous_date, "
        f"IF(last_seen = previous_date, last_state, '{ABSENT}') AS from_state, state AS to_state)"
    )
    to_absent = F.expr(
        "struct(IF(next_seen = next_date, NULL, next_date) AS prediction_date, "
        f"prediction_date AS previous_date, state AS from_state, '{ABSENT}' AS to_state)"
    )
    transitions = (
        _get_run_days(history)
        .attach(states)
        .select(F.inline(F.array(to_current, to_absent)))
        .dropna()
    )
    return transitions.groupBy(transitions.columns).agg(
        F.count("*").alias("client_count")
    )


def compute_risk_streaks(history: DataFrame) -> DataFrame:
    """Return each client's streaks of consecutive run days in the churning or lost buckets."""
    at_risk = _get_run_days(history).attach(
        history.where(is_at_risk(F.col("prediction")))
    )
    # Gaps and islands: run number minus row number stays constant until a run day is skipped.
    streak_id = F.col("run_number") - F.row_number().over(
        Window.partitionBy("client_id").orderBy("run_number")
    )
    return (
        at_risk.withColumn("spell", streak_id)
        .groupBy("client_id", "spell")
        .agg(
            F.min("prediction_date").alias("first_day"),
            F.max("prediction_date").alias("last_day"),
            F.count("*").cast("int").alias("run_days"),
            F.max("prediction").alias("peak_score"),
            F.bool_or(F.col("next_date").isNull()).alias("is_open"),
        )
        .drop("spell")
    )


def reconcile_scores(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Find clients whose latest score is missing, has no history, does not match the history or is stale."""
    latest_scores = predictions.selectExpr(
        "client_id", "prediction AS latest_score", "true AS has_latest"
    )
    latest_history = history.groupBy("client_id").agg(
        F.max_by("prediction", "prediction_date").alias("history_score"),
        F.max("prediction_date").alias("last_scored_date"),
    )
    last_run_date = F.lit(history.agg(F.max("prediction_date")).first()[0]).cast("date")
    finding = (
        F.when(F.col("has_latest").isNull(), "missing_latest")
        .when(F.col("last_scored_date").isNull(), "no_history")
        .when(~F.col("latest_score").eqNullSafe(F.col("history_score")), "mismatch")
        .when(F.col("last_scored_date") < last_run_date, "stale")
    )
    return (
        latest_scores.join(latest_history, "client_id", "full")
        .select(
            "client_id",
            finding.alias("finding"),
            "latest_score",
            "history_score",
            "last_scored_date",
        )
        .where("finding IS NOT NULL")
    )


def compute_calibration(
    history: DataFrame,
    sessions: DataFrame,
    site: str | None,
    last_day: date,
    horizon_days: int = 7,
) -> DataFrame:
    """Compute the fraction of clients inactive for ``horizon_days``, by prediction date and score bin of width 0.1.

    Only dates whose horizon ends by ``last_day``, the last complete day of the session log, are evaluated.
    """
    eval_end = last_day - timedelta(horizon_days - 1)
    scores = history.where(
        F.col("prediction").between(0, 1) & (F.col("prediction_date") <= eval_end)
    )
    eval_start = scores.agg(F.min("prediction_date")).first()[0] or eval_end
    eligible_sessions = filter_eligible_sessions(
        sessions, site, DayWindow(eval_start, last_day)
    )
    active_days = eligible_sessions.groupBy("client_id").agg(
        F.collect_set(F.unix_date("shard_day")).alias("days")
    )
    horizon_start = F.unix_date("prediction_date")
    has_returned = F.arrays_overlap(
        "days", F.sequence(horizon_start, horizon_start + horizon_days - 1)
    ).eqNullSafe(True)
    return (
        scores.join(active_days, "client_id", "left")
        .groupBy(
            "prediction_date",
            F.expr("CAST(least(floor(10 * prediction), 9) AS INT) AS score_bin"),
        )
        .agg(
            F.count("*").alias("client_count"),
            F.avg("prediction").alias("mean_score"),
            F.count_if(~has_returned).alias("away_clients"),
        )
        .withColumn("away_rate", F.col("away_clients") / F.col("client_count"))
    )


def get_most_engaged_at_risk(
    predictions: DataFrame, features: DataFrame, top_n: int = CAMPAIGN_SIZE
) -> DataFrame:
    """Return the ``top_n`` at-risk clients by page views for each device.

    Spark applies the rank limit in every task before the shuffle, so each window partition receives only
    the top rows from each task.
    """
    at_risk = predictions.where(is_at_risk(F.col("prediction"))).select(
        "client_id", "prediction"
    )
    clients = features.select(
        "client_id", device_segment().alias("device"), "page_views"
    ).fillna(0)
    rank_window = Window.partitionBy("device").orderBy(
        F.desc("page_views"), F.desc("prediction"), "client_id"
    )
    return (
        clients.join(at_risk, "client_id")
        .withColumn("row_position", F.row_number().over(rank_window))
        .where(F.col("row_position") <= top_n)
        .select("device", "row_position", "client_id", "page_views", "prediction")
    )


def profile_segments(features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Aggregate client count, engagement and mean score by device and risk, with subtotals labelled ``all``."""
    scores = predictions.select(
        "client_id", "prediction", risk_bucket(F.col("prediction")).alias("risk")
    )
    clients = features.withColumn("device", device_segment()).join(
        scores, "client_id", "left"
    )
    valid_score = F.when(F.col("risk").isin(*RISK_BUCKETS), F.col("prediction"))
    segment_totals = (
        clients.fillna({"risk": "unscored", "sessions": 0, "page_views": 0})
        .groupBy("device", "risk")
        .agg(
            F.count("*").alias("client_count"),
            F.sum("sessions").alias("sessions"),
            F.sum("page_views").alias("page_views"),
            F.sum(valid_score).alias("score_total"),
            F.count(valid_score).alias("rated"),
        )
    )
    sums = (
        F.sum(name).alias(name) for name in ("client_count", "sessions", "page_views")
    )
    mean_score = F.try_divide(F.sum("score_total"), F.sum("rated")).alias("mean_score")
    return segment_totals.cube("device", "risk").agg(*sums, mean_score).fillna("all")
