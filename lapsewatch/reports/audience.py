"""How a site's clients come back, as evidence for choosing window lengths and a churn definition.

Each report first reduces the log to a few values per client. The windows that follow run over histograms
with one row per day or week, which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL_COLUMN, RECENCY_COLUMN
from lapsewatch.functions.literals import double_literal
from lapsewatch.operators.labels import (
    BY_RECENCY,
    BY_SESSION_GAP,
    SESSION_GAP_COLUMN,
    has_churned,
    mean_days,
    with_session_gap,
)
from lapsewatch.operators.ordering import with_position
from lapsewatch.operators.sessions import (
    filter_eligible_sessions,
    days_since_last_session,
    extract_features,
    is_returning,
    returning_clients,
    aggregate_totals_by_window,
    with_returned_flag,
)
from lapsewatch.session import checkpoint, create_local_dataframe
from lapsewatch.windows import PREDICTION, TRAINING, WINDOW_LENGTHS, Capture, DayWindow


def rank_by_sessions(
    sessions_df: DataFrame, site: str | None, window: DayWindow
) -> DataFrame:
    """Assign each returning client a ``row_position``, ordered by ascending session count, then client ID."""
    clients_df = returning_clients(
        filter_eligible_sessions(sessions_df, site, window)
    ).select("client_id", "sessions")
    return with_position(clients_df, [], ["sessions", "client_id"], "row_position")


def compute_weekly_retention(
    sessions_df: DataFrame, site: str | None, end_date: date
) -> DataFrame:
    """Compute weekly retention rates for cohorts defined by the week each client was first seen."""
    eligible_df = filter_eligible_sessions(sessions_df, site).where(
        F.col("shard_day") <= end_date
    )
    week_start = F.date_sub("shard_day", F.weekday("shard_day"))
    client_weeks_df = eligible_df.groupBy("client_id").agg(
        F.collect_set(week_start).alias("weeks")
    )
    activity_df = (
        client_weeks_df.withColumn("cohort_week", F.array_min("weeks"))
        .select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_clients"))
    )
    cohorts_df = activity_df.withColumn(
        "cohort_size", F.max("active_clients").over(Window.partitionBy("cohort_week"))
    )
    return cohorts_df.withColumn(
        "retention", F.col("active_clients") / F.col("cohort_size")
    )


def estimate_return_survival(
    sessions_df: DataFrame, site: str | None, end_date: date
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for the number of days from one visit date to the next.

    Intervals with no return visit by ``end_date`` are right-censored at that date.
    """
    eligible_df = filter_eligible_sessions(sessions_df, site).where(
        F.col("shard_day") <= end_date
    )
    visit_dates_df = eligible_df.groupBy("client_id").agg(
        F.sort_array(F.collect_set("shard_day")).alias("days")
    )
    intervals_df = visit_dates_df.select(
        "days", F.posexplode("days").alias("at", "day")
    ).select("day", F.get("days", F.col("at") + 1).alias("back"))
    histogram_df = intervals_df.groupBy(
        F.datediff(F.coalesce("back", F.lit(end_date)), "day").alias("length")
    ).agg(F.count("*").alias("waits"), F.count("back").alias("returns"))
    life_table_df = (
        histogram_df.where("length > 0")
        .withColumn("days_away", F.explode(F.sequence(F.lit(1), "length")))
        .groupBy("days_away")
        .agg(
            F.expr("sum(waits) AS waiting"),
            F.expr("sum(IF(length = days_away, returns, 0)) AS returned"),
        )
    )
    conditional_survival = 1 - F.col("returned") / F.col("waiting")
    return life_table_df.withColumn(
        "still_away", F.product(conditional_survival).over(Window.orderBy("days_away"))
    )


def compare_window_lengths(
    sessions_df: DataFrame,
    site: str | None,
    end_date: date,
    lengths: Sequence[int] = WINDOW_LENGTHS,
) -> DataFrame:
    """Compute the churn threshold and total, returning and churned client counts for windows ending on ``end_date``."""
    windows = [DayWindow.ending(end_date, length) for length in lengths]
    totals_df = aggregate_totals_by_window(
        sessions_df, site, windows, returning_only=False
    )
    recency = F.when(is_returning(), days_since_last_session(end_date)).alias(
        RECENCY_COLUMN
    )
    histogram_df = totals_df.groupBy("window_days", recency).agg(
        F.count("*").alias("clients"), F.count_if(is_returning()).alias("returning")
    )
    window_spec = Window.partitionBy("window_days")
    mean_recency = F.try_divide(
        F.sum(F.col(RECENCY_COLUMN) * F.col("returning")).over(window_spec),
        F.sum("returning").over(window_spec),
    )
    stats_df = (
        histogram_df.withColumn("threshold", mean_recency)
        .groupBy("window_days")
        .agg(
            F.sum("clients").alias("client_count"),
            F.sum("returning").alias("returning_clients"),
            F.max("threshold").alias("threshold"),
            F.sum(F.when(has_churned(F.col("threshold")), F.col("returning"))).alias(
                "churned_clients"
            ),
        )
    )
    lengths_df = create_local_dataframe(
        sessions_df.sparkSession,
        [{"window_days": days} for days in lengths],
        "window_days int",
    )
    count_columns = ["client_count", "returning_clients", "churned_clients"]
    return lengths_df.join(stats_df, "window_days", "left").fillna(0, count_columns)


def backtest_labels(sessions_df: DataFrame, capture: Capture) -> DataFrame:
    """Compute the return rate per label in the following window, for both churn definitions."""
    extract_df = with_session_gap(extract_features(sessions_df, capture, TRAINING))
    outcomes_df = with_returned_flag(
        extract_df, sessions_df, capture.site, capture.window(PREDICTION)
    )
    clients_df = checkpoint(
        outcomes_df.select(RECENCY_COLUMN, SESSION_GAP_COLUMN, "returned")
    )
    thresholds_df = clients_df.agg(
        mean_days(RECENCY_COLUMN).alias(BY_RECENCY),
        mean_days(SESSION_GAP_COLUMN).alias(BY_SESSION_GAP),
    )
    method_structs = (
        F.struct(
            F.lit(method).alias("label_method"),
            double_literal(threshold).alias("threshold"),
        )
        for method, threshold in thresholds_df.first().asDict().items()
    )
    return (
        clients_df.select("*", F.inline(F.array(*method_structs)))
        .groupBy(
            "label_method",
            has_churned(F.col("threshold")).cast("int").alias(LABEL_COLUMN),
            "threshold",
        )
        .agg(
            F.count("*").alias("client_count"),
            F.count_if("returned").alias("returned_clients"),
        )
        .withColumn("return_rate", F.col("returned_clients") / F.col("client_count"))
    )
