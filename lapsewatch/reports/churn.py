"""Daily and per-page churn reports for a site's returning clients."""

from math import floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL_COLUMN
from lapsewatch.functions.literals import double_literal
from lapsewatch.operators.absences import with_next_visit
from lapsewatch.operators.joins import salted_join
from lapsewatch.operators.labels import label_sessions
from lapsewatch.operators.sessions import (
    MIN_RETURNING_SESSIONS,
    filter_eligible_sessions,
    is_returning,
    count_daily_sessions,
)
from lapsewatch.session import checkpoint
from lapsewatch.windows import TRAINING, Capture

_TRANSITION_COLUMNS = ("newly_retained", "newly_churned", "won_back")
# Exceeds the number of days between any two dates. Used for larger or NaN thresholds, which are never exceeded.
_NEVER_SENTINEL = 4_000_000


def compute_daily_churn_flow(
    sessions_df: DataFrame, site: str | None, threshold: float
) -> DataFrame:
    """Count active and churned returning clients, and their state transitions, for each day of the session log.

    A client is churned while its last visit is more than ``threshold`` days ago. To avoid cross joining clients
    with dates, each visit date emits up to three transitions, and running sums by date give the two state counts.
    """
    days_to_churn = (
        floor(max(threshold, -1)) + 1
        if threshold < _NEVER_SENTINEL
        else _NEVER_SENTINEL
    )
    visits_df = with_next_visit(
        count_daily_sessions(filter_eligible_sessions(sessions_df, site))
    ).where(is_returning("sessions_so_far"))
    is_newly_retained = (
        F.col("sessions_so_far") - F.col("sessions") < MIN_RETURNING_SESSIONS
    )
    churn_date = F.date_add("shard_day", days_to_churn)
    churns_after_visit = F.coalesce(F.col("returned_on") > churn_date, F.lit(True))
    # With a negative threshold, a client churns permanently on the day it becomes a returning client.
    transition_dates = F.array(
        F.when(is_newly_retained, F.col("shard_day")),
        F.when(churns_after_visit if days_to_churn else is_newly_retained, churn_date),
        F.when(churns_after_visit & F.lit(days_to_churn > 0), F.col("returned_on")),
    )
    transitions_df = (
        visits_df.select(F.posexplode(transition_dates).alias("change", "flow_day"))
        .groupBy("flow_day")
        .agg(
            *(
                F.count_if(F.col("change") == index).alias(name)
                for index, name in enumerate(_TRANSITION_COLUMNS)
            )
        )
    )
    date_range_df = sessions_df.agg(
        F.sequence(F.min("shard_day"), F.max("shard_day")).alias("days")
    )
    flow_df = (
        date_range_df.select(F.explode("days").alias("flow_day"))
        .join(transitions_df, "flow_day", "left")
        .fillna(0)
    )

    # An unpartitioned window is safe here because there is only one row per day.
    running_window = Window.orderBy("flow_day")
    churned_count = F.sum(F.col("newly_churned") - F.col("won_back")).over(
        running_window
    )
    state_counts = {
        "active_clients": F.sum("newly_retained").over(running_window) - churned_count,
        "churned_clients": churned_count,
    }
    churn_rate = F.try_divide(
        "newly_churned", F.lag("active_clients").over(running_window)
    ).alias("churn_rate")
    return flow_df.withColumns(state_counts).select(
        "flow_day", *state_counts, *_TRANSITION_COLUMNS, churn_rate
    )


def compute_page_churn(sessions_df: DataFrame, capture: Capture) -> DataFrame:
    """Count the labelled clients who viewed each page, those who viewed it last, and the churned clients in each group.

    ``churn_lift`` is the churn rate of the page's readers divided by the churn rate of all labelled clients.
    """
    labels_df = label_sessions(sessions_df, capture).select(
        "client_id", (F.col(LABEL_COLUMN) == 1).alias("gone")
    )
    baseline_churn_rate = labels_df.agg(F.avg(F.col("gone").cast("double"))).first()[0]

    # Zip the four required fields instead of exploding the hits, so the scan can prune the other nested fields.
    hit_fields = F.arrays_zip(
        "hits.hit_number", "hits.hit_type", "hits.page.hostname", "hits.page.page_path"
    )
    hits_df = filter_eligible_sessions(
        sessions_df, capture.site, capture.window(TRAINING)
    ).select(
        "client_id",
        "shard_day",
        "visit_start",
        F.inline(hit_fields).alias("hit_number", "hit_type", "hostname", "page_path"),
    )
    is_on_site = (
        F.lit(True) if capture.site is None else F.col("hostname") == capture.site
    )
    client_pages_df = checkpoint(
        hits_df.where(
            is_on_site & (F.col("hit_type") == "PAGE") & F.isnotnull("page_path")
        )
        .groupBy("client_id", "page_path")
        .agg(
            F.max(F.struct("shard_day", "visit_start", "hit_number")).alias("last_view")
        )
    )
    readers_df = salted_join(
        client_pages_df.drop("last_view"),
        labels_df,
        ["client_id"],
        ["page_path"],
        "inner",
    )
    last_page = F.max(F.struct("last_view", "page_path")).page_path.alias("page_path")
    last_pages_df = (
        client_pages_df.groupBy("client_id").agg(last_page).join(labels_df, "client_id")
    )
    combined_df = readers_df.withColumn("is_last", F.lit(False)).unionByName(
        last_pages_df.withColumn("is_last", F.lit(True))
    )
    page_stats_df = combined_df.groupBy("page_path").agg(
        F.expr("count_if(NOT is_last) AS readers"),
        F.expr("count_if(NOT is_last AND gone) AS churned_readers"),
        F.expr("count_if(is_last) AS last_readers"),
        F.expr("count_if(is_last AND gone) AS churned_last_readers"),
    )
    lift = F.try_divide(
        F.col("churned_readers") / F.col("readers"), double_literal(baseline_churn_rate)
    )
    return page_stats_df.select(
        *page_stats_df.columns[:3], lift.alias("churn_lift"), *page_stats_df.columns[3:]
    )
