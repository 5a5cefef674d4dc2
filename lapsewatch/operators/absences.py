"""Alerts for returning clients that are inactive for longer than the churn threshold."""

from datetime import date
from math import floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.operators.sessions import is_returning


def with_next_visit(daily_visits: DataFrame) -> DataFrame:
    """Add ``returned_on`` and ``sessions_so_far`` to a DataFrame with one row per client and visit day.

    Each client has at most one row per day, so window partitions stay small even for the most active client.
    """
    window = Window.partitionBy("client_id").orderBy("shard_day")
    return daily_visits.withColumns(
        {
            "returned_on": F.lead("shard_day").over(window),
            "sessions_so_far": F.sum("sessions").over(window),
        }
    )


def find_long_absences(daily_visits: DataFrame, threshold: float) -> DataFrame:
    """Collect each client's ``absences``: inactive periods over ``threshold`` days after a visit as a returning client.

    Each absence has its ``last_visit_day``, the ``alert_day`` on which the threshold is exceeded, and
    ``returned_on``, which is null while the client is still inactive.
    """
    visits = with_next_visit(daily_visits).withColumn(
        "alert_day", F.date_add("shard_day", floor(threshold) + 1)
    )
    exceeds_threshold = F.col("returned_on").isNull() | (
        F.col("returned_on") > F.col("alert_day")
    )
    absence = F.struct(
        F.col("shard_day").alias("last_visit_day"), "alert_day", "returned_on"
    )
    absences = F.collect_list(
        F.when(is_returning("sessions_so_far") & exceeds_threshold, absence)
    )
    return visits.groupBy("client_id").agg(absences.alias("absences"))


def get_due_alerts(absences: DataFrame, today: date) -> DataFrame:
    """Return one row per absence whose ``alert_day`` is on or before ``today``."""
    return absences.select("client_id", F.inline("absences")).where(
        F.col("alert_day") <= today
    )
