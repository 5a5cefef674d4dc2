"""Churn labels: a client has churned if it has been inactive longer than a threshold learned from all clients.

The label comes from the same window as the features, so it describes the current state and is not a forecast.
Recency determines the label and is therefore never a model input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import CAPTURE_DAY_COLUMN, LABEL_COLUMN, RECENCY_COLUMN
from lapsewatch.errors import SetupError
from lapsewatch.functions.dates import compact_day
from lapsewatch.functions.literals import double_literal
from lapsewatch.operators import captures, sessions
from lapsewatch.operators.joins import GroupValues
from lapsewatch.session import checkpoint
from lapsewatch.windows import TRAINING, Capture

SESSION_GAP_COLUMN = "avg_days_between_sessions"

# The threshold is either the clients' mean recency or their mean gap between session dates.
BY_RECENCY, BY_SESSION_GAP = THRESHOLD_METHODS = ("recency", "session_gap")


def mean_days(days_column: str) -> Column:
    """Return the mean of the non-null values in ``days_column``, the aggregate used for every threshold.

    Summation order can change the last digit of a mean. That would flip the label of clients exactly
    on an integer threshold, so a mean that close to an integer is rounded to it.
    """
    mean = F.avg(days_column)
    return F.when(F.abs(mean - F.rint(mean)) < 1e-10, F.rint(mean)).otherwise(mean)


def compute_churn_threshold(
    clients: DataFrame, days_column: str = RECENCY_COLUMN
) -> float | None:
    """Return the unweighted mean of ``days_column`` across clients, or None if no client has a value."""
    return clients.agg(mean_days(days_column)).first()[0]


def has_churned(threshold: Column) -> Column:
    """Return whether recency exceeds ``threshold``. Equal or null values do not count as churn."""
    return (F.col(RECENCY_COLUMN) > threshold).eqNullSafe(True)


def label_churn(clients: DataFrame, threshold: float | None) -> DataFrame:
    """Add the ``threshold`` and churn label columns."""
    threshold_lit = double_literal(threshold)
    return clients.withColumns(
        {
            "threshold": threshold_lit,
            LABEL_COLUMN: has_churned(threshold_lit).cast("double"),
        }
    )


def label_by_mean(
    clients: DataFrame, days_column: str = RECENCY_COLUMN
) -> tuple[DataFrame, float | None]:
    """Return clients labelled against the mean of ``days_column``, and that mean. Computes ``clients`` once."""
    clients = checkpoint(clients)
    threshold = compute_churn_threshold(clients, days_column)
    return label_churn(clients, threshold), threshold


def label_groups(
    clients: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, GroupValues]:
    """Return clients labelled against their group's mean recency, and the per-group thresholds."""
    clients = checkpoint(clients)
    thresholds = GroupValues.of(
        clients.groupBy(*key).agg(mean_days(RECENCY_COLUMN).alias("threshold")), key
    )
    labelled_df = thresholds.attach(clients).withColumn(
        LABEL_COLUMN, has_churned(F.col("threshold")).cast("double")
    )
    return labelled_df, thresholds


def label_captures(
    training_captures: DataFrame, method: str = BY_RECENCY
) -> tuple[DataFrame, float | None]:
    """Return consolidated clients labelled by their latest recency, and the threshold computed by ``method``."""
    return label_by_mean(*prepare_clients_for_labelling(training_captures, method))


def prepare_clients_for_labelling(
    training_captures: DataFrame, method: str
) -> tuple[DataFrame, str]:
    """Return the consolidated clients and the name of the column that ``method`` averages for the threshold."""
    if method == BY_RECENCY:
        return captures.consolidate_captures(training_captures), "mean_recency"
    if method == BY_SESSION_GAP:
        clients = with_session_gap(
            captures.consolidate_captures(training_captures, "session_dates")
        )
        return clients.drop("session_dates"), SESSION_GAP_COLUMN
    raise SetupError(
        f"the threshold method must be one of {THRESHOLD_METHODS}, not {method!r}"
    )


def label_sessions(session_log: DataFrame, capture: Capture) -> DataFrame:
    """Compute features, recency, threshold and label for the returning clients in a capture's training window."""
    window = capture.window(TRAINING)
    clients = sessions.returning_clients(
        sessions.filter_eligible_sessions(session_log, capture.site, window)
    )
    clients = clients.withColumn(
        RECENCY_COLUMN, sessions.days_since_last_session(window.last).cast("double")
    )
    labelled_df, _ = label_by_mean(sessions.select_features(clients, RECENCY_COLUMN))
    return labelled_df


def label_many_captures(session_log: DataFrame, runs: Sequence[Capture]) -> DataFrame:
    """Compute :func:`label_sessions` in a single scan for captures that differ only in their day."""
    if len({(run.site, run.training_days, run.prediction_days) for run in runs}) != 1:
        raise SetupError(
            "give at least one capture, all with the same site and window lengths"
        )
    totals = sessions.aggregate_totals_by_window(
        session_log, runs[0].site, [run.window(TRAINING) for run in runs]
    )
    clients = totals.withColumns(
        {
            CAPTURE_DAY_COLUMN: F.date_add("window_end", runs[0].prediction_days + 1),
            RECENCY_COLUMN: sessions.days_since_last_session(F.col("window_end")).cast(
                "double"
            ),
        }
    )
    labelled_df, _ = label_groups(
        sessions.select_features(clients, CAPTURE_DAY_COLUMN, RECENCY_COLUMN),
        [CAPTURE_DAY_COLUMN],
    )
    return labelled_df


def with_session_gap(clients: DataFrame) -> DataFrame:
    """Add the mean gap between the distinct valid dates in ``session_dates``; null if there are fewer than two."""
    valid_dates = F.array_distinct(
        F.array_compact(F.transform("session_dates", compact_day))
    )
    mean_gap = F.try_divide(
        F.datediff(F.array_max("_days"), F.array_min("_days")),
        F.array_size("_days") - 1,
    )
    return (
        clients.withColumn("_days", valid_dates)
        .withColumn(SESSION_GAP_COLUMN, mean_gap)
        .drop("_days")
    )
