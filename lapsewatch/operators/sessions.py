"""Aggregate the nested session log to one row per returning client.

Every rollup uses partial aggregation, so each task reduces a high-volume client's sessions to one row before
the shuffle. Filters reference nested fields by path, so schema pruning can skip the rest of ``hits``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import (
    EXTRACT_METRIC_COLUMNS,
    FEATURE_COLUMNS,
    RECENCY_COLUMN,
    SUM_COLUMNS,
)
from lapsewatch.functions.dates import compact_day
from lapsewatch.functions.devices import device_flags, device_key
from lapsewatch.functions.literals import array_literal
from lapsewatch.windows import TRAINING, Capture, DayWindow

# Minimum number of sessions for a returning client. The sessions may all be on the same day.
MIN_RETURNING_SESSIONS = 2


def is_visit() -> Column:
    """Return whether the session was interactive."""
    return F.col("totals.visits") == 1


def has_client_id() -> Column:
    """Return whether the session has a non-null client ID. An empty string is a valid ID."""
    return F.col("client_id").isNotNull()


def is_on_site(site: str | None) -> Column:
    """Return whether any hit has exactly this hostname. A matching session counts in full, including other hosts."""
    return F.lit(True) if site is None else F.array_contains("hits.page.hostname", site)


def is_returning(count_column: str = "sessions") -> Column:
    return F.col(count_column) >= MIN_RETURNING_SESSIONS


def filter_eligible_sessions(
    sessions: DataFrame, site: str | None, window: DayWindow | None = None
) -> DataFrame:
    """Return the sessions that contribute to a site's features. Rows are not deduplicated."""
    eligible_sessions = sessions.where(is_visit() & has_client_id() & is_on_site(site))
    return (
        eligible_sessions
        if window is None
        else eligible_sessions.where(window.holds("shard_day"))
    )


def with_session_measures(sessions: DataFrame) -> DataFrame:
    """Add the per-session measure columns used by :func:`aggregate_measures`.

    A session is a bounce whenever ``totals.bounces`` is non-null, even if it is 0. Events are hits minus
    page views and can be negative if the tracker's totals are inconsistent.
    """
    return sessions.withColumns(
        {
            "sessions": F.lit(1).cast("long"),
            "bounces": F.expr("CAST(totals.bounces IS NOT NULL AS BIGINT)"),
            "events": F.expr(
                "coalesce(totals.hits, 0) - coalesce(totals.page_views, 0)"
            ),
            "session_duration": F.expr("coalesce(totals.time_on_site, 0)"),
            "page_views": F.expr("coalesce(totals.page_views, 0)"),
            "device_key": device_key(
                F.col("shard_day"), F.col("device.device_category")
            ),
            "last_session_date": compact_day(F.col("session_date")),
            "last_visit_day": F.col("shard_day"),
        }
    )


def aggregate_measures(
    measures: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Aggregate measures by ``keys``. The result has the same measure columns, so it can be re-aggregated."""
    sum_aggs = (F.expr(f"sum({name}) AS {name}") for name in SUM_COLUMNS)
    max_aggs = (
        F.expr(f"max({name}) AS {name}")
        for name in ("device_key", "last_session_date", "last_visit_day")
    )
    return measures.groupBy(*keys).agg(*sum_aggs, *max_aggs, *extra_aggs)


def with_device_flags(totals: DataFrame) -> DataFrame:
    """Add flags for the client's latest known device."""
    return totals.withColumns(device_flags(F.col("device_key")))


def aggregate_client_totals(
    eligible_sessions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return totals, device flags and last visit for every client, returning or not. Supports streaming input."""
    return with_device_flags(
        aggregate_measures(with_session_measures(eligible_sessions), [*by, "client_id"])
    )


def returning_clients(
    eligible_sessions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return aggregate_client_totals(eligible_sessions, by).where(is_returning())


def days_since_last_session(window_end: date | Column) -> Column:
    """Return the days from a client's latest valid session date to ``window_end``, or 0 if it has no valid date."""
    return F.coalesce(
        F.datediff(F.lit(window_end), "last_session_date"), F.lit(0)
    ).cast("long")


def select_features(clients: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the client ID, the eight features cast to double, and ``extra_columns``."""
    return clients.selectExpr(
        "client_id",
        *(f"CAST({name} AS DOUBLE)" for name in FEATURE_COLUMNS),
        *extra_columns,
    )


def extract_features(sessions: DataFrame, capture: Capture, mode: str) -> DataFrame:
    """Build a capture's extract: returning clients with totals, flags, session dates and, for training, recency."""
    window = capture.window(mode)
    measures = with_session_measures(
        filter_eligible_sessions(sessions, capture.site, window)
    )
    clients = with_device_flags(
        aggregate_measures(measures, ["client_id"], _collect_session_dates())
    ).where(is_returning())
    recency = (
        [days_since_last_session(window.last).alias(RECENCY_COLUMN)]
        if mode == TRAINING
        else []
    )
    return clients.select(
        "client_id", *EXTRACT_METRIC_COLUMNS, *recency, "session_dates"
    )


def build_prediction_extracts(
    sessions: DataFrame, site: str | None, windows: Sequence[DayWindow]
) -> DataFrame:
    """Build prediction extracts for multiple windows in a single scan, keyed by ``window_end``."""
    clients = aggregate_totals_by_window(sessions, site, windows, with_dates=True)
    return clients.select(
        "window_end", "client_id", *EXTRACT_METRIC_COLUMNS, "session_dates"
    )


def _collect_session_dates() -> Column:
    """Collect only distinct valid dates, which bounds the array size regardless of a client's session count."""
    valid_date = F.when(F.col("last_session_date").isNotNull(), F.col("session_date"))
    return F.sort_array(F.collect_set(valid_date), asc=False).alias("session_dates")


def explode_sessions_by_site(eligible_sessions: DataFrame) -> DataFrame:
    """Explode each session into one row per distinct hit hostname, stored in ``website_url``."""
    hosts = F.array_distinct("hits.page.hostname")
    return eligible_sessions.withColumn("website_url", F.explode(hosts)).where(
        F.col("website_url").isNotNull()
    )


def aggregate_totals_by_window(
    sessions: DataFrame,
    site: str | None,
    windows: Sequence[DayWindow],
    returning_only: bool = True,
    with_dates: bool = False,
) -> DataFrame:
    """Compute :func:`aggregate_client_totals` by ``window_end`` and ``window_days`` in a single scan.

    Windows may overlap, and days covered by the same set of windows form a segment. Sessions are pre-aggregated
    by client and segment; only those partial aggregates are exploded into their windows, after the last shuffle.
    """
    windows = list(dict.fromkeys(windows))
    span = DayWindow(
        min(window.first for window in windows), max(window.last for window in windows)
    )
    windows_by_day = [
        tuple(w for w in windows if w.first <= day <= w.last) for day in span.days()
    ]
    segment_ids = {
        segment: i for i, segment in enumerate(dict.fromkeys(windows_by_day))
    }
    segment_by_day = array_literal(
        [segment_ids[segment] for segment in windows_by_day], "int"
    )
    windows_by_segment = array_literal(
        [
            [{"window_end": str(w.last), "window_days": len(w)} for w in segment]
            for segment in segment_ids
        ],
        "array<struct<window_end: date, window_days: int>>",
    )

    segment = F.get(segment_by_day, F.datediff("shard_day", F.lit(span.first))).alias(
        "stretch"
    )
    all_dates = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("session_dates"))), asc=False
    )
    segment_aggs, window_aggs = (
        ([_collect_session_dates()], [all_dates.alias("session_dates")])
        if with_dates
        else ([], [])
    )
    segment_totals = aggregate_measures(
        with_session_measures(filter_eligible_sessions(sessions, site, span)),
        ["client_id", segment],
        *segment_aggs,
    )
    segment_totals = segment_totals.repartition("client_id")
    if returning_only:
        # Most clients have only one session across all windows, so filter them out before exploding.
        total_sessions = F.sum("sessions").over(Window.partitionBy("client_id"))
        segment_totals = segment_totals.withColumn("overall", total_sessions).where(
            is_returning("overall")
        )
    exploded = segment_totals.select(
        "*", F.inline(F.get(windows_by_segment, "stretch"))
    )
    totals = with_device_flags(
        aggregate_measures(
            exploded, ["client_id", "window_end", "window_days"], *window_aggs
        )
    )
    return totals.where(is_returning()) if returning_only else totals


def count_daily_sessions(eligible_sessions: DataFrame) -> DataFrame:
    """Count ``sessions`` per client and ``shard_day``."""
    return eligible_sessions.groupBy("client_id", "shard_day").agg(
        F.count("*").alias("sessions")
    )


def with_returned_flag(
    clients: DataFrame, sessions: DataFrame, site: str | None, window: DayWindow
) -> DataFrame:
    """Add ``returned``: whether the client has an eligible session in a later ``window``."""
    active_clients = (
        filter_eligible_sessions(sessions, site, window).select("client_id").distinct()
    )
    joined = clients.join(
        active_clients.withColumn("returned", F.lit(True)), "client_id", "left"
    )
    return joined.withColumn("returned", F.col("returned").isNotNull())
