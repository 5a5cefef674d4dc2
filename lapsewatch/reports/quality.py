"""Data quality reports on the source data used to build features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import compact_day
from lapsewatch.operators.sessions import (
    filter_eligible_sessions,
    has_client_id,
    is_on_site,
    is_returning,
    is_visit,
    with_session_measures,
)
from lapsewatch.session import checkpoint
from lapsewatch.sources.schemas import SESSIONS_SCHEMA
from lapsewatch.windows import MODES, PREDICTION, Capture, DayWindow

FUNNEL_STEPS = ("all", "in_window", "visit", "identified", "on_site", "returning")


def with_quality_problems(sessions: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing each session's data quality issues that would distort the features."""
    parsed_date = F.col("_day")
    total_cols = (f"totals.{name}" for name in SESSIONS_SCHEMA["totals"].dataType.names)
    checks = {
        "missing_client": ~has_client_id(),
        "bad_date": parsed_date.isNull(),
        "wrong_shard": parsed_date != F.col("shard_day"),
        "negative_total": F.least(*total_cols) < 0,
        "negative_events": F.expr(
            "coalesce(totals.hits, 0) < coalesce(totals.page_views, 0)"
        ),
        "no_hostname": F.array_max("hits.page.hostname").isNull(),
    }
    # array_compact has no codegen support, so filtering on it would first copy each session with all its hits.
    problems = F.array_remove(
        F.array(
            *(
                F.when(condition, name).otherwise("")
                for name, condition in checks.items()
            )
        ),
        "",
    )
    return (
        sessions.withColumn("_day", compact_day(F.col("session_date")))
        .withColumn("problems", problems)
        .drop("_day")
    )


def count_quality_problems(checked_sessions: DataFrame) -> DataFrame:
    """Count sessions by day and quality problem. Sessions with no problems are counted as ``clean``."""
    exploded = checked_sessions.select(
        "shard_day", F.explode_outer("problems").alias("problem")
    ).fillna("clean")
    return exploded.groupBy("shard_day", "problem").agg(
        F.count("*").alias("session_rows")
    )


def compute_shard_sizes(sessions: DataFrame, **metrics: Column) -> DataFrame:
    """Compute ``session_rows``, ``client_count`` and the sum of each expression in ``metrics`` per shard."""
    clients = sessions.groupBy("shard_day", "client_id").agg(
        F.count("*").alias("session_rows"),
        *(F.sum(expr.cast("long")).alias(name) for name, expr in metrics.items()),
    )
    sums = (F.sum(name).alias(name) for name in ("session_rows", *metrics))
    return clients.groupBy("shard_day").agg(
        F.count("client_id").alias("client_count"), *sums
    )


def compute_window_coverage(sessions: DataFrame, capture: Capture) -> DataFrame:
    """Count the session rows and missing days in a capture's training and prediction windows."""
    windows = {mode: capture.window(mode) for mode in MODES}
    date_range = DayWindow(
        min(w.first for w in windows.values()), max(w.last for w in windows.values())
    )
    daily_counts = (
        sessions.where(date_range.holds("shard_day")).groupBy("shard_day").count()
    )
    coverage_structs = (
        F.struct(
            F.lit(mode).alias("run_mode"),
            F.lit(len(window)).alias("window_days"),
            F.lit(window.first).alias("date_from"),
            F.lit(window.last).alias("date_to"),
            F.coalesce(
                F.sum(F.when(window.holds("shard_day"), F.col("count"))), F.lit(0)
            ).alias("session_rows"),
            (len(window) - F.count_if(window.holds("shard_day")))
            .cast("int")
            .alias("missing_days"),
        )
        for mode, window in windows.items()
    )
    return daily_counts.agg(F.array(*coverage_structs).alias("windows")).select(
        F.inline("windows")
    )


def compute_filter_funnel(sessions: DataFrame, capture: Capture) -> DataFrame:
    """Count the sessions and clients remaining after each extraction filter, per window, in a single scan."""
    step_counts = {"all": F.count("*")}
    for mode in MODES:
        combined_filter = F.lit(True)
        filters = (
            capture.window(mode).holds("shard_day"),
            is_visit(),
            has_client_id(),
            is_on_site(capture.site),
        )
        for step, condition in zip(FUNNEL_STEPS[1:], filters):
            combined_filter &= condition
            step_counts[f"{mode}_{step}"] = F.count_if(combined_filter)
    clients = sessions.groupBy("client_id").agg(
        *(expr.alias(name) for name, expr in step_counts.items())
    )
    for mode in MODES:
        on_site_col = f"{mode}_on_site"
        returning_count = F.when(
            is_returning(on_site_col), F.col(on_site_col)
        ).otherwise(0)
        clients = clients.withColumns(
            {f"{mode}_all": F.col("all"), f"{mode}_returning": returning_count}
        )

    step_structs = (
        F.expr(
            f"struct('{mode}' AS run_mode, {step_number} AS step_number, '{step}' AS step_name, "
            f"coalesce(sum({mode}_{step}), 0) AS session_rows, "
            f"count_if({mode}_{step} > 0 AND client_id IS NOT NULL) AS client_count)"
        )
        for mode in MODES
        for step_number, step in enumerate(FUNNEL_STEPS, 1)
    )
    return clients.agg(F.array(*step_structs).alias("steps")).select(F.inline("steps"))


def find_late_corrections(
    sessions: DataFrame, capture: Capture, run_timestamp: datetime
) -> DataFrame:
    """Find returning clients in the prediction window with late-arriving sessions exported after the run."""
    measures = with_session_measures(
        filter_eligible_sessions(sessions, capture.site, capture.window(PREDICTION))
    )
    is_on_time = F.col("exported_at") <= run_timestamp
    clients = measures.groupBy("client_id").agg(
        F.count_if(is_on_time).alias("sessions_then"),
        F.count("*").alias("sessions_now"),
        F.sum(F.when(is_on_time, F.col("page_views")).otherwise(0)).alias(
            "page_views_then"
        ),
        F.sum("page_views").alias("page_views_now"),
    )
    affected_clients = clients.where(
        is_returning("sessions_now") & (F.col("sessions_now") > F.col("sessions_then"))
    )
    return affected_clients.withColumn("was_missed", ~is_returning("sessions_then"))


def find_capture_overlaps(captures: DataFrame) -> DataFrame:
    """Find clients, per mode and site, whose captures overlap on visit days, which consolidation double-counts."""
    group_cols = ["run_mode", "website_url", "client_id"]
    # collect_list is bounded per client: each capture day adds one array, no longer than its window.
    clients = captures.groupBy(group_cols).agg(
        F.count("*").alias("capture_count"),
        F.coalesce(F.sum("sessions"), F.lit(0.0)).alias("summed_sessions"),
        F.expr(
            "sort_array(flatten(collect_list(array_distinct(array_compact(session_dates))))) AS days"
        ),
    )
    return clients.selectExpr(
        *group_cols,
        "capture_count",
        "CAST(size(days) AS BIGINT) AS listed_days",
        "CAST(size(array_distinct(days)) AS BIGINT) AS distinct_days",
        "CAST(size(array_distinct(filter(days, (day, i) -> day = get(days, i + 1)))) AS BIGINT) AS shared_days",
        "summed_sessions",
    ).where("listed_days > distinct_days")


def count_hits_by_host(
    sessions: DataFrame, site: str | None, window: DayWindow
) -> DataFrame:
    """Count hits by their actual hostname for the sessions attributed to ``site``."""
    eligible_sessions = filter_eligible_sessions(sessions, site, window).selectExpr(
        "client_id", "hits.page.hostname AS hosts", "hits.hit_type AS types"
    )
    hits = eligible_sessions.select(
        "*", F.posexplode("hosts").alias("at", "hostname")
    ).where("hostname IS NOT NULL")
    clients = hits.groupBy("hostname", "client_id").agg(
        F.expr("count(*) AS hit_count"),
        F.expr("count_if(types[at] = 'PAGE') AS page_hits"),
        # Sessions have no reliable ID, so count each one at its first hit on the host.
        F.expr("count_if(array_position(hosts, hostname) = at + 1) AS session_count"),
    )
    sums = (
        F.sum(name).alias(name) for name in ("hit_count", "page_hits", "session_count")
    )
    hosts = checkpoint(
        clients.groupBy("hostname").agg(*sums, F.count("*").alias("client_count"))
    )
    return hosts.withColumn(
        "hit_share", F.col("hit_count") / hosts.agg(F.sum("hit_count")).scalar()
    )
