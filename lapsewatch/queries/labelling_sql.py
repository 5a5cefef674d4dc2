"""DuckDB reference SQL for the labelling queries."""

from lapsewatch.queries.common_sql import (
    ELIGIBLE_SESSIONS,
    FEATURES,
    LATEST_CAPTURE_WINDOW_SPEC,
    TRAINING_CLIENTS,
    render_for_each,
    parse_date,
    returning,
)

_AS_DOUBLES = render_for_each(
    "{name}::DOUBLE AS {name}", (*FEATURES, "days_since_last_session")
)
_CHURNED = "coalesce(days_since_last_session > threshold, false)::DOUBLE AS churned"


def consolidated(mode: str) -> str:
    sums = render_for_each(
        "sum({name}) OVER (PARTITION BY client_id) AS {name}", FEATURES[:5]
    )
    return f"""(
        SELECT client_id, {sums}, is_desktop, is_mobile, is_tablet, days_since_last_session,
               avg(days_since_last_session) OVER (PARTITION BY client_id) AS mean_recency
        FROM raw_captures WHERE run_mode = '{mode}' QUALIFY row_number() OVER ({LATEST_CAPTURE_WINDOW_SPEC}) = 1)"""


def with_session_gap(clients: str) -> str:
    return f"""(
        SELECT *, (list_max(days) - list_min(days)) / nullif(len(days) - 1, 0) AS avg_days_between_sessions
        FROM (SELECT *, list_distinct([{parse_date("text")} FOR text IN session_dates]) AS days FROM {clients}))"""


LABELLED_RETURNING_CLIENTS = f"""
SELECT client_id, {_AS_DOUBLES}, threshold, {_CHURNED}
FROM (SELECT *, avg(days_since_last_session) OVER () AS threshold FROM {TRAINING_CLIENTS})
"""

CONSOLIDATED_TRAINING_CLIENTS = f"""
SELECT client_id, {", ".join(FEATURES)}, {_CHURNED}, threshold
FROM (SELECT *, avg(mean_recency) OVER () AS threshold FROM {consolidated("training")})
"""

CONSOLIDATED_PREDICTION_CLIENTS = (
    f"SELECT client_id, {', '.join(FEATURES)} FROM {consolidated('prediction')}"
)

SESSION_GAP_LABELS = f"""
WITH newest AS (
    FROM raw_captures WHERE run_mode = 'training' QUALIFY row_number() OVER ({LATEST_CAPTURE_WINDOW_SPEC}) = 1)
SELECT client_id, avg_days_between_sessions, days_since_last_session, threshold, {_CHURNED}
FROM (SELECT *, avg(avg_days_between_sessions) OVER () AS threshold FROM {with_session_gap("newest")})
"""

WEEKLY_LABELLED_SETS = f"""
WITH sundays AS (SELECT DATE '2024-05-05' + 7 * week::INT AS day_of_data_capture FROM range(9) t(week)),
windowed AS (
    FROM sundays JOIN {ELIGIBLE_SESSIONS} ON shard_day BETWEEN day_of_data_capture - 120 AND day_of_data_capture - 61),
clients AS (
    SELECT *, coalesce(day_of_data_capture - 61 - newest_date, 0) AS days_since_last_session
    FROM {returning("windowed", "day_of_data_capture")})
SELECT day_of_data_capture, client_id, {_AS_DOUBLES}, threshold, {_CHURNED}
FROM (SELECT *, avg(days_since_last_session) OVER (PARTITION BY day_of_data_capture) AS threshold FROM clients)
"""

CAPTURE_OVERLAPS = """
WITH sightings AS (
    SELECT run_mode, website_url, client_id, day, count(*) AS captures
    FROM (SELECT *, unnest(list_distinct(session_dates)) AS day FROM raw_captures) GROUP BY ALL),
days AS (
    SELECT run_mode, website_url, client_id, sum(captures)::BIGINT AS listed_days, count(*) AS distinct_days,
           count(*) FILTER (captures > 1) AS shared_days
    FROM sightings GROUP BY ALL),
captures AS (
    SELECT run_mode, website_url, client_id, count(*) AS capture_count,
           coalesce(sum(sessions), 0) AS summed_sessions
    FROM raw_captures GROUP BY ALL)
SELECT run_mode, website_url, client_id, capture_count, listed_days, distinct_days, shared_days, summed_sessions
FROM captures JOIN days USING (run_mode, website_url, client_id) WHERE shared_days > 0
"""
