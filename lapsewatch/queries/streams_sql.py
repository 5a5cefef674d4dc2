"""DuckDB SQL equivalents of the streaming queries' results after all available data is processed."""

from lapsewatch.queries.common_sql import (
    ELIGIBLE_SESSIONS,
    LATEST_VALID_RUN,
    PREDICTION_CLIENTS,
    risk,
    scored_now,
)
from lapsewatch.queries.publishing_sql import LAST_RUN_RISK_COUNTS, MERGED_HISTORY
from lapsewatch.queries.serving_sql import LOOKUP_RESPONSES, REQUESTS

INGESTED_SHARD_SIZES = """
WITH stored AS (
    SELECT DISTINCT shard_day, client_id, visit_id FROM web_sessions WHERE visit_id IS NOT NULL
    UNION ALL SELECT shard_day, client_id, visit_id FROM web_sessions WHERE visit_id IS NULL)
SELECT shard_day, count(*) AS stored_rows, count(DISTINCT client_id) AS client_count,
       count(*) - count(client_id) AS anonymous_rows
FROM stored GROUP BY shard_day
"""

LIVE_FEATURES = (
    f"SELECT * EXCLUDE (newest_date, session_dates) FROM {PREDICTION_CLIENTS}"
)

LIVE_SCORES = f"""
WITH clients AS (SELECT *, sessions AS session_count FROM {PREDICTION_CLIENTS})
SELECT client_id, session_count AS sessions, prediction, {risk("prediction")} AS risk FROM {scored_now("clients")}
"""

CHURN_ALERTS = f"""
WITH visits AS (SELECT client_id, shard_day FROM {ELIGIBLE_SESSIONS} WHERE shard_day <= DATE '2024-06-30'),
days AS (
    SELECT DISTINCT client_id, shard_day AS last_visit_day FROM visits
    QUALIFY count(*) OVER (PARTITION BY client_id ORDER BY shard_day) >= 2),
waits AS (
    SELECT *, last_visit_day + (SELECT floor(threshold)::INT + 1 FROM {LATEST_VALID_RUN}) AS alert_day,
           (SELECT min(shard_day) FROM visits
            WHERE visits.client_id = days.client_id AND shard_day > last_visit_day) AS returned_on
    FROM days)
FROM waits WHERE alert_day <= DATE '2024-06-30' AND (returned_on IS NULL OR returned_on > alert_day)
"""

MERGED_CAPTURE_TOTALS = """
WITH merged AS (
    FROM (FROM raw_captures UNION ALL BY NAME FROM landed_extracts)
    QUALIFY row_number() OVER (
        PARTITION BY client_id, run_mode, day_of_data_capture, website_url ORDER BY landed_at DESC NULLS LAST) = 1)
SELECT run_mode, client_id, count(*) AS capture_count, max(day_of_data_capture) AS newest_capture,
       sum(sessions) AS sessions, sum(bounces) AS bounces, sum(events) AS events,
       sum(session_duration) AS session_duration, sum(page_views) AS page_views
FROM merged GROUP BY run_mode, client_id
"""

PUBLISHED_DAYS = f"""
WITH days AS (
    SELECT prediction_date, count(*) AS history_rows, avg(prediction) FILTER (NOT isnan(prediction)) AS mean_score
    FROM ({MERGED_HISTORY}) GROUP BY prediction_date)
SELECT * EXCLUDE (scored) FROM days JOIN ({LAST_RUN_RISK_COUNTS}) USING (prediction_date)
"""

HOURLY_LOOKUPS = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
       count(*) FILTER (status = 'unauthorized') AS unauthorized_requests,
       count(*) FILTER (status = 'invalid_id') AS invalid_requests,
       count(*) FILTER (status = 'not_found') AS missed_requests,
       count(*) FILTER (status = 'found') AS found_requests
FROM ({LOOKUP_RESPONSES}) JOIN {REQUESTS} USING (request_id) GROUP BY hour_start
"""
