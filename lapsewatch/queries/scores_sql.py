"""DuckDB reference SQL for the queries on published scores."""

from lapsewatch.queries.common_sql import ELIGIBLE_SESSIONS, DEVICE, risk

_CLIENT_DAYS = f"""(
    SELECT client_id, prediction_date, prediction,
           CASE WHEN score.client_id IS NULL THEN 'absent' ELSE {risk("prediction")} END AS state
    FROM (FROM (SELECT DISTINCT client_id FROM prediction_history),
               (SELECT DISTINCT prediction_date FROM prediction_history))
    LEFT JOIN prediction_history score USING (client_id, prediction_date))"""

RISK_BUCKET_TRANSITIONS = f"""
WITH moves AS (
    SELECT prediction_date, lag(prediction_date) OVER days AS previous_date,
           lag(state) OVER days AS from_state, state AS to_state
    FROM {_CLIENT_DAYS} WINDOW days AS (PARTITION BY client_id ORDER BY prediction_date))
SELECT *, count(*) AS client_count FROM moves
WHERE previous_date IS NOT NULL AND (from_state <> 'absent' OR to_state <> 'absent') GROUP BY ALL
"""

RISK_STREAKS = f"""
WITH marked AS (
    SELECT *, count(*) FILTER (state NOT IN ('churning', 'lost'))
                  OVER (PARTITION BY client_id ORDER BY prediction_date) AS breaks
    FROM {_CLIENT_DAYS})
SELECT client_id, min(prediction_date) AS first_day, max(prediction_date) AS last_day, count(*)::INT AS run_days,
       max(prediction) AS peak_score,
       max(prediction_date) = (SELECT max(prediction_date) FROM prediction_history) AS is_open
FROM marked WHERE state IN ('churning', 'lost') GROUP BY client_id, breaks
"""

RECONCILIATION_FINDINGS = """
WITH newest AS (
    FROM prediction_history QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY prediction_date DESC) = 1)
SELECT client_id,
       CASE WHEN latest.client_id IS NULL THEN 'missing_latest' WHEN newest.client_id IS NULL THEN 'no_history'
            WHEN latest.prediction IS DISTINCT FROM newest.prediction THEN 'mismatch'
            WHEN prediction_date < (SELECT max(prediction_date) FROM prediction_history) THEN 'stale'
       END AS finding,
       latest.prediction AS latest_score, newest.prediction AS history_score, prediction_date AS last_scored_date
FROM predictions latest FULL JOIN newest USING (client_id) WHERE finding IS NOT NULL
"""

CALIBRATION = f"""
WITH judged AS (
    SELECT *, NOT EXISTS (
        FROM {ELIGIBLE_SESSIONS} visit
        WHERE visit.client_id = score.client_id AND shard_day BETWEEN prediction_date AND prediction_date + 6
    ) AS away
    FROM prediction_history score WHERE prediction BETWEEN 0 AND 1 AND prediction_date <= DATE '2024-06-24')
SELECT prediction_date, CASE WHEN prediction = 1 THEN 9 ELSE floor(10 * prediction)::INT END AS score_bin,
       count(*) AS client_count, avg(prediction) AS mean_score, count(*) FILTER (away) AS away_clients,
       avg(away::DOUBLE) AS away_rate
FROM judged GROUP BY ALL
"""

MOST_ENGAGED_AT_RISK = f"""
WITH clients AS (
    SELECT client_id, {DEVICE} AS device, coalesce(page_views, 0) AS page_views, prediction
    FROM prediction_features JOIN predictions USING (client_id) WHERE prediction > 0.6 AND prediction <= 1)
SELECT device,
       (row_number() OVER (PARTITION BY device ORDER BY page_views DESC, prediction DESC, client_id))::INT
           AS row_position,
       client_id, page_views, prediction
FROM clients QUALIFY row_position <= 100
"""

SEGMENT_PROFILE = f"""
WITH clients AS (
    SELECT {DEVICE} AS own_device, sessions, page_views, prediction,
           CASE WHEN score.client_id IS NULL THEN 'unscored' ELSE {risk("prediction")} END AS own_risk
    FROM prediction_features LEFT JOIN predictions score USING (client_id))
SELECT device, risk, count(*) AS client_count, coalesce(sum(sessions), 0) AS sessions,
       coalesce(sum(page_views), 0) AS page_views,
       avg(prediction) FILTER (own_risk NOT IN ('unscored', 'unrated')) AS mean_score
FROM clients, unnest([own_device, 'all']) d(device), unnest([own_risk, 'all']) r(risk) GROUP BY device, risk
"""
