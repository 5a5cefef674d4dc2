"""DuckDB reference SQL for the audience queries."""

from lapsewatch.queries.common_sql import (
    ELIGIBLE_SESSIONS,
    IDENTIFIED_VISIT,
    LATEST_VALID_RUN,
    IN_PREDICTION_WINDOW,
    TRAINING_CLIENTS,
    IN_TRAINING_WINDOW,
    parse_date,
)
from lapsewatch.queries.labelling_sql import (
    LABELLED_RETURNING_CLIENTS,
    with_session_gap,
)

CLIENTS_BY_SESSIONS = f"""
SELECT client_id, count(*) AS sessions, row_number() OVER (ORDER BY count(*), client_id) AS row_position
FROM web_sessions WHERE {IN_PREDICTION_WINDOW} AND {IDENTIFIED_VISIT} GROUP BY client_id HAVING count(*) >= 2
"""

WEEKLY_COHORTS = f"""
WITH weeks AS (
    SELECT DISTINCT client_id, date_trunc('week', shard_day)::DATE AS week
    FROM {ELIGIBLE_SESSIONS} WHERE shard_day <= DATE '2024-06-30'),
members AS (
    SELECT client_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY client_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_clients, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN members USING (client_id) GROUP BY cohort_week, weeks_later, cohort_size
"""

RETURN_SURVIVAL = f"""
WITH days AS (SELECT DISTINCT client_id, shard_day FROM {ELIGIBLE_SESSIONS} WHERE shard_day <= DATE '2024-06-30'),
waits AS (
    SELECT lead(shard_day) OVER (PARTITION BY client_id ORDER BY shard_day) AS back,
           coalesce(back, DATE '2024-06-30') - shard_day AS length
    FROM days),
lengths AS (SELECT unnest(range(1, max(length) + 1))::INT AS days_away FROM waits),
curve AS (
    SELECT days_away, count(*) AS waiting, count(back) FILTER (length = days_away) AS returned
    FROM lengths JOIN waits ON length >= days_away GROUP BY days_away)
SELECT *, product(1 - returned / waiting) OVER (ORDER BY days_away) AS still_away FROM curve
"""

WINDOW_LENGTH_COMPARISON = f"""
WITH lengths AS (SELECT unnest([5, 10, 30, 60, 90, 120, 180, 270, 365]) AS window_days),
clients AS (
    SELECT window_days, client_id,
           CASE WHEN count(*) >= 2
                THEN coalesce(DATE '2024-06-30' - max({parse_date("session_date")}), 0) END AS recency
    FROM lengths JOIN {ELIGIBLE_SESSIONS} ON DATE '2024-06-30' - shard_day BETWEEN 0 AND window_days - 1
    GROUP BY window_days, client_id),
judged AS (SELECT *, avg(recency) OVER (PARTITION BY window_days) AS mean FROM clients)
SELECT window_days, count(client_id) AS client_count, count(recency) AS returning_clients,
       avg(recency) AS threshold, count(*) FILTER (recency > mean) AS churned_clients
FROM lengths LEFT JOIN judged USING (window_days) GROUP BY window_days
"""

LABEL_RETURN_RATES = f"""
WITH clients AS (
    SELECT *, client_id IN (SELECT client_id FROM {ELIGIBLE_SESSIONS} WHERE {IN_PREDICTION_WINDOW}) AS returned
    FROM {with_session_gap(TRAINING_CLIENTS)}),
methods AS (
    SELECT 'recency' AS label_method, avg(days_since_last_session) AS threshold FROM clients
    UNION ALL SELECT 'session_gap', avg(avg_days_between_sessions) FROM clients)
SELECT label_method, coalesce(days_since_last_session > threshold, false)::INT AS churned, threshold,
       count(*) AS client_count, count(*) FILTER (returned) AS returned_clients,
       avg(returned::DOUBLE) AS return_rate
FROM methods, clients GROUP BY ALL
"""

CHURN_FLOW = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(shard_day), max(shard_day), INTERVAL 1 DAY))::DATE AS flow_day FROM web_sessions),
states AS (
    SELECT flow_day, client_id, flow_day - max(shard_day) > (SELECT threshold FROM {LATEST_VALID_RUN}) AS gone
    FROM calendar JOIN {ELIGIBLE_SESSIONS} ON shard_day <= flow_day GROUP BY flow_day, client_id HAVING count(*) >= 2),
moves AS (SELECT *, lag(gone) OVER (PARTITION BY client_id ORDER BY flow_day) AS was_gone FROM states),
days AS (
    SELECT flow_day, count(*) FILTER (NOT gone) AS active_clients, count(*) FILTER (gone) AS churned_clients,
           count(gone) - count(was_gone) AS newly_retained,
           count(*) FILTER (gone AND was_gone IS NOT TRUE) AS newly_churned,
           count(*) FILTER (was_gone AND NOT gone) AS won_back
    FROM calendar LEFT JOIN moves USING (flow_day) GROUP BY flow_day)
SELECT *, newly_churned / nullif(lag(active_clients) OVER (ORDER BY flow_day), 0) AS churn_rate FROM days
"""

PAGE_CHURN = f"""
WITH clients AS (SELECT client_id, churned FROM ({LABELLED_RETURNING_CLIENTS})),
hits AS (SELECT client_id, shard_day, visit_start, unnest(hits) AS hit FROM {ELIGIBLE_SESSIONS} WHERE {IN_TRAINING_WINDOW}),
views AS (
    SELECT client_id, churned, hit.page.page_path, 1 = row_number() OVER (
        PARTITION BY client_id
        ORDER BY shard_day DESC, visit_start DESC NULLS LAST, hit.hit_number DESC NULLS LAST, hit.page.page_path DESC
    ) AS is_last
    FROM hits JOIN clients USING (client_id)
    WHERE hit.hit_type = 'PAGE' AND hit.page.hostname = 'news.example.com' AND hit.page.page_path IS NOT NULL)
SELECT page_path, count(DISTINCT client_id) AS readers,
       count(DISTINCT client_id) FILTER (churned = 1) AS churned_readers,
       churned_readers / readers / (SELECT nullif(avg(churned), 0) FROM clients) AS churn_lift,
       count(*) FILTER (is_last) AS last_readers, count(*) FILTER (is_last AND churned = 1) AS churned_last_readers
FROM views GROUP BY page_path
"""
