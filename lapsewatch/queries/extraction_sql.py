"""DuckDB reference SQL for the extraction queries."""

from lapsewatch.queries.common_sql import (
    ELIGIBLE_SESSIONS,
    HOSTS,
    IDENTIFIED_VISIT,
    ON_SITE,
    PREDICTION_CLIENTS,
    IN_PREDICTION_WINDOW,
    TOTALS,
    TRAINING_CLIENTS,
    IN_TRAINING_WINDOW,
    render_for_each,
    parse_date,
    returning,
)

_TOTALS = ("sessions", "bounces", "events", "session_duration", "page_views")
_MEASURES = ", ".join([*_TOTALS, "is_mobile", "is_desktop", "is_tablet"])

TRAINING_EXTRACT = f"SELECT client_id, {_MEASURES}, days_since_last_session, session_dates FROM {TRAINING_CLIENTS}"

PREDICTION_EXTRACT = (
    f"SELECT client_id, {_MEASURES}, session_dates FROM {PREDICTION_CLIENTS}"
)

FEATURES_PER_SITE = f"""
WITH by_site AS (
    SELECT *, unnest(list_distinct({HOSTS})) AS website_url
    FROM web_sessions WHERE {IN_PREDICTION_WINDOW} AND {IDENTIFIED_VISIT})
SELECT website_url, client_id, {_MEASURES}, last_visit_day FROM {returning("by_site", "website_url")}
"""

WINDOW_COVERAGE = """
WITH lengths AS (
    SELECT coalesce(arg_max(parameter_value, written_at) FILTER (parameter_name = 'days_training_interval'),
                    '60')::INT AS t,
           coalesce(arg_max(parameter_value, written_at) FILTER (parameter_name = 'days_prediction_interval'),
                    '60')::INT AS p,
           DATE '2024-07-01' AS d
    FROM config_writes
    WHERE component_name = 'churn' AND parameter_value IN ('5', '10', '30', '60', '90', '120', '180', '270', '365')),
windows AS (
    SELECT 'prediction' AS run_mode, p AS window_days, d - p AS date_from, d - 1 AS date_to FROM lengths
    UNION ALL SELECT 'training', t, d - p - t, d - p - 1 FROM lengths)
SELECT run_mode, window_days, date_from, date_to, count(shard_day) AS session_rows,
       (window_days - count(DISTINCT shard_day))::INT AS missing_days
FROM windows LEFT JOIN web_sessions ON shard_day BETWEEN date_from AND date_to
GROUP BY run_mode, window_days, date_from, date_to
"""

FILTER_FUNNEL = f"""
WITH modes(run_mode) AS (VALUES ('training'), ('prediction')),
steps(step_number, step_name) AS (
    VALUES (1, 'all'), (2, 'in_window'), (3, 'visit'), (4, 'identified'), (5, 'on_site'), (6, 'returning')),
step1 AS (FROM modes, web_sessions),
step2 AS (FROM step1 WHERE CASE run_mode WHEN 'training' THEN {IN_TRAINING_WINDOW} ELSE {IN_PREDICTION_WINDOW} END),
step3 AS (FROM step2 WHERE totals.visits = 1),
step4 AS (FROM step3 WHERE client_id IS NOT NULL),
step5 AS (FROM step4 WHERE {ON_SITE}),
step6 AS (FROM step5 QUALIFY count(*) OVER (PARTITION BY run_mode, client_id) >= 2),
kept AS ({render_for_each("SELECT run_mode, {at} AS step_number, client_id FROM step{at}", tuple("123456"), " UNION ALL ")})
SELECT run_mode, step_number, step_name, count(kept.run_mode) AS session_rows,
       count(DISTINCT client_id) AS client_count
FROM (FROM modes, steps) LEFT JOIN kept USING (run_mode, step_number) GROUP BY ALL
"""

WINDOW_MOVE_CHANGES = f"""
WITH before AS (
    SELECT client_id, {TOTALS} FROM {ELIGIBLE_SESSIONS}
    WHERE shard_day BETWEEN DATE '2024-05-01' AND DATE '2024-06-29' GROUP BY client_id),
after AS (SELECT client_id, {TOTALS} FROM {ELIGIBLE_SESSIONS} WHERE {IN_PREDICTION_WINDOW} GROUP BY client_id)
SELECT client_id,
       CASE WHEN after.sessions >= 2 AND coalesce(before.sessions, 0) < 2 THEN 'entered'
            WHEN before.sessions >= 2 AND coalesce(after.sessions, 0) < 2 THEN 'left'
            WHEN after.sessions >= 2 AND ({render_for_each("before.{name} <> after.{name}", _TOTALS, " OR ")})
            THEN 'updated' END AS change_kind,
       {render_for_each("coalesce(after.{name}, 0) AS {name}", _TOTALS)}
FROM before FULL JOIN after USING (client_id) WHERE change_kind IS NOT NULL
"""

LOADED_SHARD_SIZES = f"""
SELECT shard_day, count(*) AS session_rows, coalesce(sum(len(hits)), 0)::BIGINT AS hit_rows,
       count(DISTINCT client_id) AS client_count,
       count(*) FILTER (exported_at >= TIMESTAMPTZ '2024-06-15 00:00:00+00') AS second_load_rows
FROM web_sessions WHERE {IN_PREDICTION_WINDOW} GROUP BY shard_day
"""

SESSION_PROBLEMS = f"""
WITH checked AS (
    SELECT shard_day, {parse_date("session_date")} AS day, list_distinct([
        CASE WHEN client_id IS NULL THEN 'missing_client' END,
        CASE WHEN day IS NULL THEN 'bad_date' END,
        CASE WHEN day <> shard_day THEN 'wrong_shard' END,
        CASE WHEN totals.visits < 0 OR totals.bounces < 0 OR totals.hits < 0 OR totals.time_on_site < 0
                  OR totals.page_views < 0 THEN 'negative_total' END,
        CASE WHEN coalesce(totals.hits, 0) < coalesce(totals.page_views, 0) THEN 'negative_events' END,
        CASE WHEN coalesce(list_count({HOSTS}), 0) = 0 THEN 'no_hostname' END]) AS problems
    FROM web_sessions)
SELECT shard_day, problem, count(*) AS session_rows
FROM (SELECT shard_day, unnest(CASE WHEN problems = [] THEN ['clean'] ELSE problems END) AS problem FROM checked)
GROUP BY ALL
"""

LATE_CORRECTIONS = f"""
WITH sessions AS (
    SELECT client_id, totals.page_views, exported_at <= TIMESTAMPTZ '2024-06-24 12:00:00+00' AS seen
    FROM {ELIGIBLE_SESSIONS} WHERE shard_day BETWEEN DATE '2024-04-25' AND DATE '2024-06-23')
SELECT client_id, count(*) FILTER (seen) AS sessions_then, count(*) AS sessions_now,
       coalesce(sum(page_views) FILTER (seen), 0)::BIGINT AS page_views_then,
       coalesce(sum(page_views), 0)::BIGINT AS page_views_now, sessions_then < 2 AS was_missed
FROM sessions GROUP BY client_id HAVING sessions_now >= 2 AND sessions_now > sessions_then
"""

HITS_BY_HOST = f"""
WITH numbered AS (SELECT row_number() OVER () AS session, client_id, hits FROM {ELIGIBLE_SESSIONS} WHERE {IN_PREDICTION_WINDOW}),
flat AS (SELECT session, client_id, unnest(hits) AS hit FROM numbered)
SELECT hit.page.hostname AS hostname, count(*) AS hit_count, count(*) FILTER (hit.hit_type = 'PAGE') AS page_hits,
       count(DISTINCT session) AS session_count, count(DISTINCT client_id) AS client_count,
       count(*) / sum(count(*)) OVER () AS hit_share
FROM flat WHERE hostname IS NOT NULL GROUP BY hostname
"""
