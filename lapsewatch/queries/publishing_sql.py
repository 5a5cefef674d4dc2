"""DuckDB reference SQL for the publishing queries."""

from lapsewatch.queries.common_sql import RISK_COUNTS

MERGED_LATEST_SCORES = """
WITH winners AS (
    FROM score_batches
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY scored_at DESC, prediction_date DESC) = 1)
SELECT client_id, prediction,
       CASE WHEN client_id IN (SELECT client_id FROM predictions) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM winners
UNION ALL SELECT *, 'kept' FROM predictions WHERE client_id NOT IN (SELECT client_id FROM winners)
"""

MERGED_HISTORY = """
SELECT prediction_date, client_id, prediction FROM score_batches
QUALIFY row_number() OVER (PARTITION BY prediction_date, client_id ORDER BY scored_at DESC) = 1
UNION ALL
SELECT prediction_date, client_id, prediction
FROM prediction_history ANTI JOIN score_batches USING (prediction_date, client_id)
"""

LAST_RUN_RISK_COUNTS = f"""
WITH last_runs AS (
    SELECT DISTINCT * FROM score_batches QUALIFY scored_at = max(scored_at) OVER (PARTITION BY prediction_date))
SELECT prediction_date, {RISK_COUNTS}, count(*) AS scored FROM last_runs GROUP BY prediction_date
"""

PUBLISHED_RISK_COUNTS = f"""
FROM ({LAST_RUN_RISK_COUNTS})
UNION ALL
SELECT prediction_date, {RISK_COUNTS}, count(*)
FROM prediction_history ANTI JOIN score_batches USING (prediction_date) GROUP BY prediction_date
"""

NUMBERED_PAGES = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY prediction_date ORDER BY client_id) - 1 AS before
    FROM prediction_history)
SELECT prediction_date, client_id, prediction, before // 100 + 1 AS page_number,
       (before % 100 + 1)::INT AS row_in_page,
       CASE WHEN before // 100 < max(before // 100) OVER (PARTITION BY prediction_date)
            THEN lower(hex(max(client_id) OVER (PARTITION BY prediction_date, before // 100))) END AS next_page
FROM numbered
"""
