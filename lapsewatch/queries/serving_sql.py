"""DuckDB reference SQL for the serving queries."""

from lapsewatch.queries.common_sql import (
    IS_VALID_CLIENT_ID,
    LATEST_RUN_ORDER,
    LATEST_VALID_RUN,
    RISK_COUNTS,
)
from lapsewatch.queries.publishing_sql import (
    MERGED_HISTORY,
    MERGED_LATEST_SCORES,
    PUBLISHED_RISK_COUNTS,
)

REQUESTS = "(SELECT DISTINCT * FROM api_requests)"
_LOGGED_REQUESTS = f"(FROM {REQUESTS} WHERE route = 'getprediction' AND authorized AND {IS_VALID_CLIENT_ID})"

REQUESTED_DAY = """CASE WHEN regexp_full_match(date_arg, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND date_arg >= '0001'
                        THEN try_strptime(date_arg, '%Y-%m-%d')::DATE END"""

LOOKUP_RESPONSES = f"""
SELECT request_id, client_id,
       CASE WHEN authorized IS NOT TRUE THEN 'unauthorized' WHEN NOT {IS_VALID_CLIENT_ID} THEN 'invalid_id'
            WHEN stored.client_id IS NULL THEN 'not_found' ELSE 'found' END AS status,
       CASE WHEN status = 'found' THEN stored.prediction END AS prediction
FROM {REQUESTS} LEFT JOIN predictions stored USING (client_id)
WHERE route IN ('getprediction', 'getpredictions') AND client_id IS NOT NULL
"""

ACCESS_LOG = f"""
SELECT DISTINCT client_id, make_timestamp(epoch_us(requested_at) // 1000 * 1000) AS tstamp,
       CASE WHEN stored.client_id IS NULL THEN -1 ELSE stored.prediction END AS prediction
FROM {_LOGGED_REQUESTS} LEFT JOIN predictions stored USING (client_id)
"""

SCORES_AS_OF_REQUEST = f"""
SELECT request_id, lookup.client_id, prediction_date, prediction,
       (make_timestamp(epoch_us(requested_at))::DATE - prediction_date)::INT AS age_days
FROM {_LOGGED_REQUESTS} lookup LEFT JOIN prediction_history score
     ON lookup.client_id = score.client_id
     AND epoch_us(prediction_date + INTERVAL 12 HOUR) <= epoch_us(requested_at)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY prediction_date DESC) = 1
"""

PAGE_RESPONSES = f"""
WITH checked AS (
    SELECT request_id, page_arg, {REQUESTED_DAY} AS day,
           CASE WHEN authorized IS NOT TRUE THEN 'unauthorized' WHEN day IS NULL THEN 'invalid_date'
                WHEN NOT regexp_full_match(page_arg, '[A-Za-z0-9_]+') THEN 'invalid_page'
                WHEN NOT regexp_full_match(page_arg, '([A-Fa-f0-9]{{2}})+') THEN 'invalid_cursor'
                ELSE 'ok' END AS status
    FROM {REQUESTS} WHERE route = 'getpredictions' AND client_id IS NULL),
rest AS (
    SELECT request_id, list(client_id ORDER BY client_id) AS ids, list(prediction ORDER BY client_id) AS scores
    FROM checked JOIN prediction_history
         ON prediction_date = day AND (page_arg IS NULL OR hex(client_id) > upper(page_arg))
    WHERE status = 'ok' GROUP BY request_id)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN coalesce(ids[:100], []) END AS client_ids,
       CASE WHEN status = 'ok' THEN coalesce(scores[:100], []) END AS scores,
       CASE WHEN len(ids) > 100 THEN lower(hex(ids[100])) END AS next_page
FROM checked LEFT JOIN rest USING (request_id)
"""

STATISTICS_RESPONSES = f"""
WITH days AS (SELECT prediction_date AS day, {RISK_COUNTS} FROM prediction_history GROUP BY day),
asked AS (
    SELECT *, CASE WHEN authorized THEN {REQUESTED_DAY} END AS prediction_date
    FROM {REQUESTS} WHERE route = 'getpredictionsstatistics')
SELECT request_id,
       CASE WHEN authorized IS NOT TRUE THEN 'unauthorized' WHEN date_arg IS NULL THEN 'missing_date'
            WHEN prediction_date IS NULL THEN 'invalid_date' WHEN day IS NULL THEN 'empty' ELSE 'ok' END AS status,
       prediction_date, loyal, neutral, churning, lost
FROM asked LEFT JOIN days ON day = prediction_date
"""

LATEST_RUN_METRICS = f"""
SELECT (row_number() OVER (ORDER BY {LATEST_RUN_ORDER}))::INT AS row_position,
       day_as_str, unique_hash, accuracy, loss
FROM model_registry WHERE is_model_valid QUALIFY row_position <= 20
"""

MODEL_STATISTICS_RESPONSES = f"""
WITH runs AS (
    SELECT coalesce(list(day_as_str ORDER BY row_position), []) AS days,
           coalesce(list(accuracy ORDER BY row_position), []) AS accuracies,
           coalesce(list(loss ORDER BY row_position), []) AS losses
    FROM ({LATEST_RUN_METRICS}))
SELECT request_id, CASE WHEN authorized THEN 'ok' ELSE 'unauthorized' END AS status, runs.*
FROM {REQUESTS} LEFT JOIN runs ON authorized WHERE route = 'getmodelstatistics'
"""

# The inner CTEs shadow the input tables so that the nested queries read the newly published data.
ALL_RESPONSES = f"""
WITH latest AS ({MERGED_LATEST_SCORES}), history AS ({MERGED_HISTORY}), counts AS ({PUBLISHED_RISK_COUNTS}),
answers AS (
    WITH predictions AS (FROM latest), prediction_history AS (FROM history)
    SELECT request_id, status, prediction,
           CASE WHEN request_id IN (SELECT request_id FROM {_LOGGED_REQUESTS})
                THEN if(status = 'found', prediction, -1) END AS logged_prediction
    FROM ({LOOKUP_RESPONSES})
    UNION ALL BY NAME FROM ({PAGE_RESPONSES})
    UNION ALL BY NAME
    SELECT request_id, status, counts.* EXCLUDE (prediction_date, scored)
    FROM ({STATISTICS_RESPONSES}) asked LEFT JOIN counts ON asked.prediction_date = counts.prediction_date
    UNION ALL BY NAME FROM ({MODEL_STATISTICS_RESPONSES}))
SELECT * REPLACE (coalesce(status, 'unknown_route') AS status)
FROM (SELECT DISTINCT request_id FROM api_requests) LEFT JOIN answers USING (request_id)
"""

RUN_STATUS = f"""
SELECT day_as_str, unique_hash,
       make_timestamp(min(epoch_us(tstamp)) FILTER (NOT is_model_valid)) AS opened_at,
       make_timestamp(min(epoch_us(tstamp)) FILTER (is_model_valid)) AS validated_at,
       CASE WHEN bool_or(is_model_valid) THEN 'valid' ELSE 'pending' END AS status,
       epoch(validated_at - opened_at) AS run_seconds,
       unique_hash IN (SELECT unique_hash FROM saved_models) AS has_model,
       [day_as_str, unique_hash] IN (SELECT [day_as_str, unique_hash] FROM {LATEST_VALID_RUN}) AS is_current
FROM model_registry GROUP BY day_as_str, unique_hash
"""
