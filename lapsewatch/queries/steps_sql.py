"""DuckDB SQL equivalents of the single-step queries."""

from lapsewatch.queries import common_sql as sql
from lapsewatch.queries.labelling_sql import consolidated
from lapsewatch.queries.publishing_sql import NUMBERED_PAGES
from lapsewatch.queries.serving_sql import REQUESTED_DAY

_VISITS = "SELECT shard_day, client_id, visit_id"
_SITE_CLIENTS = f"(SELECT client_id, {sql.TOTALS}, {sql.FLAGS} FROM {sql.ELIGIBLE_SESSIONS} GROUP BY client_id)"
_CONSOLIDATED = consolidated("training")
_COUNTS = ", ".join(["client_id", *sql.COUNTS])
_WITH_SCALER = f"{sql.usable('prediction_features')}, {sql.CURRENT_MODEL}"
_FLAG = "(device.device_category IS NOT DISTINCT FROM '{name}')::BIGINT AS is_{name}"

WINDOW_VISITS = (
    f"{_VISITS}, unnest(totals) FROM web_sessions WHERE {sql.IN_PREDICTION_WINDOW}"
)
INTERACTIVE_VISITS = f"{_VISITS} FROM web_sessions WHERE totals.visits = 1"
IDENTIFIED_VISITS = f"{_VISITS} FROM web_sessions WHERE client_id IS NOT NULL"
SITE_VISITS = f"{_VISITS} FROM web_sessions WHERE {sql.ON_SITE}"
VISIT_EVENTS = f"{_VISITS}, coalesce(totals.hits, 0) - coalesce(totals.page_views, 0) AS events FROM web_sessions"
VISIT_FLAGS = f"""
{_VISITS}, device.device_category AS device_category, {sql.render_for_each(_FLAG, ("desktop", "mobile", "tablet"))}
FROM web_sessions
"""

CLIENT_SESSIONS = f"SELECT client_id, sessions FROM {_SITE_CLIENTS}"
CLIENT_BOUNCES = f"SELECT client_id, bounces FROM {_SITE_CLIENTS}"
CLIENT_ENGAGEMENT = (
    f"SELECT client_id, events, session_duration, page_views FROM {_SITE_CLIENTS}"
)
CLIENT_FLAGS = (
    f"SELECT client_id, is_desktop, is_mobile, is_tablet FROM {_SITE_CLIENTS}"
)
RETAINED_CLIENTS = f"{CLIENT_SESSIONS} WHERE sessions > 1"
CLIENT_VISIT_DAYS = f"SELECT client_id, session_dates FROM {sql.PREDICTION_CLIENTS}"
CLIENT_RECENCY = (
    f"SELECT client_id, days_since_last_session FROM {sql.TRAINING_CLIENTS}"
)
EXTRACT_WITH_METADATA = f"""
SELECT client_id, DATE '2024-07-01' AS day_of_data_capture, 'news.example.com' AS website_url,
       sessions, bounces, events, session_duration, page_views, is_mobile, is_desktop, is_tablet
FROM {sql.PREDICTION_CLIENTS}
"""

CAPTURE_SUMS = f"SELECT client_id, sessions, bounces, events, session_duration, page_views FROM {_CONSOLIDATED}"
LATEST_CAPTURE_VALUES = f"""
SELECT client_id, is_desktop, is_mobile, is_tablet, days_since_last_session FROM {_CONSOLIDATED}
"""
LATEST_CAPTURES = f"""
SELECT client_id, day_of_data_capture, website_url FROM raw_captures
WHERE run_mode = 'training' QUALIFY row_number() OVER ({sql.LATEST_CAPTURE_WINDOW_SPEC}) = 1
"""
MEAN_RECENCIES = f"SELECT client_id, mean_recency FROM {_CONSOLIDATED}"
THRESHOLD = f"SELECT avg(mean_recency) AS threshold FROM {_CONSOLIDATED}"

BOXCOX_GRID_LAMBDAS = f"SELECT feature, boxcox_lambda FROM {sql.fit_boxcox_params(sql.usable('training_features'))}"
SHIFTED_LOG_COUNTS = f"SELECT {_COUNTS} FROM {sql.replace_counts('ln({name} + 1)', sql.usable('prediction_features'))}"
TRANSFORMED_COUNTS = f"""
SELECT {_COUNTS} FROM {sql.replace_counts(sql.box_cox("{name}", "lambdas[{at}]"), _WITH_SCALER)}
"""
IMPUTED_COUNTS = f"SELECT {_COUNTS} FROM {sql.impute_zeros(_WITH_SCALER)}"
L2_NORMALIZED_COUNTS = f"SELECT {_COUNTS} FROM {sql.l2_normalize(_WITH_SCALER)}"
STANDARDIZED_COUNTS = f"SELECT {_COUNTS} FROM {sql.scaled(_WITH_SCALER)}"
LOG_DURATIONS = f"SELECT client_id, session_duration FROM {sql.scaled(_WITH_SCALER)}"
INPUT_VECTORS = f"SELECT client_id, [{', '.join(sql.INPUTS)}] AS features FROM {sql.scaled(_WITH_SCALER)}"
LABELLED_SCORES = (
    f"SELECT client_id, churned, prediction FROM {sql.scored_now('training_features')}"
)
MODEL_METRICS = f"""
SELECT count(*) AS client_count, {sql.CROSS_ENTROPY} AS loss, {sql.ACCURACY} AS accuracy FROM ({LABELLED_SCORES})
"""

LATEST_RISK_COUNTS = f"SELECT {sql.RISK_COUNTS}, count(*) AS scored FROM predictions"
PAGES_WITH_CURSORS = f"""
SELECT prediction_date, page_number,
       lag(next_page) OVER (PARTITION BY prediction_date ORDER BY page_number) AS cursor,
       list(client_id ORDER BY client_id) AS client_ids, list(prediction ORDER BY client_id) AS scores, next_page
FROM ({NUMBERED_PAGES}) GROUP BY prediction_date, page_number, next_page
"""
CLIENT_ID_VALIDATION = f"""
SELECT request_id, client_id, {sql.IS_VALID_CLIENT_ID} AS is_valid FROM api_requests
WHERE route IN ('getprediction', 'getpredictions') AND client_id IS NOT NULL
"""
DATE_VALIDATION = f"""
SELECT request_id, date_arg, {REQUESTED_DAY} AS prediction_date,
       CASE WHEN date_arg IS NULL THEN 'missing_date' WHEN prediction_date IS NULL THEN 'invalid_date' END
           AS date_problem
FROM api_requests WHERE route = 'getpredictionsstatistics'
"""
