"""DuckDB reference SQL for the end-to-end runs, limited to results that do not depend on a newly fitted model."""

from lapsewatch.queries.common_sql import (
    ELIGIBLE_SESSIONS,
    LATEST_RUN_ORDER,
    PREDICTION_CLIENTS,
    returning,
    scored,
    scored_now,
    usable,
)

LATEST_SCORES_AFTER_DAILY_RUN = f"""
WITH run AS (SELECT client_id, prediction FROM {scored_now(PREDICTION_CLIENTS)})
SELECT *, true AS scored_now FROM run
UNION ALL SELECT *, false FROM predictions WHERE client_id NOT IN (SELECT client_id FROM run)
"""

CURRENT_CLIENT_SCORES = f"""
SELECT client_id, DATE '2024-07-01' AS prediction_date, unique_hash, prediction
FROM {scored_now("prediction_features")}
"""

BACKFILLED_SCORES = f"""
WITH days AS (SELECT DATE '2024-06-17' + day::INT AS prediction_date FROM range(14) t(day)),
chosen AS (
    SELECT prediction_date, unique_hash FROM days, model_registry
    WHERE is_model_valid AND epoch_us(tstamp) <= epoch_us(prediction_date + INTERVAL 12 HOUR)
    QUALIFY row_number() OVER (PARTITION BY prediction_date ORDER BY {LATEST_RUN_ORDER}) = 1),
windowed AS (FROM days JOIN {ELIGIBLE_SESSIONS} ON shard_day BETWEEN prediction_date - 60 AND prediction_date - 1),
clients AS (
    FROM {usable(returning("windowed", "prediction_date"))}
    JOIN chosen USING (prediction_date) JOIN saved_models USING (unique_hash))
SELECT prediction_date, client_id, unique_hash, prediction FROM {scored("clients")}
"""
