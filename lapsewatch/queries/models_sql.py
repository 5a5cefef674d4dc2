"""DuckDB reference SQL for the queries on saved models."""

from lapsewatch.queries.common_sql import (
    ACCURACY,
    CROSS_ENTROPY,
    DEVICE,
    INPUTS,
    LATEST_RUN_ORDER,
    LATEST_VALID_RUN,
    render_for_each,
    risk,
    scored,
    scored_now,
    usable,
)

SAVED_MODEL_METRICS = f"""
WITH models AS (FROM saved_models WHERE unique_hash IN (SELECT unique_hash FROM model_registry WHERE is_model_valid)),
trials AS (FROM {usable("training_features")}, models)
SELECT unique_hash, models.day_as_str, count(client_id) AS client_count, {CROSS_ENTROPY} AS loss,
       {ACCURACY} AS accuracy
FROM models LEFT JOIN {scored("trials")} USING (unique_hash) GROUP BY ALL
"""

CUTOFF_ERRORS = f"""
SELECT cutoff::INT AS cutoff_percent,
       count(*) FILTER (prediction > cutoff / 100 AND churned = 1) AS true_positives,
       count(*) FILTER (prediction > cutoff / 100 AND churned = 0) AS false_positives,
       count(*) FILTER (prediction <= cutoff / 100 AND churned = 1) AS false_negatives,
       count(*) FILTER (prediction <= cutoff / 100 AND churned = 0) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM range(101) t(cutoff) LEFT JOIN {scored_now("training_features")} ON true GROUP BY cutoff
"""

RANKING_QUALITY = f"""
WITH clients AS (
    SELECT unnest([{DEVICE}, 'all']) AS device, churned, prediction FROM {scored_now("training_features")}),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY device ORDER BY prediction)
              + (count(*) OVER (PARTITION BY device, prediction) - 1) / 2 AS mid_rank
    FROM clients
    UNION ALL BY NAME SELECT 'all' AS device)
SELECT device, count(*) FILTER (churned = 1) AS churned_clients, count(*) FILTER (churned = 0) AS retained_clients,
       (sum(mid_rank * churned) - churned_clients * (churned_clients + 1) / 2)
           / nullif(churned_clients * retained_clients, 0) AS auc
FROM ranked GROUP BY device
"""

SCORE_EXPLANATIONS = f"""
WITH clients AS (
    SELECT client_id, prediction, [{render_for_each("weights[{at}] * ({name} - avg({name}) OVER ())", INPUTS)}] AS shares
    FROM {scored_now("prediction_features")})
SELECT client_id, prediction, {list(INPUTS)}[list_position(shares, list_max(shares))] AS top_feature,
       list_max(shares) AS top_contribution, list_sum(shares) AS total_contribution
FROM clients
"""

MODEL_CHANGE_TRANSITIONS = f"""
WITH previous AS (
    SELECT unique_hash FROM model_registry
    WHERE is_model_valid AND unique_hash <> (SELECT unique_hash FROM {LATEST_VALID_RUN})
    ORDER BY {LATEST_RUN_ORDER} LIMIT 1),
under_previous AS (FROM {usable("prediction_features")}, (FROM saved_models JOIN previous USING (unique_hash)))
SELECT {risk("before.prediction")} AS old_risk, {risk("after.prediction")} AS new_risk, count(*) AS client_count,
       avg(before.prediction) AS mean_old_score, avg(after.prediction) AS mean_new_score
FROM {scored("under_previous")} before JOIN {scored_now("prediction_features")} after USING (client_id)
GROUP BY ALL
"""

_OLD_VALUES = "SELECT '{name}' AS feature, {name} AS old, NULL::DOUBLE AS new FROM training_features"
_NEW_VALUES = "SELECT '{name}', NULL, {name} FROM prediction_features"

FEATURE_DRIFT = f"""
WITH seen AS ({render_for_each(f"{_OLD_VALUES} UNION ALL {_NEW_VALUES}", INPUTS, " UNION ALL ")}),
shares AS (
    SELECT *, count(old) OVER upto / nullif(count(old) OVER whole, 0)
              - count(new) OVER upto / nullif(count(new) OVER whole, 0) AS gap
    FROM seen WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY coalesce(old, new)))
SELECT feature, count(old) AS training_rows, count(new) AS prediction_rows, avg(old) AS training_mean,
       avg(new) AS prediction_mean, max(abs(gap)) AS max_gap
FROM unnest({list(INPUTS)}) t(feature) LEFT JOIN shares USING (feature) GROUP BY feature
"""
