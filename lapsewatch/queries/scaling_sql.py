"""DuckDB reference SQL for the scaling queries."""

from lapsewatch.queries.common_sql import (
    COUNTS,
    INPUTS,
    fit_boxcox_params,
    scaled,
    scaler,
    usable,
)

_COLUMNS = ", ".join(["client_id", *INPUTS])
_TRAINING = usable("training_features")
_CURRENT = usable("prediction_features")

SCALED_TRAINING_CLIENTS = (
    f"SELECT {_COLUMNS}, churned FROM {scaled(f'{_TRAINING}, {scaler(_TRAINING)}')}"
)

SELF_SCALED_CURRENT_CLIENTS = (
    f"SELECT {_COLUMNS} FROM {scaled(f'{_CURRENT}, {scaler(_CURRENT)}')}"
)

TRAINING_SCALED_CURRENT_CLIENTS = (
    f"SELECT {_COLUMNS} FROM {scaled(f'{_CURRENT}, {scaler(_TRAINING)}')}"
)

SCALER_PARAMETERS = f"""
SELECT feature, boxcox_lambda, fill_value, imputed_rows,
       means[list_position({list(COUNTS)}, feature)] AS mean_value,
       deviations[list_position({list(COUNTS)}, feature)] AS deviation
FROM {fit_boxcox_params(_TRAINING)}, {scaler(_TRAINING)}
"""
