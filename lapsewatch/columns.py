"""Column names for the per-client metrics, ordered as the tables and the model expect."""

# Count columns transformed by the scaler, in the order of its parameter lists.
COUNT_COLUMNS = ("bounces", "events", "page_views", "sessions")

DEVICES = ("desktop", "mobile", "tablet")
DEVICE_FLAG_COLUMNS = tuple(f"is_{device}" for device in DEVICES)

# The eight features, in feature table order and in model weight order.
FEATURE_COLUMNS = (
    "bounces",
    "events",
    "page_views",
    "session_duration",
    "sessions",
    *DEVICE_FLAG_COLUMNS,
)
MODEL_INPUT_COLUMNS = (*COUNT_COLUMNS, *DEVICE_FLAG_COLUMNS, "session_duration")

# Metrics that are additive across sessions and captures, and all metrics in extract column order.
SUM_COLUMNS = ("sessions", "bounces", "events", "session_duration", "page_views")
EXTRACT_METRIC_COLUMNS = (*SUM_COLUMNS, "is_mobile", "is_desktop", "is_tablet")

RECENCY_COLUMN = "days_since_last_session"
LABEL_COLUMN = "churned"
CAPTURE_DAY_COLUMN = "day_of_data_capture"

RISK_BUCKETS = ("loyal", "neutral", "churning", "lost")
