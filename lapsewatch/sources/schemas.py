"""Schemas for the input tables and the tables maintained by the jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lapsewatch.columns import (
    EXTRACT_METRIC_COLUMNS,
    FEATURE_COLUMNS,
    MODEL_INPUT_COLUMNS,
    RECENCY_COLUMN,
    RISK_BUCKETS,
)
from lapsewatch.windows import PREDICTION, TRAINING

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def each(column_names: tuple[str, ...], data_type: DataType) -> StructType:
    """Build a schema in which every column has the same data type."""
    return build_schema(**dict.fromkeys(column_names, data_type))


CLIENT_SCHEMA = build_schema(client_id=TEXT)

SESSIONS_SCHEMA = build_schema(
    visit_id=LONG,
    client_id=TEXT,
    session_date=TEXT,
    visit_start=TIMESTAMP,
    totals=each(("visits", "bounces", "hits", "time_on_site", "page_views"), LONG),
    device=build_schema(device_category=TEXT),
    hits=ArrayType(
        build_schema(
            hit_number=LONG,
            offset_seconds=LONG,
            hit_type=TEXT,
            page=build_schema(hostname=TEXT, page_path=TEXT),
        )
    ),
    shard_day=DATE,
    exported_at=TIMESTAMP,
)

_MEASURES = {
    TRAINING: (*EXTRACT_METRIC_COLUMNS, RECENCY_COLUMN),
    PREDICTION: EXTRACT_METRIC_COLUMNS,
}
_CAPTURE = build_schema(day_of_data_capture=DATE, website_url=TEXT)
_MODE_SCHEMA = build_schema(run_mode=TEXT)
_SESSION_DATES_SCHEMA = build_schema(session_dates=ArrayType(TEXT))

EXTRACT_SCHEMAS = {
    mode: build_schema(CLIENT_SCHEMA, each(names, LONG), _SESSION_DATES_SCHEMA)
    for mode, names in _MEASURES.items()
}
RAW_SCHEMAS = {
    mode: build_schema(
        CLIENT_SCHEMA,
        _CAPTURE,
        each(names, DOUBLE),
        _SESSION_DATES_SCHEMA,
        landed_at=TIMESTAMP,
    )
    for mode, names in _MEASURES.items()
}
RAW_CAPTURES_SCHEMA = build_schema(
    CLIENT_SCHEMA,
    _MODE_SCHEMA,
    _CAPTURE,
    each(_MEASURES[TRAINING], DOUBLE),
    _SESSION_DATES_SCHEMA,
)
LANDED_EXTRACTS_SCHEMA = build_schema(
    CLIENT_SCHEMA,
    _MODE_SCHEMA,
    _CAPTURE,
    each(_MEASURES[TRAINING], LONG),
    _SESSION_DATES_SCHEMA,
    landed_at=TIMESTAMP,
)

CLIENT_FEATURES_SCHEMAS = {
    TRAINING: build_schema(
        CLIENT_SCHEMA, each(FEATURE_COLUMNS, DOUBLE), churned=DOUBLE
    ),
    PREDICTION: build_schema(CLIENT_SCHEMA, each(FEATURE_COLUMNS, DOUBLE)),
}
SCALED_SCHEMAS = {
    TRAINING: build_schema(
        CLIENT_SCHEMA,
        each(MODEL_INPUT_COLUMNS, DOUBLE),
        churned=DOUBLE,
        split_name=TEXT,
    ),
    PREDICTION: build_schema(CLIENT_SCHEMA, each(MODEL_INPUT_COLUMNS, DOUBLE)),
}
REJECTED_SCHEMAS = {
    mode: build_schema(schema, reason=TEXT)
    for mode, schema in CLIENT_FEATURES_SCHEMAS.items()
}

SCORES_SCHEMA = build_schema(CLIENT_SCHEMA, prediction=DOUBLE)
DATED_SCORES_SCHEMA = build_schema(
    prediction_date=DATE, client_id=TEXT, prediction=DOUBLE
)
RUN_SCORES_SCHEMA = build_schema(DATED_SCORES_SCHEMA, scored_at=TIMESTAMP)
RISK_STATISTICS_SCHEMA = build_schema(
    build_schema(prediction_date=DATE),
    each(RISK_BUCKETS, DOUBLE),
    scored=LONG,
    scored_at=TIMESTAMP,
)

API_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    authorized=BOOLEAN,
    route=TEXT,
    client_id=TEXT,
    date_arg=TEXT,
    page_arg=TEXT,
)
ACCESS_LOG_SCHEMA = build_schema(CLIENT_SCHEMA, tstamp=TIMESTAMP, prediction=DOUBLE)

_RUN = build_schema(unique_hash=TEXT, day_as_str=TEXT)
REGISTRY_SCHEMA = build_schema(
    _RUN,
    tstamp=TIMESTAMP,
    threshold=DOUBLE,
    accuracy=DOUBLE,
    loss=DOUBLE,
    is_model_valid=BOOLEAN,
)
MODEL_PARAMETERS_SCHEMA = build_schema(
    each(("lambdas", "fills", "means", "deviations", "weights"), ArrayType(DOUBLE)),
    intercept=DOUBLE,
)
SAVED_MODELS_SCHEMA = build_schema(_RUN, MODEL_PARAMETERS_SCHEMA)
SETTINGS_SCHEMA = build_schema(
    component_name=TEXT, parameter_name=TEXT, parameter_value=TEXT, written_at=TIMESTAMP
)
