"""Train and apply a separate churn model for each site of an account."""

from pyspark.sql import DataFrame

from lapsewatch.columns import (
    CAPTURE_DAY_COLUMN,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    RECENCY_COLUMN,
)
from lapsewatch.operators.group_models import fit_group_models
from lapsewatch.operators.joins import GroupValues
from lapsewatch.operators.keyed import get_latest_per_key
from lapsewatch.operators.labels import label_groups
from lapsewatch.operators.logistic import predict, score
from lapsewatch.operators.scaling import fit_scalers, scale, get_valid_rows
from lapsewatch.session import checkpoint
from lapsewatch.sources.schemas import (
    DOUBLE,
    MODEL_PARAMETERS_SCHEMA,
    TEXT,
    build_schema,
)
from lapsewatch.sources.tables import Table
from lapsewatch.sources.warehouse import Warehouse

SITE_MODELS_SCHEMA = build_schema(
    build_schema(website_url=TEXT, threshold=DOUBLE), MODEL_PARAMETERS_SCHEMA
)


def get_site_models_table(warehouse: Warehouse) -> Table:
    return Table(warehouse.folder / "site_models", SITE_MODELS_SCHEMA, ["website_url"])


def train_per_site(warehouse: Warehouse, training_captures: DataFrame) -> DataFrame:
    """Fit and save each site's threshold, scaler and model, and return its clients with label and prediction.

    All sites are trained in the same few passes over the data, and even the largest is distributed across
    the cluster. A site that is missing a label class gets no weights and null predictions.
    """
    site_key = ["website_url"]
    labelled_df, thresholds = label_groups(
        _get_latest_features_per_site(training_captures, RECENCY_COLUMN), site_key
    )
    valid_df = get_valid_rows(labelled_df)
    scalers = fit_scalers(valid_df, site_key)
    scaled_df = checkpoint(scale(scalers.attach(valid_df)).drop(RECENCY_COLUMN))
    models = fit_group_models(scaled_df, site_key)
    get_site_models_table(warehouse).replace(
        scalers.frame.join(thresholds.frame, site_key).join(models.frame, site_key)
    )
    return predict(models.attach(scaled_df)).select(
        *site_key, "client_id", "threshold", LABEL_COLUMN, "prediction"
    )


def score_per_site(warehouse: Warehouse, captures: DataFrame) -> DataFrame:
    """Score each site's clients with that site's saved model. Predictions are null for sites without a model."""
    models = GroupValues.of(get_site_models_table(warehouse).read(), ["website_url"])
    scored_df = score(
        models.attach(
            checkpoint(get_valid_rows(_get_latest_features_per_site(captures))), "left"
        )
    )
    return scored_df.select("website_url", "client_id", "prediction")


def _get_latest_features_per_site(
    captures: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the features and ``extra_columns`` from the latest capture per site and client."""
    key_columns = ["website_url", "client_id"]
    return get_latest_per_key(
        captures.select(
            *key_columns, CAPTURE_DAY_COLUMN, *FEATURE_COLUMNS, *extra_columns
        ),
        key_columns,
        [CAPTURE_DAY_COLUMN],
    ).drop(CAPTURE_DAY_COLUMN)
