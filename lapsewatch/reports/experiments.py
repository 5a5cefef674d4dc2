"""Experiments that evaluate the churn model. No models are saved or registered."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import (
    CAPTURE_DAY_COLUMN,
    COUNT_COLUMNS,
    DEVICE_FLAG_COLUMNS,
    LABEL_COLUMN,
    MODEL_INPUT_COLUMNS,
)
from lapsewatch.errors import TrainingDataError
from lapsewatch.functions.literals import array_literal
from lapsewatch.operators.evaluation import evaluate, with_evaluation
from lapsewatch.operators.group_models import fit_group_models
from lapsewatch.operators.joins import GroupValues
from lapsewatch.operators.labels import label_many_captures
from lapsewatch.operators.logistic import (
    fit_logistic,
    predict,
    score,
    iter_training_passes,
)
from lapsewatch.operators.newton import STRICT_TOLERANCE
from lapsewatch.operators.scaling import fit_scaler, fit_scalers, scale, get_valid_rows
from lapsewatch.operators.sessions import (
    select_features,
    extract_features,
    with_returned_flag,
)
from lapsewatch.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    with_fold,
    with_split,
)
from lapsewatch.session import checkpoint, create_local_dataframe, ensure_min_partitions
from lapsewatch.windows import PREDICTION, TRAINING, Capture

# Maps each ablation variant to the features it excludes.
ABLATION_GROUPS = {
    "none": (),
    **{name: (name,) for name in (*COUNT_COLUMNS, "session_duration")},
    "device": DEVICE_FLAG_COLUMNS,
    "all": MODEL_INPUT_COLUMNS,
}

TRAINING_CURVE_EPOCHS = 50


def _materialize_scaled_features(features_df: DataFrame) -> DataFrame:
    """Fit and apply a scaler to the valid rows, then checkpoint the result for reuse across training epochs."""
    valid_df = get_valid_rows(features_df)
    return checkpoint(fit_scaler(valid_df).transform(ensure_min_partitions(valid_df)))


def _require_all_fitted(models: GroupValues, expected_count: int) -> GroupValues:
    if models.frame.where("intercept IS NOT NULL").count() < expected_count:
        raise TrainingDataError(
            f"each of the {expected_count} fits needs rows with {LABEL_COLUMN} 0 and with {LABEL_COLUMN} 1"
        )
    return models


def weight_table(labelled: DataFrame) -> DataFrame:
    """Fit the model on all clients and return each ``term`` with its ``weight`` and the model's loss."""
    scaled_df = _materialize_scaled_features(labelled)
    model = fit_logistic(scaled_df, slack=STRICT_TOLERANCE)
    terms = zip([*MODEL_INPUT_COLUMNS, "intercept"], [*model.weights, model.intercept])
    terms_array = array_literal(
        [{"term": t, "weight": w} for t, w in terms],
        "struct<term: string, weight: double>",
    )
    return evaluate(model.predict(scaled_df)).select(
        F.inline(terms_array), "loss", "client_count"
    )


def ablation(labelled: DataFrame) -> DataFrame:
    """Return the minimum loss with each feature group excluded. All variants share the same passes over the data."""
    variants_df = _materialize_scaled_features(labelled).withColumn(
        "left_out", F.explode(array_literal(ABLATION_GROUPS, "string"))
    )
    variants_excluding = {
        name: [
            variant for variant, excluded in ABLATION_GROUPS.items() if name in excluded
        ]
        for name in MODEL_INPUT_COLUMNS
    }
    masked_df = variants_df.withColumns(
        {
            name: F.when(
                F.col("left_out").isin(variants_excluding[name]), 0.0
            ).otherwise(F.col(name))
            for name in MODEL_INPUT_COLUMNS
        }
    )
    models = _require_all_fitted(
        fit_group_models(masked_df, ["left_out"], slack=STRICT_TOLERANCE),
        len(ABLATION_GROUPS),
    )
    return evaluate(predict(models.attach(masked_df)), ["left_out"]).drop("accuracy")


def cross_validate(labelled: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return each client's out-of-fold prediction, with that fold's loss and accuracy."""
    scaled_df = _materialize_scaled_features(with_fold(labelled, num_folds))
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("fold")
    )
    models = _require_all_fitted(
        fit_group_models(
            scaled_df.withColumn("fold", F.explode(other_folds)), ["fold"]
        ),
        num_folds,
    )
    return with_evaluation(predict(models.attach(scaled_df)), ["fold"]).selectExpr(
        "client_id",
        "fold",
        LABEL_COLUMN,
        "prediction",
        "loss AS fold_loss",
        "accuracy AS fold_accuracy",
    )


def learning_curve(
    labelled: DataFrame, num_epochs: int = TRAINING_CURVE_EPOCHS
) -> DataFrame:
    """Return the train and validation loss and accuracy after each epoch of the model's optimizer.

    Every epoch processes the full train split, even after the model has ``converged`` and a normal run would stop.
    """
    scaled_df = _materialize_scaled_features(with_split(labelled))
    epoch_results = islice(
        iter_training_passes(
            scaled_df.where(in_split(TRAIN)), LABEL_COLUMN, STRICT_TOLERANCE
        ),
        num_epochs,
    )
    snapshots = array_literal(
        [
            asdict(model) | {"pass_number": epoch, "converged": converged}
            for epoch, (model, converged) in enumerate(epoch_results, 1)
        ],
        "struct<pass_number: int, converged: boolean, weights: array<double>, intercept: double>",
    )
    scored_df = predict(
        scaled_df.where(~in_split(TEST)).select("*", F.inline(snapshots))
    )
    curve_df = (
        evaluate(scored_df, ["pass_number", "converged", "split_name"])
        .groupBy("pass_number", "converged")
        .pivot("split_name", [TRAIN, VALIDATION])
        .agg(F.max("loss").alias("loss"), F.max("accuracy").alias("accuracy"))
    )
    return curve_df.select("pass_number", *curve_df.columns[2:], "converged")


def forecast_returns(sessions_df: DataFrame, capture: Capture) -> DataFrame:
    """Fit and evaluate a model that uses the training window's features to forecast inactivity in the next window."""
    label_column = "stayed_away"
    features_df = select_features(extract_features(sessions_df, capture, TRAINING))
    outcomes_df = with_returned_flag(
        features_df, sessions_df, capture.site, capture.window(PREDICTION)
    )
    labelled_df = outcomes_df.withColumn(
        label_column, (~F.col("returned")).cast("double")
    )
    clients_df = checkpoint(with_split(get_valid_rows(labelled_df)))
    scaled_df = fit_scaler(clients_df).transform(clients_df)
    scored_df = fit_logistic(scaled_df.where(in_split(TRAIN)), label_column).predict(
        scaled_df
    )
    return with_evaluation(scored_df, ["split_name"], label_column).select(
        "client_id", "split_name", label_column, "prediction", "accuracy"
    )


def run_walk_forward_validation(
    sessions_df: DataFrame, captures: Sequence[Capture]
) -> DataFrame:
    """Score each capture's labelled clients with the scaler and model fitted on the previous capture."""
    capture_dates = sorted({capture.day for capture in captures})
    clients_df = get_valid_rows(label_many_captures(sessions_df, captures))
    train_df = clients_df.where(
        F.col(CAPTURE_DAY_COLUMN) < capture_dates[-1]
    ).withColumnRenamed(CAPTURE_DAY_COLUMN, "trained_on")
    scalers = fit_scalers(train_df, ["trained_on"])
    models = fit_group_models(
        checkpoint(scale(scalers.attach(train_df))), ["trained_on"]
    )

    date_pairs = [
        {"trained_on": train_date, CAPTURE_DAY_COLUMN: score_date}
        for train_date, score_date in zip(capture_dates, capture_dates[1:])
    ]
    schedule_df = create_local_dataframe(
        sessions_df.sparkSession,
        date_pairs,
        f"trained_on date, {CAPTURE_DAY_COLUMN} date",
    )
    params_df = scalers.frame.join(models.frame, "trained_on")
    params_by_capture = GroupValues.of(
        schedule_df.join(params_df, "trained_on", "left"), [CAPTURE_DAY_COLUMN]
    )
    return with_evaluation(
        score(params_by_capture.attach(clients_df)), [CAPTURE_DAY_COLUMN]
    ).select(
        CAPTURE_DAY_COLUMN,
        "client_id",
        "trained_on",
        LABEL_COLUMN,
        "prediction",
        "loss",
    )
