"""Reports on saved models: evaluation metrics, feature contributions and feature drift."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL_COLUMN, MODEL_INPUT_COLUMNS
from lapsewatch.errors import NoValidModelError
from lapsewatch.functions.devices import device_segment
from lapsewatch.functions.literals import array_literal, with_parameters
from lapsewatch.functions.risk import risk_bucket
from lapsewatch.operators.evaluation import evaluate
from lapsewatch.operators.joins import GroupValues
from lapsewatch.operators.logistic import ChurnModel, predict
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.operators.registry import load_current_model
from lapsewatch.operators.scaling import (
    boxcox_transform,
    scale,
    take_logs,
    get_valid_rows,
)
from lapsewatch.session import checkpoint, create_local_dataframe, ensure_min_partitions
from lapsewatch.sources.schemas import MODEL_PARAMETERS_SCHEMA, TEXT, build_schema

# Maximum number of models embedded as literals in one query plan. Covers ten years of weekly training.
MODELS_PER_SCAN = 520

_MODEL_METRICS_SCHEMA = (
    "unique_hash string, client_count long, loss double, accuracy double"
)


def compare_models(labelled: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Compute the loss and accuracy of every saved model on the same clients.

    Each task scores its rows against a batch of models and pre-aggregates, so individual scores are not shuffled.
    """
    clients = take_logs(ensure_min_partitions(get_valid_rows(labelled)))
    model_schema = build_schema(MODEL_PARAMETERS_SCHEMA, unique_hash=TEXT)
    metrics = create_local_dataframe(labelled.sparkSession, [], _MODEL_METRICS_SCHEMA)
    for batch in batched(saved_models.toLocalIterator(), MODELS_PER_SCAN):
        model_literals = array_literal(
            [model.asDict() for model in batch], model_schema.simpleString()
        )
        scaled = scale(
            clients.select("*", F.inline(model_literals)), start=boxcox_transform
        )
        metrics = metrics.unionByName(evaluate(predict(scaled), ["unique_hash"]))
    runs = saved_models.select("unique_hash", "day_as_str")
    return runs.join(metrics, "unique_hash", "left").fillna(0, "client_count")


def compute_cutoff_metrics(labelled: DataFrame, model: ChurnModel) -> DataFrame:
    """Compute the confusion matrix, precision and recall at every whole-percent threshold."""
    # Compare directly with the nearest threshold so that scores exactly on a boundary are classified correctly.
    nearest_cutoff = F.rint(F.col("prediction") * 100)
    score_bin = (
        F.when(F.col("prediction") > nearest_cutoff / 100, nearest_cutoff)
        .otherwise(nearest_cutoff - 1)
        .alias("passed")
    )
    bins = (
        model.score(get_valid_rows(labelled))
        .groupBy(score_bin, LABEL_COLUMN)
        .agg(F.count("*").alias("clients"))
    )
    outcome_conditions = {
        "true_positives": f"passed >= cutoff_percent AND {LABEL_COLUMN} = 1",
        "false_positives": f"passed >= cutoff_percent AND {LABEL_COLUMN} = 0",
        "false_negatives": f"passed < cutoff_percent AND {LABEL_COLUMN} = 1",
        "true_negatives": f"passed < cutoff_percent AND {LABEL_COLUMN} = 0",
    }
    # Add an empty bin so that every threshold appears even when there are no clients.
    empty_bin = create_local_dataframe(
        labelled.sparkSession, [{"clients": 0}], "clients long"
    )
    return (
        bins.unionByName(empty_bin, allowMissingColumns=True)
        .withColumn("cutoff_percent", F.expr("explode(sequence(0, 100))"))
        .groupBy("cutoff_percent")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, clients, 0)) AS {name}")
                for name, condition in outcome_conditions.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        )
    )


def compute_roc_auc(labelled: DataFrame, model: ChurnModel) -> DataFrame:
    """Compute the exact ROC AUC for each device and for ``all`` clients.

    Running totals avoid a pairwise join: for each churned client, count the retained clients with a
    lower score, with ties counting as half.
    """
    scored = model.score(get_valid_rows(labelled)).withColumn(
        "own_device", device_segment()
    )
    score_counts = (
        scored.withColumn("device", F.explode(F.array("own_device", F.lit("all"))))
        .groupBy("device", "prediction")
        .agg(
            F.expr(f"count_if({LABEL_COLUMN} = 1) AS gone"),
            F.expr(f"count_if({LABEL_COLUMN} = 0) AS kept"),
        )
    )
    cumulative_counts = with_running_totals(
        score_counts, ["device"], ["prediction"], {"kept_so_far": "kept"}
    )
    zero_counts = create_local_dataframe(
        labelled.sparkSession,
        [{"device": "all", "gone": 0, "kept": 0}],
        "device string, gone long, kept long",
    )
    return (
        cumulative_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("device")
        .agg(
            F.expr("sum(gone) AS churned_clients"),
            F.expr("sum(kept) AS retained_clients"),
            F.expr(
                "try_divide(sum(gone * (kept_so_far - kept / 2)), double(sum(gone)) * sum(kept)) AS auc"
            ),
        )
    )


def explain_scores(features: DataFrame, model: ChurnModel) -> DataFrame:
    """Return each client's score and the feature that adds most to its log-odds relative to the average client."""
    scored = model.score(get_valid_rows(features))
    averages = scored.agg(
        *(F.expr(f"coalesce(avg({name}), 0)") for name in MODEL_INPUT_COLUMNS)
    ).first()
    contributions_sql = ", ".join(
        f"weights[{i}] * ({name} - averages[{i}])"
        for i, name in enumerate(MODEL_INPUT_COLUMNS)
    )
    top_index = (F.array_position("shares", F.array_max("shares")) - 1).cast("int")
    return (
        with_parameters(
            scored, {"weights": model.coefficients.weights, "averages": list(averages)}
        )
        .withColumn("shares", F.expr(f"array({contributions_sql})"))
        .select(
            "client_id",
            "prediction",
            F.get(array_literal(MODEL_INPUT_COLUMNS, "string"), top_index).alias(
                "top_feature"
            ),
            F.array_max("shares").alias("top_contribution"),
            F.expr(
                " + ".join(f"shares[{i}]" for i in range(len(MODEL_INPUT_COLUMNS)))
            ).alias("total_contribution"),
        )
    )


def compute_model_change_impact(
    features: DataFrame, registry: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Summarize risk bucket transitions from the previous valid model to the latest one.

    Returns an empty DataFrame if there are fewer than two valid models.
    """
    try:
        new_run, new_model = load_current_model(registry, saved_models)
        _, old_model = load_current_model(
            registry.where(F.col("unique_hash") != new_run.unique_hash), saved_models
        )
    except NoValidModelError:
        return _aggregate_bucket_transitions(
            create_local_dataframe(
                features.sparkSession, [], "old_score double, new_score double"
            )
        )
    return _aggregate_bucket_transitions(
        _with_score(
            _with_score(get_valid_rows(features), old_model, "old_score"),
            new_model,
            "new_score",
        )
    )


def _with_score(
    valid_features: DataFrame, model: ChurnModel, output_col: str
) -> DataFrame:
    """Add the model's score as ``output_col``, leaving the features unscaled."""
    scored = model.score(valid_features.withColumn("unscaled", F.struct("*")))
    return scored.select("unscaled.*", F.col("prediction").alias(output_col))


def _aggregate_bucket_transitions(clients: DataFrame) -> DataFrame:
    buckets = (
        risk_bucket(F.col(f"{version}_score")).alias(f"{version}_risk")
        for version in ("old", "new")
    )
    return clients.groupBy(*buckets).agg(
        F.count("*").alias("client_count"),
        F.avg("old_score").alias("mean_old_score"),
        F.avg("new_score").alias("mean_new_score"),
    )


def compute_feature_drift(training: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's mean in both datasets and the exact two-sample Kolmogorov-Smirnov statistic."""
    combined = training.selectExpr("1 AS old", *MODEL_INPUT_COLUMNS).union(
        current.selectExpr("0 AS old", *MODEL_INPUT_COLUMNS)
    )
    unpivoted = combined.unpivot(
        "old", list(MODEL_INPUT_COLUMNS), "feature", "value"
    ).where("value IS NOT NULL")
    value_counts = checkpoint(
        unpivoted.groupBy("feature", "value").agg(
            F.expr("sum(old) AS old"), F.expr("sum(1 - old) AS new")
        )
    )
    totals = value_counts.groupBy("feature").agg(
        F.expr("sum(old) AS training_rows"),
        F.expr("sum(new) AS prediction_rows"),
        F.expr("try_divide(sum(old * value), sum(old)) AS training_mean"),
        F.expr("try_divide(sum(new * value), sum(new)) AS prediction_mean"),
    )
    cumulative_counts = with_running_totals(
        value_counts, ["feature"], ["value"], {"old_below": "old", "new_below": "new"}
    )
    cdf_diff_sql = "abs(try_divide(old_below, training_rows) - try_divide(new_below, prediction_rows))"
    counts_with_totals = GroupValues.of(totals, ["feature"]).attach(cumulative_counts)
    drift = counts_with_totals.groupBy(totals.columns).agg(
        F.expr(f"max({cdf_diff_sql}) AS max_gap")
    )
    feature_names = create_local_dataframe(
        training.sparkSession,
        [{"feature": name} for name in MODEL_INPUT_COLUMNS],
        "feature string",
    )
    return feature_names.join(drift, "feature", "left").fillna(
        0, ["training_rows", "prediction_rows"]
    )
