"""Loss and accuracy metrics for churn predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL_COLUMN
from lapsewatch.operators.joins import GroupValues

# Clip probabilities to [epsilon, 1 - epsilon] so that one confident misprediction cannot make the loss infinite.
PROBABILITY_EPSILON = 1e-7

# A client is predicted to churn if its probability exceeds this threshold.
DECISION_THRESHOLD = 0.5


def evaluate(
    predictions: DataFrame, group_keys: Sequence[str] = (), label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute ``client_count``, mean cross-entropy ``loss`` and ``accuracy`` for each group.

    Rows with a null prediction are included in ``client_count`` but excluded from ``loss`` and ``accuracy``.
    """
    true_class_prob = f"IF({label} = 1, prediction, 1 - prediction)"
    clipped_prob = f"least(greatest({true_class_prob}, {PROBABILITY_EPSILON}), 1 - {PROBABILITY_EPSILON})"
    return predictions.groupBy(*group_keys).agg(
        F.expr("count(*) AS client_count"),
        F.expr(f"avg(IF(prediction IS NULL, NULL, -ln({clipped_prob}))) AS loss"),
        F.expr(
            f"avg(CAST((prediction > {DECISION_THRESHOLD}) = ({label} = 1) AS DOUBLE)) AS accuracy"
        ),
    )


def with_evaluation(
    predictions: DataFrame, group_keys: Sequence[str], label: str = LABEL_COLUMN
) -> DataFrame:
    """Add the group-level metrics from :func:`evaluate` to each row."""
    return GroupValues.of(evaluate(predictions, group_keys, label), group_keys).attach(
        predictions
    )
