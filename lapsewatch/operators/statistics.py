"""Client counts by risk bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.risk import bucket_counts
from lapsewatch.operators.keyed import get_latest_per_key


def count_risk_buckets(
    scores: DataFrame, keys: Sequence[str] = (), close_gap: bool = False
) -> DataFrame:
    """Return each group's four bucket counts and its ``scored`` total, which includes scores outside all buckets."""
    counts = bucket_counts(F.col("prediction"), close_gap)
    return scores.groupBy(*keys).agg(*counts, F.count("*").alias("scored"))


def count_last_run_risk_buckets(scores: DataFrame) -> DataFrame:
    """Return risk counts for each day's latest run. Expects one row per day, ``scored_at`` and client."""
    run_counts = count_risk_buckets(scores, ["prediction_date", "scored_at"])
    return get_latest_per_key(run_counts, ["prediction_date"], ["scored_at"])
