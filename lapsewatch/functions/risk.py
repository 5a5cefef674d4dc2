"""Risk bucketing for churn probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.columns import RISK_BUCKETS

# Upper bounds of the loyal, neutral, churning and lost buckets.
LOYAL_LIMIT = 0.4
NEUTRAL_LIMIT = 0.6
CHURNING_LIMIT = 0.9
LOST_LIMIT = 1.0

UNRATED = "unrated"


def risk_bucket(score: Column, include_loyal_limit: bool = False) -> Column:
    """Return the risk bucket for a score, or ``unrated`` for null, NaN and values above 1.

    Upper bounds are inclusive for every bucket except loyal, so exactly 0.4 is also unrated, matching the
    published statistics. Set ``include_loyal_limit`` to classify it as loyal instead.
    """
    return (
        F.when(score < LOYAL_LIMIT, "loyal")
        .when(score == LOYAL_LIMIT, "loyal" if include_loyal_limit else UNRATED)
        .when(score <= NEUTRAL_LIMIT, "neutral")
        .when(score <= CHURNING_LIMIT, "churning")
        .when(score <= LOST_LIMIT, "lost")
        .otherwise(UNRATED)
    )


def is_at_risk(score: Column) -> Column:
    """Return whether a score falls in the churning or lost bucket."""
    return (score > NEUTRAL_LIMIT) & (score <= LOST_LIMIT)


def bucket_counts(score: Column, include_loyal_limit: bool = False) -> list[Column]:
    """Return one count aggregate per bucket, cast to double to match the statistics table schema."""
    bucket = risk_bucket(score, include_loyal_limit)
    return [
        F.count_if(bucket == name).cast("double").alias(name) for name in RISK_BUCKETS
    ]


def nan_to_null(score: Column) -> Column:
    """Replace NaN scores with null so that aggregates ignore them."""
    return F.when(~F.isnan(score), score)
