"""Deterministic, hash-based client splits.

A client's split depends only on a hash of its ID and the seed. Unlike ``randomSplit``, this is independent
of partitioning and row order, so reruns and task retries give the same result. MD5 is used because any SQL
engine can reproduce it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Percentage held out for testing. The same percentage of the remainder is held out for validation.
HOLDOUT_PERCENT = 20


def _hash_bucket(seed: int, salt: str, num_buckets: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), F.col("client_id")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % num_buckets


def with_split(clients: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split_name``: train, validation or test, with probabilities of 64%, 16% and 20%."""
    cutoff = 100 - HOLDOUT_PERCENT
    split = F.when(_hash_bucket(seed, TEST, 100) >= cutoff, TEST).when(
        _hash_bucket(seed, VALIDATION, 100) >= cutoff, VALIDATION
    )
    return clients.withColumn("split_name", split.otherwise(TRAIN))


def with_fold(clients: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, uniformly distributed from 0 to ``num_folds - 1``."""
    return clients.withColumn("fold", _hash_bucket(seed, "fold", num_folds).cast("int"))


def in_split(name: str) -> Column:
    return F.col("split_name") == name
