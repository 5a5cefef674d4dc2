"""Aggregate stored captures into one feature row per client."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import (
    CAPTURE_DAY_COLUMN,
    DEVICE_FLAG_COLUMNS,
    RECENCY_COLUMN,
    SUM_COLUMNS,
)
from lapsewatch.windows import Capture


def with_capture_metadata(extract: DataFrame, capture: Capture) -> DataFrame:
    """Add the capture day and website URL, which are otherwise stored only in the extract's name."""
    return extract.withColumns(
        {
            CAPTURE_DAY_COLUMN: F.lit(capture.day),
            "website_url": F.lit(capture.website_url),
        }
    )


def filter_by_mode(captures: DataFrame, mode: str) -> DataFrame:
    """Filter captures to the given run mode and drop the ``run_mode`` column."""
    return captures.where(F.col("run_mode") == mode).drop("run_mode")


def _latest_values(columns: Sequence[str]) -> Column:
    """Select ``columns`` from the latest capture, including nulls. Ties resolve to the smallest ``website_url``."""
    sort_key = F.struct(-F.unix_date(CAPTURE_DAY_COLUMN), "website_url")
    return F.min_by(F.struct(*columns), sort_key).alias("newest")


def get_latest_captures(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``client_id`` and ``columns`` from each client's latest capture."""
    return (
        captures.groupBy("client_id")
        .agg(_latest_values(columns))
        .select("client_id", "newest.*")
    )


def consolidate_captures(captures: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per client, with summed totals and the device flags of the latest capture.

    Totals include all captures, even overlapping ones. Training captures also produce the latest recency and
    ``mean_recency``, the mean across captures. ``extra_columns`` are also taken from the latest capture.
    """
    sums = [F.sum(name).alias(name) for name in SUM_COLUMNS]
    if RECENCY_COLUMN in captures.columns:
        aggregates = [
            *sums,
            _latest_values([*DEVICE_FLAG_COLUMNS, RECENCY_COLUMN, *extra_columns]),
            F.avg(RECENCY_COLUMN).alias("mean_recency"),
        ]
    else:
        aggregates = [*sums, _latest_values([*DEVICE_FLAG_COLUMNS, *extra_columns])]
    return (
        captures.groupBy("client_id")
        .agg(*aggregates)
        .select("*", "newest.*")
        .drop("newest")
    )


def capture_totals(captures: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the capture count, latest capture day and summed totals for each group."""
    return captures.groupBy(*group_keys).agg(
        F.count("*").alias("capture_count"),
        F.max(CAPTURE_DAY_COLUMN).alias("newest_capture"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    )
