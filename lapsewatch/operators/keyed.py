"""Last-write-wins deduplication and upserts for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Nulls sort lowest.

    Uses an aggregation instead of a window, so hot keys are reduced map-side before the shuffle.
    """
    values = F.struct(*(name for name in df.columns if name not in key))
    latest_df = df.groupBy(*key).agg(
        F.max_by(values, F.struct(*order_by)).alias("newest")
    )
    return latest_df.selectExpr(
        *(name if name in key else f"newest.{name}" for name in df.columns)
    )


def upsert(
    current_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    newest_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming_df`` into ``current_df``, replacing the entire row when keys match.

    With ``newest_by``, ``incoming_df`` may contain duplicate keys, and an existing row is kept if it is newer.
    """
    if not newest_by:
        return incoming_df.unionByName(
            current_df.join(incoming_df, list(key), "left_anti")
        )
    combined_df = current_df.withColumn("_incoming", F.lit(False)).unionByName(
        incoming_df.withColumn("_incoming", F.lit(True))
    )
    return get_latest_per_key(combined_df, key, [*newest_by, "_incoming"]).drop(
        "_incoming"
    )
