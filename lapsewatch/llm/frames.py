"""Helpers for joining small results back to wide rows, avoiding a shuffle of the wide side where possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lapsewatch.operators.joins import (
    MAX_BROADCAST_BYTES,
    salted_join,
    unique_column_name,
)
from lapsewatch.session import stored

# Join key for document rows, safe for null or duplicate ids. Only identical documents share a key.
ROW_KEY = "row_key"


def row_key() -> Column:
    digest = F.xxhash64("doc_id", "text", F.isnull("text"))
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        digest.alias("digest"),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of ``df`` as a join hash table. Scans all rows."""
    non_numeric_cols = (
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    )
    lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in non_numeric_cols
    )
    return (
        df.agg(
            F.sum(sum(lengths, F.lit(32 + 16 * len(df.columns)).cast("long")))
        ).first()[0]
        or 0
    )


def adaptive_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str | Column],
    how: str = "left",
) -> DataFrame:
    """Materialize ``lookup``, then use a broadcast join if it is small enough and a salted join otherwise."""
    lookup = stored(lookup)
    if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(key), how)
    return salted_join(df, lookup, key, salt_cols, how)


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to per-document ``results``, which must have at most one row per ``ROW_KEY``."""
    key = unique_column_name(ROW_KEY, docs)
    results = stored(results.withColumnRenamed(ROW_KEY, key))
    if estimate_size_bytes(results) <= MAX_BROADCAST_BYTES:
        results = F.broadcast(results)
    return docs.withColumn(key, row_key()).join(results, key, how).drop(key)
