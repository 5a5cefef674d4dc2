"""Utilities for processing Arrow text batches in bounded memory, computing each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.operators.joins import unique_column_name
from lapsewatch.session import ship_library

# Target slice size. Texts are never split, so the last text may push a slice over this limit.
SLICE_BYTES = 2 * 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITESPACE_BYTES = list(b" \t\n\x0b\x0c\r")

Columns = Sequence[np.ndarray | pa.Array | list]


def sanitize_text(name: str = "text") -> Column:
    """Prepare a text column for Python workers, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns instead of record batches."""
    _configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in batch_fn(batches)
        )

    return df.mapInArrow(process_partition, schema)


def with_text_columns(
    docs: DataFrame, compute_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to the text column, without a shuffle.

    ``compute_fn`` is broadcast, so any state it builds or caches is reused across tasks on the same worker.
    """
    _configure_arrow_batch_size(docs.sparkSession)
    broadcast_fn = docs.sparkSession.sparkContext.broadcast(compute_fn)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(broadcast_fn.value(chunk)), schema=arrow_schema)
            for _, chunk in iter_slices(texts)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF nondeterministic so that filter pushdown on the new columns does not evaluate it twice.
    text_udf = F.arrow_udf(process_batch, spark_schema).asNondeterministic()
    result_column = unique_column_name("measured", docs)
    new_columns = {name: F.col(result_column)[name] for name in spark_schema.names}
    return (
        docs.withColumn(result_column, text_udf(sanitize_text()))
        .withColumns(new_columns)
        .drop(result_column)
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless a size is already configured, since each batch has several off-heap copies."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def iter_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start index, slice) pairs for consecutive slices of about ``SLICE_BYTES``."""
    offsets, start = to_byte_buffers(texts)[1], 0
    while start < len(texts):
        end = min(
            len(texts), int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES))
        )
        yield start, texts.slice(start, end - start)
        start = end


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the value offsets into it."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. Inverse of :func:`to_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


class Segments(NamedTuple):
    """Dictionary-encoded text segments. For text ``i``, ``codes[bounds[i]:bounds[i + 1]]`` indexes ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_table: np.ndarray) -> Segments:
        """Split texts between adjacent bytes ``a`` and ``b`` wherever ``split_table[a, b]`` is true."""
        data, offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_table.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_byte_buffers(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def totals(self, counts: np.ndarray) -> np.ndarray:
        """Sum ``counts``, which has one value per distinct segment, over each text."""
        return np.diff(lengths_to_offsets(counts[self.codes])[self.bounds])


class SegmentCache:
    """Bounded cache that memoizes the results of a batch function for short segments."""

    MAX_SEGMENT_BYTES = 48

    def __init__(
        self, compute_fn: Callable[[list[bytes]], list], capacity: int = 340_000
    ) -> None:
        self._compute = compute_fn
        self._capacity = capacity
        self._known = {}

    def __reduce__(self) -> tuple:
        """Pickle without the cached entries, so workers start with an empty cache."""
        return SegmentCache, (self._compute, self._capacity)

    def __call__(self, segments: list[bytes]) -> list:
        cache = self._known
        results = list(map(cache.get, segments))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        if len(cache) + len(miss_indices) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        for i, result in zip(
            miss_indices, self._compute([segments[i] for i in miss_indices])
        ):
            results[i] = result
            if len(segments[i]) <= self.MAX_SEGMENT_BYTES:
                cache[segments[i]] = result
        return results
