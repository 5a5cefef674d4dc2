"""Shared streaming infrastructure: starting and resuming queries, and maintaining running counts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapsewatch.sources.files import Folder
from lapsewatch.sources.tables import COMPACT_AFTER, Table
from lapsewatch.sources.warehouse import Warehouse


class BatchId(NamedTuple):
    """Micro-batch identifier, stable across replays. A new checkpoint gets a new ``stream`` ID and resets ``number``."""

    stream: str
    number: str


class StreamJob(ABC):
    """Base class for streaming jobs, whose checkpoint and tables are stored in the warehouse under ``streams/<name>``.

    On restart, Spark replays the uncommitted batch. Each job's :meth:`store` is idempotent: it either writes
    absolute values or labels its appends so that replays are skipped.
    No job uses a watermark, because late data must never be dropped.
    """

    output_mode = "append"

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.home = warehouse.folder / "streams" / name

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Projections and filters here are pushed down to the file scan."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write a micro-batch to the output tables."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Run a batch every ``trigger_interval`` (e.g. "5 minutes"), or until caught up if unset."""
        checkpoint_folder = self.home / "checkpoint"

        def store_batch(batch_df: DataFrame, batch_number: int) -> None:
            self.store(
                batch_df,
                BatchId(
                    checkpoint_folder.read_json("metadata")["id"], str(batch_number)
                ),
            )

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(store_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", checkpoint_folder.path).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all data available since the last checkpoint, then stop."""
        self.start(stream_df).awaitTermination()
        return self


class RunningCounts:
    """Running counts by key, with each micro-batch applied exactly once."""

    def __init__(self, folder: Folder, schema: StructType, key: Sequence[str]) -> None:
        self._parts = Table(folder, schema)
        self._key = key

    def add(self, counts_df: DataFrame, batch_id: BatchId) -> None:
        label = "_".join(batch_id)
        self._parts.append(counts_df, label)
        if len(self._parts.labels()) > COMPACT_AFTER:
            self._parts.replace(self.read(), label)

    def read(self) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in self._parts.schema.names
            if name not in self._key
        )
        return self._parts.read().groupBy(*self._key).agg(*sum_exprs)
