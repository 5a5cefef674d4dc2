"""Hourly counts of single-client lookups by outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import MICROS_PER_HOUR, truncate_time
from lapsewatch.operators.joins import bloom_semi_join
from lapsewatch.operators.lookups import answer_lookups, filter_client_requests
from lapsewatch.session import checkpoint
from lapsewatch.sources.schemas import LONG, TIMESTAMP, each, build_schema
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.job import BatchId, RunningCounts, StreamJob

# Maps each lookup status to its count column.
OUTCOME_COLUMNS = {
    "unauthorized": "unauthorized_requests",
    "invalid_id": "invalid_requests",
    "not_found": "missed_requests",
    "found": "found_requests",
}

HOURLY_LOOKUPS_SCHEMA = build_schema(
    build_schema(hour_start=TIMESTAMP), each(tuple(OUTCOME_COLUMNS.values()), LONG)
)


class LookupTraffic(StreamJob):
    """Maintains the ``hourly`` counts, counting each request once regardless of how late a duplicate arrives.

    Requests are deduplicated by ID in streaming state, so each batch counts only new requests.
    Lookups are resolved against the static ``predictions`` if given, or else the warehouse's latest scores per batch.
    """

    def __init__(
        self, warehouse: Warehouse, predictions: DataFrame | None = None
    ) -> None:
        super().__init__(warehouse, "lookup_traffic")
        self.predictions = predictions
        self.hourly = RunningCounts(
            self.home / "hourly", HOURLY_LOOKUPS_SCHEMA, ["hour_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_client_requests(stream_df).dropDuplicates(["request_id"])

    def store(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        lookups_df = checkpoint(batch_df)
        scores_df = (
            self.warehouse.predictions.read()
            if self.predictions is None
            else self.predictions
        )
        responses_df = answer_lookups(
            lookups_df, bloom_semi_join(scores_df, lookups_df, ["client_id"])
        )
        hour_start = truncate_time(F.col("requested_at"), MICROS_PER_HOUR).alias(
            "hour_start"
        )
        count_exprs = (
            F.count_if(F.col("status") == status).alias(name)
            for status, name in OUTCOME_COLUMNS.items()
        )
        self.hourly.add(responses_df.groupBy(hour_start).agg(*count_exprs), batch_id)
