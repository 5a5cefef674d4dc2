"""Tests for streaming session ingestion: visit deduplication and per-task data volume."""

import pytest
from pyspark.sql import functions as F

from lapsewatch.session import stored
from lapsewatch.streaming.ingest import SessionIngest
from lapsewatch.streaming.job import BatchId
from tests.awkward import at, june
from tests.compare import assert_same_rows
from tests.rows import session, make_sessions_df
from tests.stages import collect_stage_metrics


# All sessions in this module are synthetic test data.
def delivery(visit_id, client_id, day=june(1), hour=12, **totals) -> dict:
    return session(client_id, day, **totals) | {
        "visit_id": visit_id,
        "exported_at": at(day, hour),
    }


def make_single_partition_sessions(spark, sessions):
    return stored(make_sessions_df(spark, *sessions).coalesce(1))


def force_evaluation(df):
    df.write.format("noop").mode("append").save()


def test_deduplication_does_not_sort_unique_sessions(spark, warehouse):
    batch_df = make_single_partition_sessions(
        spark, [delivery(visit_id, "a") for visit_id in [*range(1000), *range(10)]]
    )
    deduplicated_df = SessionIngest(warehouse).unseen(batch_df)
    stages = collect_stage_metrics(
        spark, lambda: force_evaluation(deduplicated_df), sortable_rows=100
    )
    assert sum(stage.diskBytesSpilled() for stage in stages) == 0
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert deduplicated_df.count() == 1000


@pytest.mark.parametrize("visits", [1, 500])
def test_scan_stages_do_not_spill_when_all_sessions_are_duplicated(
    spark, warehouse, visits
):
    batch_df = make_single_partition_sessions(
        spark, [delivery(i % visits, "a") for i in range(1000)]
    )
    deduplicated_df = SessionIngest(warehouse).unseen(batch_df)
    stages = collect_stage_metrics(
        spark, lambda: force_evaluation(deduplicated_df), sortable_rows=100
    )
    scan_stages = [
        stage
        for stage in stages
        if stage.inputRecords() and not stage.shuffleReadRecords()
    ]
    assert scan_stages and not any(stage.diskBytesSpilled() for stage in scan_stages)
    assert deduplicated_df.count() == visits


def test_only_large_partitions_are_split_into_multiple_files(
    spark, warehouse, monkeypatch, as_if_tables_were_large
):
    monkeypatch.setattr("lapsewatch.streaming.ingest.SESSIONS_PER_PIECE", 50)
    large_partition = [delivery(i if i % 2 else None, str(i)) for i in range(1000)]
    small_partition = [delivery(i, "a", june(2)) for i in range(50)]
    SessionIngest(warehouse).store(
        make_single_partition_sessions(spark, large_partition + small_partition),
        BatchId("stream", "0"),
    )
    rows_per_file_df = (
        warehouse.sessions.read([june(1)]).groupBy(F.input_file_name()).count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < 500
    assert len(warehouse.sessions.read([june(2)]).inputFiles()) == 1
    assert_same_rows(
        warehouse.sessions.read(),
        make_sessions_df(spark, *large_partition, *small_partition),
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_deduplication_keeps_first_delivery_and_handles_nulls(
    spark, warehouse, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(7).cast("long"))
    job = SessionIngest(warehouse)
    null_visit_id_rows = [
        delivery(None, "a"),
        delivery(None, "a"),
        delivery(None, None),
    ]
    null_partition_row = delivery(None, "a") | {"shard_day": None}
    original_rows = [
        delivery(1, "a"),
        delivery(1, None),
        delivery(1, ""),
        delivery(1, "A"),
        delivery(1, "a", june(2)),
    ]
    original_rows.append(
        delivery(2, "a") | {"exported_at": None, "totals": None, "hits": None}
    )
    in_batch_duplicates = [
        delivery(1, "a", hour=13, hits=9),
        delivery(1, None),
        delivery(2, "a", hour=0),
    ]
    new_rows = [delivery(3, None), delivery(1, "a", june(3))]
    cross_batch_duplicates = [
        delivery(1, "a", hour=1, hits=9),
        delivery(1, None) | {"exported_at": None},
    ]
    batches = [
        [*in_batch_duplicates, *original_rows, *null_visit_id_rows],
        [],
        [
            *cross_batch_duplicates,
            delivery(3, None, hour=20),
            *new_rows,
            *null_visit_id_rows,
            null_partition_row,
        ],
    ]
    for batch_number, batch in enumerate(batches):
        job.store(make_sessions_df(spark, *batch), BatchId("stream", str(batch_number)))
    assert_same_rows(
        warehouse.sessions.read(),
        make_sessions_df(
            spark,
            *original_rows,
            *new_rows,
            *null_visit_id_rows,
            *null_visit_id_rows,
            null_partition_row
        ),
    )


def test_batch_is_scanned_at_most_three_times_plus_once_to_match_existing_visits(
    spark, warehouse
):
    job = SessionIngest(warehouse)
    batch_df = make_single_partition_sessions(
        spark, [delivery(visit_id, "a") for visit_id in range(100)]
    )

    def measure_input_records(batch_number):
        stages = collect_stage_metrics(
            spark, lambda: job.store(batch_df, BatchId("stream", batch_number))
        )
        return sum(stage.inputRecords() for stage in stages)

    assert measure_input_records("0") <= 3 * 100
    assert measure_input_records("1") <= 4 * 100 + warehouse.sessions.read().count()
