"""Tests for the score history written by a backfill and for its shuffle and write behaviour."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsewatch.plans.backfill import backfill_scores
from lapsewatch.queries.defaults import SITE
from lapsewatch.sources.schemas import RUN_SCORES_SCHEMA
from lapsewatch.windows import DayWindow
from tests.awkward import june
from tests.compare import assert_same_rows, collect_rows
from tests.crashes import SimulatedCrash, crash_when
from tests.rows import frame, session, make_sessions_df
from tests.stages import collect_stage_metrics

# All sessions and scores in this module are synthetic.
BACKFILL_WINDOW = DayWindow(june(24), june(30))


@pytest.fixture
def trained(warehouse, awkward_dir):
    return warehouse.copy_inputs(awkward_dir, "model_registry", "saved_models")


def make_scores_across_partitions(spark, num_rows, tasks):
    """Create a scores DataFrame in which each partition contains every day of the backfill window."""
    date_expr = f"date_add(DATE '{BACKFILL_WINDOW.first}', int(id % {len(BACKFILL_WINDOW)})) AS prediction_date"
    columns = (
        date_expr,
        "md5(string(id)) AS client_id",
        "0.5D AS prediction",
        "NULL AS scored_at",
    )
    return spark.range(num_rows, numPartitions=tasks).selectExpr(*columns)


def test_backfill_writes_scores_without_shuffling_them(spark, trained):
    sessions_df = make_sessions_df(
        spark, *(session(str(i % 200), june(1)) for i in range(400))
    )
    stages = collect_stage_metrics(
        spark, lambda: backfill_scores(trained, sessions_df, SITE, BACKFILL_WINDOW)
    )
    assert (
        max(stage.outputRecords() for stage in stages)
        == trained.history.read().count()
        == 200 * len(BACKFILL_WINDOW)
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) <= sessions_df.count()


def test_backfill_is_idempotent_with_edge_case_sessions_and_existing_scores(
    spark, trained
):
    preserved_rows = [
        (june(24), "unscored", None),
        (june(24), None, 0.5),
        (june(23), "twice", 0.5),
    ]
    trained.history.replace(
        frame(spark, RUN_SCORES_SCHEMA, *preserved_rows, (june(25), "twice", 7.0))
    )
    sessions = [
        session(client_id, june(1), device=None) for client_id in ("twice", "", None)
    ]
    sessions += [
        session("negative", june(1), time_on_site=-1),
        session("blank", june(1)) | {"totals": None},
    ]
    sessions_df = make_sessions_df(
        spark, *sessions, *sessions, session("once", june(1))
    )
    for _ in range(2):
        scores = collect_rows(
            backfill_scores(trained, sessions_df, SITE, BACKFILL_WINDOW).drop(
                "unique_hash"
            )
        )
        assert sorted(row[:2] for row in scores) == [
            (day, client_id)
            for day in BACKFILL_WINDOW.days()
            for client_id in ("", "twice")
        ]
        assert_same_rows(
            trained.history.read().drop("scored_at"), preserved_rows + scores
        )
    assert backfill_scores(
        trained, make_sessions_df(spark), SITE, BACKFILL_WINDOW
    ).isEmpty()
    assert_same_rows(trained.history.read().drop("scored_at"), preserved_rows + scores)


def test_upsert_spread_does_not_shuffle_or_sort(spark, warehouse):
    history = warehouse.history
    scores = make_scores_across_partitions(spark, 1400, tasks=2)
    history.replace(
        frame(
            spark, RUN_SCORES_SCHEMA, (BACKFILL_WINDOW.first - timedelta(1), "a", 0.5)
        )
    )
    stages = collect_stage_metrics(
        spark,
        lambda: history.upsert_spread(scores, BACKFILL_WINDOW.days()),
        sortable_rows=100,
    )
    assert (
        sum(stage.shuffleWriteBytes() + stage.diskBytesSpilled() for stage in stages)
        == 0
    )
    assert_same_rows(
        history.read(BACKFILL_WINDOW.days()).drop("scored_at"), scores.drop("scored_at")
    )
    assert history.read().count() == 1401


def test_open_files_share_per_task_buffer_limit(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        "lapsewatch.session.OPEN_FILES_BYTES", len(BACKFILL_WINDOW) * 20_000
    )
    warehouse.history.upsert_spread(
        make_scores_across_partitions(spark, 21_000, tasks=1), BACKFILL_WINDOW.days()
    )
    footers = list(
        map(pq.read_metadata, Path(warehouse.history.folder.path).rglob("*.parquet"))
    )
    assert len(footers) == len(BACKFILL_WINDOW)
    assert all(
        footer.row_group(i).total_byte_size < 30_000
        for footer in footers
        for i in range(footer.num_row_groups)
    )


def test_repartitions_by_day_when_open_file_limit_is_exceeded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "lapsewatch.sources.tables.MAX_OPEN_FILES", len(BACKFILL_WINDOW) - 1
    )
    warehouse.history.upsert_spread(
        make_scores_across_partitions(spark, 1400, tasks=4), BACKFILL_WINDOW.days()
    )
    assert len(warehouse.history.read().inputFiles()) == len(BACKFILL_WINDOW)


def test_session_config_is_restored_after_failed_write(spark, warehouse):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("parquet.block.size", 2**25)
    original_conf = isolated_spark.conf.getAll
    with crash_when(lambda path: True), pytest.raises(SimulatedCrash):
        warehouse.history.upsert_spread(
            make_scores_across_partitions(isolated_spark, 14, tasks=1),
            BACKFILL_WINDOW.days(),
        )
    assert isolated_spark.conf.getAll == original_conf
