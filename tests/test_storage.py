"""Tests for table storage and the jobs that write to it."""

import json
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lapsewatch.errors import SetupError
from lapsewatch.operators.captures import filter_by_mode
from lapsewatch.plans import publishing
from lapsewatch.plans.ingest import ingest_landing, load_sessions, quarantine_sessions
from lapsewatch.plans.site_models import (
    score_per_site,
    get_site_models_table,
    train_per_site,
)
from lapsewatch.plans.sliding import SlidingWindowTotals
from lapsewatch.queries import publishing_sql, serving_sql
from lapsewatch.queries.defaults import PREDICTION_WINDOW, SITE
from lapsewatch.session import create_workspace, get_shared_folder, stored
from lapsewatch.sources.avro import Landing, get_extract_table
from lapsewatch.sources.files import Folder
from lapsewatch.sources.inputs import read_input
from lapsewatch.sources.schemas import DATED_SCORES_SCHEMA, SCORES_SCHEMA
from lapsewatch.sources.tables import Table
from lapsewatch.streaming.clients import LiveFeatures
from lapsewatch.windows import Capture
from tests.awkward import at, june
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.crashes import SimulatedCrash, crash_when, run_with_injected_crashes
from tests.rows import frame, session, make_sessions_df


@pytest.fixture
def awkward(spark, awkward_dir):
    return lambda name: read_input(spark, awkward_dir, name)


@pytest.fixture
def latest(warehouse):
    return Table(warehouse.folder / "latest", SCORES_SCHEMA, ["client_id"])


@pytest.fixture
def by_day(warehouse):
    return Table(
        warehouse.folder / "by_day",
        DATED_SCORES_SCHEMA,
        ["prediction_date", "client_id"],
        "prediction_date",
    )


@pytest.fixture
def bytes_moved(spark):
    """Yield a function that sums an action's shuffle write and disk spill bytes, with a 100-row spill threshold."""

    def measure(action) -> int:
        sc, job_tag = spark.sparkContext, uuid.uuid4().hex
        sc.addJobTag(job_tag)
        try:
            action()
        finally:
            sc.removeJobTag(job_tag)
        jvm_sc = sc._jsc.sc()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(
            sc.statusTracker().getJobInfo,
            jvm_sc.statusTracker().getJobIdsForTag(job_tag),
        )
        stages = [
            jvm_sc.statusStore().lastStageAttempt(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ]
        assert stages
        return sum(
            stage.shuffleWriteBytes() + stage.diskBytesSpilled() for stage in stages
        )

    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    spark_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    spark_conf.set(spill_threshold_key, "100")
    yield measure
    spark_conf.remove(spill_threshold_key)


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark, latest):
    assert collect_rows(latest.read()) == [] and not latest.exists()
    latest.upsert(frame(spark, SCORES_SCHEMA, ("a", 0.1), ("b", 0.2)))
    snapshot_df = latest.read()
    latest.upsert(frame(spark, SCORES_SCHEMA, ("b", None), ("B", 0.9)))
    assert_same_rows(latest.read(), [("a", 0.1), ("b", None), ("B", 0.9)])
    assert_same_rows(snapshot_df, [("a", 0.1), ("b", 0.2)])
    latest.clear()
    assert collect_rows(latest.read()) == [] and latest.read().schema == SCORES_SCHEMA


def test_failed_write_leaves_table_unchanged(spark, latest):
    latest.replace(frame(spark, SCORES_SCHEMA, ("a", 0.1)))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "string(id) AS client_id", "1 / (7 - id) AS prediction"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        latest.replace(failing_df)
    with crash_when(lambda path: True), pytest.raises(SimulatedCrash):
        latest.replace(frame(spark, SCORES_SCHEMA, ("b", 0.2)))
    assert collect_rows(latest.read()) == [("a", 0.1)]
    latest.upsert(frame(spark, SCORES_SCHEMA, ("c", 0.3)))
    assert_same_rows(latest.read(), [("a", 0.1), ("c", 0.3)])


def test_upsert_rewrites_only_affected_partitions(spark, warehouse, by_day):
    by_day.replace(
        frame(
            spark,
            DATED_SCORES_SCHEMA,
            (june(1), "a", 0.1),
            (june(2), "a", 0.2),
            (june(2), "b", 0.3),
        )
    )
    unaffected_files = by_day.read([june(1)]).inputFiles()
    affected_files = by_day.read([june(2)]).inputFiles()
    by_day.upsert(
        frame(spark, DATED_SCORES_SCHEMA, (june(2), "a", 0.5), (june(3), "a", 0.6))
    )

    expected = [
        (june(1), "a", 0.1),
        (june(2), "a", 0.5),
        (june(2), "b", 0.3),
        (june(3), "a", 0.6),
    ]
    assert_same_rows(by_day.read(), expected)
    assert by_day.read([june(1), june(9)]).inputFiles() == unaffected_files
    (superseded_path,) = warehouse.superseded()
    assert all(superseded_path in file for file in affected_files)


def test_load_sessions_preserves_nested_fields_and_is_idempotent(warehouse, awkward):
    sessions_df = awkward("web_sessions")
    is_late = F.expr("exported_at > '2024-06-15'")
    for _ in range(2):
        load_sessions(warehouse, sessions_df.where(~is_late), "first/load.1")
        load_sessions(warehouse, sessions_df.where(is_late), "second")
        warehouse.sessions.compact([june(30), date(1999, 1, 1)])
    assert_same_rows(warehouse.sessions.read(), sessions_df)
    files = warehouse.sessions.read([june(30)]).inputFiles()
    assert [folder.name for folder in {Path(file).parent for file in files}] == [
        "shard_day=2024-06-30"
    ]


def test_load_name_cannot_be_reused_for_different_sessions(warehouse, awkward):
    sessions_df = awkward("web_sessions").where("shard_day = '2024-06-30'")
    load_sessions(warehouse, sessions_df, "june")
    load_sessions(warehouse, sessions_df.repartition(3), "june")
    with pytest.raises(SetupError, match="already loaded as 'june'"):
        load_sessions(
            warehouse,
            sessions_df.withColumn("visit_id", F.lit(-1).cast("long")),
            "june",
        )
    assert warehouse.sessions.read().count() == sessions_df.count() > 0


def test_read_skips_superseded_versions(spark, by_day, monkeypatch):
    root = Path(by_day.folder.path)
    (root / "_finished").mkdir(parents=True)
    for version in range(1, 1001):
        (root / f"version={version}/prediction_date={june(1)}").mkdir(parents=True)
        manifest = {
            "number": version,
            "version": version,
            "live": {str(june(1)): [version]},
            "labels": {},
        }
        (root / f"_finished/{version}.json").write_text(json.dumps(manifest))
    by_day.upsert(
        frame(spark, DATED_SCORES_SCHEMA, (june(1), "a", 0.1), (june(2), "b", 0.2))
    )

    accessed_names = []
    original_locate = Folder._locate
    monkeypatch.setattr(
        Folder,
        "_locate",
        lambda folder, name="": accessed_names.append(name)
        or original_locate(folder, name),
    )
    partition_df = by_day.read([june(1)])
    assert len(accessed_names) < 25 and all(
        name.removesuffix(".json").isdigit() for name in accessed_names
    )
    assert collect_rows(partition_df) == [(june(1), "a", 0.1)]
    assert all(
        f"version=1001/prediction_date={june(1)}" in file
        for file in partition_df.inputFiles()
    )
    assert len(by_day.superseded()) == 1000


def test_add_changes_keeps_latest_rows_across_compactions(
    spark, warehouse, latest, monkeypatch
):
    monkeypatch.setattr("lapsewatch.sources.tables.COMPACT_AFTER", 2)
    expected = {}
    for batch in range(5):
        changes = {
            f"only-{batch}": float(batch),
            "always": None if batch == 3 else float(batch),
        }
        latest.add_changes(frame(spark, SCORES_SCHEMA, *changes.items()))
        expected |= changes
        assert_same_rows(latest.read(), list(expected.items()))
        assert latest.pieces()[""] <= 2
    assert warehouse.superseded() == [
        f"{latest.folder.path}/version={version}" for version in range(1, 7)
    ]


@pytest.mark.parametrize(
    "host",
    [".".join(["a" * 63] * 4)[:253], "новости.пример-длинного-имени-газеты.рф", ""],
)
def test_edge_case_hostnames_can_be_ingested_exported_and_streamed(
    warehouse, awkward, host
):
    extracts_df = (
        awkward("landed_extracts")
        .where("run_mode = 'training'")
        .limit(5)
        .withColumn("website_url", F.lit(host))
    )
    landing = Landing(warehouse.folder / "landing")
    landing.deliver(extracts_df)
    ingest_landing(warehouse, landing)
    assert collect_rows(warehouse.raw_captures().select("website_url").distinct()) == [
        (host,)
    ]

    extract_table = get_extract_table(
        warehouse.folder, Capture(june(1), host), "training"
    )
    extract_table.replace(extracts_df)
    assert extract_table.read().count() == 5
    LiveFeatures(warehouse, host, PREDICTION_WINDOW).features.clear()


def test_every_session_is_either_clean_or_quarantined(warehouse, awkward):
    validated_table = quarantine_sessions(warehouse, awkward("web_sessions"))
    assert_same_rows(
        validated_table.read().drop("problems", "verdict"), awkward("web_sessions")
    )
    verdicts_df = (
        validated_table.read().select("verdict", F.size("problems") > 0).distinct()
    )
    assert_same_rows(verdicts_df, [("clean", False), ("quarantined", True)])


@pytest.mark.parametrize("faulty", [0, 300, 1000])
def test_quarantine_does_not_spill_or_shuffle_for_any_invalid_row_count(
    spark, warehouse, bytes_moved, faulty
):
    input_df = make_sessions_df(
        spark, *(session(None if i < faulty else str(i), june(1)) for i in range(1000))
    )
    sessions_df = stored(input_df.coalesce(1))
    output_tables = []
    assert (
        bytes_moved(
            lambda: output_tables.append(quarantine_sessions(warehouse, sessions_df))
        )
        == 0
    )
    (validated_table,) = output_tables
    expected = {
        verdict: count
        for verdict, count in [("clean", 1000 - faulty), ("quarantined", faulty)]
        if count
    }
    assert {
        verdict: validated_table.read([verdict]).count()
        for verdict in validated_table.pieces()
    } == expected
    assert_same_rows(validated_table.read().drop("problems", "verdict"), sessions_df)


def test_single_partition_compaction_does_not_spill_or_shuffle(
    spark, by_day, bytes_moved
):
    scores = [(june(1), str(i), 0.5) for i in range(1000)]
    by_day.replace(frame(spark, DATED_SCORES_SCHEMA, *scores))
    assert bytes_moved(lambda: by_day.compact([june(1)])) == 0
    assert_same_rows(by_day.read(), scores)


@pytest.mark.parametrize(
    "named", [[june(1)], [june(1), june(9)], [june(2), "2024-06-02"]]
)
def test_replace_writes_each_row_once_regardless_of_specified_partitions(
    spark, by_day, named
):
    scores = [
        (june(1), "a", 0.1),
        (june(2), "a", 0.2),
        (june(2), "b", None),
        (june(3), "a", 0.3),
    ]
    by_day.replace(frame(spark, DATED_SCORES_SCHEMA, *scores), partitions=named)
    assert_same_rows(by_day.read(), scores)
    assert by_day.pieces() == {str(june(day)): 1 for day in (1, 2, 3)}


def test_landing_zone_round_trips_extracts_and_ingestion_is_idempotent(
    warehouse, awkward, awkward_dir
):
    landing = Landing(warehouse.folder / "landing")
    ingest_landing(warehouse, landing)
    extracts_df = awkward("landed_extracts")
    landing.deliver(extracts_df)
    for mode, (landed_df, days) in landing.read(landing.drops()).items():
        expected_df = filter_by_mode(extracts_df, mode)
        assert_same_rows(landed_df.select(expected_df.columns), expected_df)
        assert days == warehouse.raw[mode].partitions_of(expected_df)

    ingest_landing(warehouse.copy_inputs(awkward_dir, "raw_captures"), landing)
    ingested_rows = collect_rows(warehouse.raw_captures())
    files = set(Path(warehouse.folder.path).rglob("*"))
    ingest_landing(warehouse, landing)
    assert set(Path(warehouse.folder.path).rglob("*")) == files
    landing.deliver(extracts_df)
    assert run_with_injected_crashes(lambda: ingest_landing(warehouse, landing)) == 3
    assert_same_rows(warehouse.raw_captures(), ingested_rows)
    assert (
        len(ingested_rows)
        == len({row[:4] for row in ingested_rows})
        > awkward("raw_captures").count()
    )


def test_publishing_handles_out_of_order_and_replayed_runs(
    warehouse, awkward, awkward_dir
):
    warehouse.copy_inputs(awkward_dir, "predictions", "prediction_history")
    scores_df = awkward("score_batches")
    run_keys = sorted(
        scores_df.select("scored_at", "prediction_date").distinct().collect(),
        reverse=True,
    )
    run_dfs = [
        scores_df.where(
            (scores_df.scored_at == scored_at) & (scores_df.prediction_date == day)
        )
        for scored_at, day in run_keys
    ]
    for batch_df in [*run_dfs, scores_df]:
        for merge in (
            publishing.merge_latest,
            publishing.merge_history,
            publishing.merge_statistics,
        ):
            merge(warehouse, batch_df)

    latest_scores_sql = (
        f"SELECT client_id, prediction FROM ({publishing_sql.MERGED_LATEST_SCORES})"
    )
    assert_matches_sql(
        warehouse.predictions.read().select("client_id", "prediction"),
        latest_scores_sql,
        awkward_dir,
    )
    assert_matches_sql(
        warehouse.history.read().drop("scored_at"),
        publishing_sql.MERGED_HISTORY,
        awkward_dir,
    )
    statistics_df = warehouse.statistics.read().drop("scored_at")
    assert_matches_sql(statistics_df, publishing_sql.LAST_RUN_RISK_COUNTS, awkward_dir)


def test_access_logging_is_idempotent(warehouse, awkward, awkward_dir):
    requests_df = awkward("api_requests")
    for batch_df in (requests_df.where("request_id < 700"), requests_df, requests_df):
        publishing.log_access(warehouse, batch_df, awkward("predictions"))
    assert_matches_sql(
        warehouse.access_log.read().drop("log_day"), serving_sql.ACCESS_LOG, awkward_dir
    )


def test_exported_pages_are_partitioned_by_prediction_date(warehouse, awkward):
    history_df = awkward("prediction_history")
    partition_dirs = {
        Path(file).parent.name
        for file in publishing.export_pages(warehouse, history_df).read().inputFiles()
    }
    assert partition_dirs == {
        f"prediction_date={row.prediction_date}" for row in history_df.collect()
    }


def test_incremental_sliding_totals_match_full_rebuild_and_are_idempotent(
    warehouse, awkward
):
    sessions_df = awkward("web_sessions")
    incremental, rebuilt = (
        SlidingWindowTotals(warehouse.folder / name, SITE)
        for name in ("moved", "rebuilt")
    )
    incremental.rebuild(sessions_df, PREDICTION_WINDOW.shifted(-1))
    with pytest.raises(SetupError, match="cannot be moved"):
        incremental.move_to(sessions_df, PREDICTION_WINDOW.shifted(1))
    for window in (PREDICTION_WINDOW, PREDICTION_WINDOW, PREDICTION_WINDOW.shifted(1)):
        incremental.move_to(
            sessions_df.where(
                F.col("shard_day").isin(window.shifted(-1).first, window.last)
            ),
            window,
        )
        rebuilt.rebuild(sessions_df, window)
        totals_df = incremental.table.read().where("sessions > 0")
        assert_same_rows(
            totals_df.drop("change_kind"), rebuilt.table.read().drop("change_kind")
        )


def test_sliding_totals_include_late_arriving_rows(warehouse, awkward):
    sessions_df = awkward("web_sessions")
    last_updated = at(june(15))
    incremental, rebuilt = (
        SlidingWindowTotals(warehouse.folder / name, SITE)
        for name in ("moved", "rebuilt")
    )
    incremental.rebuild(
        sessions_df.where(F.col("exported_at") <= last_updated),
        PREDICTION_WINDOW.shifted(-1),
    )
    incremental.move_to(sessions_df, PREDICTION_WINDOW, last_updated)
    rebuilt.rebuild(sessions_df, PREDICTION_WINDOW)
    totals_df = incremental.table.read().where("sessions > 0")
    assert_same_rows(
        totals_df.drop("change_kind"), rebuilt.table.read().drop("change_kind")
    )


def test_saved_site_models_reproduce_their_predictions(warehouse, awkward):
    captures_df = filter_by_mode(awkward("raw_captures"), "training")
    training_scores_df = train_per_site(warehouse, captures_df)
    thresholds_df = (
        get_site_models_table(warehouse).read().select("website_url", "threshold")
    )
    rescored_df = score_per_site(warehouse, captures_df).join(
        thresholds_df, "website_url"
    )
    assert_same_rows(rescored_df, training_scores_df.select(rescored_df.columns))


def test_workspace_is_created_under_configured_checkpoint_dir(spark):
    assert create_workspace(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
