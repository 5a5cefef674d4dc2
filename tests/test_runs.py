"""End-to-end tests for pipeline runs: persisted outputs, failure handling, recovery and idempotency."""

import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pytest import approx

from lapsewatch.errors import (
    AlreadyWrittenError,
    NoValidModelError,
    SetupError,
    TrainingDataError,
)
from lapsewatch.operators.captures import filter_by_mode
from lapsewatch.operators.registry import (
    RunId,
    load_current_model,
    get_current_run,
    get_window_lengths,
)
from lapsewatch.operators.scaling import get_valid_rows
from lapsewatch.operators.splits import with_split
from lapsewatch.plans import stages
from lapsewatch.plans.backfill import backfill_labels, backfill_scores
from lapsewatch.plans.catch_up import Retries, catch_up
from lapsewatch.plans.ingest import load_sessions
from lapsewatch.plans.prediction import PredictionRun, score_and_publish
from lapsewatch.plans.reload import reload_history
from lapsewatch.plans.serving import read_risk_statistics
from lapsewatch.plans.training import TrainingRun
from lapsewatch.queries import runs
from lapsewatch.queries.defaults import CAPTURE, SITE, WEEKLY_CAPTURES
from lapsewatch.sources.avro import get_extract_table
from lapsewatch.sources.inputs import read_input, stream_input
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.ingest import ScorePublisher
from lapsewatch.windows import DayWindow
from tests.awkward import at, june, write_table
from tests.compare import assert_same_rows, collect_rows
from tests.crashes import (
    SimulatedCrash,
    FirstWriteCrashPolicy,
    crash_when,
    run_with_injected_crashes,
)

STORED_TABLES = (
    "model_registry",
    "saved_models",
    "predictions",
    "prediction_history",
    "config_writes",
)
IMMEDIATE_RETRIES = Retries(times=3, pause=timedelta(0))


@pytest.fixture
def sessions(spark, awkward_dir):
    return read_input(spark, awkward_dir, "web_sessions")


@pytest.fixture
def stocked(spark, awkward_dir):
    """Return a factory for scratch warehouses seeded with copies of STORED_TABLES."""
    return lambda: Warehouse.scratch(spark).copy_inputs(awkward_dir, *STORED_TABLES)


def published(warehouse) -> list[list]:
    """Collect the three published tables, truncating the scored_at microseconds that sequence same-day reruns."""
    tables = (warehouse.predictions, warehouse.history, warehouse.statistics)
    return [
        collect_rows(
            table.read().withColumn(
                "scored_at", F.date_trunc("millisecond", "scored_at")
            )
        )
        for table in tables
    ]


def assert_published(warehouse, expected):
    for actual_rows, expected_rows in zip(published(warehouse), expected):
        assert_same_rows(actual_rows, expected_rows)


def test_training_persists_every_stage_and_registers_model_last(
    stocked, sessions, awkward_dir
):
    warehouse = stocked().copy_inputs(awkward_dir, "raw_captures", "training_features")
    run = TrainingRun(warehouse, CAPTURE).run(sessions)
    files = run.files

    assert re.fullmatch(r"2024-07-01_[0-9a-f]{20}", files.name)
    pending, valid = (
        warehouse.registry.read()
        .where(run.run_id.owns_row())
        .orderBy("tstamp")
        .collect()
    )
    assert (
        pending.is_model_valid,
        pending.threshold,
        pending.accuracy,
        pending.loss,
    ) == (False, 0, 0, 0)
    assert (
        valid.is_model_valid and valid.threshold == files.load("threshold")["threshold"]
    )
    assert files.load("scores") == {"loss": valid.loss, "accuracy": valid.accuracy}

    assert list(
        Path(files.folder.path).glob(
            "2024-03-03_2024-05-01_news.example.com.avro/*/*.avro"
        )
    )
    capture_keys_df = (
        warehouse.raw["training"]
        .read()
        .select("day_of_data_capture", "website_url")
        .distinct()
    )
    assert collect_rows(capture_keys_df) == [(CAPTURE.day, SITE)]
    assert_same_rows(warehouse.features["training"].read(), files.features.read())
    rejected_df = files.set_aside.read()
    assert (
        rejected_df.count()
        == rejected_df.where("reason LIKE 'negative _%'").count()
        > 0
    )
    assert (
        rejected_df.count() + files.scaled.read().count()
        == files.features.read().count()
    )

    run_id, model = load_current_model(
        warehouse.registry.read(), warehouse.saved_models.read()
    )
    assert run_id == run.run_id
    reloaded_scores_df = model.score(get_valid_rows(files.features.read())).select(
        "client_id", "prediction"
    )
    training_scores_df = stages.score_training_clients(files).select(
        "client_id", "prediction"
    )
    assert sorted(collect_rows(reloaded_scores_df)) == sorted(
        collect_rows(training_scores_df)
    )


def test_training_recovers_from_crash_at_every_write(stocked, sessions):
    baseline, recovered = stocked(), stocked()
    expected = TrainingRun(baseline, CAPTURE).run(sessions)
    assert (
        run_with_injected_crashes(
            lambda: TrainingRun(recovered, CAPTURE, expected.run_id).run(sessions)
        )
        > 20
    )

    files = recovered.training_run(expected.run_id)
    columns = ["unique_hash", "day_as_str", "is_model_valid", "threshold"]
    assert_same_rows(
        recovered.registry.read().select(columns),
        baseline.registry.read().select(columns),
    )
    assert recovered.saved_models.read().count() == baseline.saved_models.read().count()
    assert_same_rows(recovered.raw["training"].read(), baseline.raw["training"].read())
    assert_same_rows(
        recovered.features["training"].read(), baseline.features["training"].read()
    )
    assert_same_rows(files.scaled.read(), expected.files.scaled.read())
    assert files.load("scores") == approx(expected.files.load("scores"), abs=1e-4)


def test_training_resumes_without_sessions_and_ignores_intervening_run(
    stocked, sessions
):
    warehouse = stocked()
    previous_run_id, _ = get_current_run(warehouse.registry.read())
    interrupted_run = TrainingRun(warehouse, CAPTURE)
    with crash_when(lambda path: path.endswith("threshold.json")), pytest.raises(
        SimulatedCrash
    ):
        interrupted_run.run(sessions)
    assert get_current_run(warehouse.registry.read())[0] == previous_run_id
    client_count = warehouse.raw["training"].read().count()

    TrainingRun(warehouse, replace(CAPTURE, day=june(30), training_days=30)).run(
        sessions
    )
    assert warehouse.raw["training"].read().count() != client_count
    with pytest.raises(SetupError, match="cannot go on"):
        TrainingRun(
            warehouse, replace(CAPTURE, training_days=90), interrupted_run.run_id
        ).run(sessions)
    resumed_run = TrainingRun(warehouse, CAPTURE, interrupted_run.run_id).run(
        sessions=None
    )
    assert resumed_run.files.features.read().count() == client_count


@pytest.mark.parametrize(
    "kept", ["shard_day = '2024-05-01' AND session_date = '20240501'", "false"]
)
def test_training_without_both_labels_fails_and_stays_pending(
    warehouse, sessions, kept
):
    with pytest.raises(TrainingDataError, match="churned"):
        TrainingRun(warehouse, CAPTURE).run(sessions.where(kept))
    assert [row.is_model_valid for row in warehouse.registry.read().collect()] == [
        False
    ]


def test_training_with_empty_test_split_fails_and_stays_pending(warehouse, sessions):
    with pytest.raises(TrainingDataError, match="test split"):
        TrainingRun(warehouse, CAPTURE).run(
            with_split(sessions).where("split_name != 'test'")
        )
    assert [row.is_model_valid for row in warehouse.registry.read().collect()] == [
        False
    ]


def test_committed_labelled_dataset_is_not_overwritten(spark, warehouse, awkward_dir):
    run = warehouse.training_run(RunId.new(CAPTURE.day))
    captures_df = filter_by_mode(
        read_input(spark, awkward_dir, "raw_captures"), "training"
    )
    stages.label_clients(warehouse, run, captures_df)
    with pytest.raises(AlreadyWrittenError):
        stages.label_clients(warehouse, run, captures_df.limit(1))
    assert (
        warehouse.features["training"].read().count() == run.features.read().count() > 1
    )


def test_prediction_publishes_to_all_three_tables_and_is_idempotent(stocked, sessions):
    warehouse = stocked()
    initial_history = collect_rows(warehouse.history.read())
    run = PredictionRun(warehouse, CAPTURE).run(sessions)

    scores_df = run.scores().select("client_id", "prediction")
    assert_same_rows(
        warehouse.history.read([CAPTURE.day]).select(scores_df.columns), scores_df
    )
    assert_same_rows(
        warehouse.history.read().where(F.col("prediction_date") < CAPTURE.day),
        initial_history,
    )
    (counts,) = warehouse.statistics.read().collect()
    assert (
        counts.loyal + counts.neutral + counts.churning + counts.lost
        == counts.scored
        == scores_df.count()
    )
    assert (
        scores_df.count() + run.files.set_aside.read().count()
        == warehouse.features["prediction"].read().count()
    )

    first_run_tables = published(warehouse)
    rerun = PredictionRun(warehouse, CAPTURE).run(sessions)
    assert rerun.files.name != run.files.name
    assert_published(warehouse, first_run_tables)


def test_late_arriving_score_does_not_overwrite_rerun_statistics(
    spark, stocked, sessions, tmp_path
):
    warehouse = stocked()
    first_run_count = PredictionRun(warehouse, CAPTURE).run(sessions).scores().count()
    rerun_count = (
        PredictionRun(warehouse, CAPTURE)
        .run(sessions.where("crc32(client_id) % 3 = 0"))
        .scores()
        .count()
    )
    run_counts_df = (
        warehouse.history.read([CAPTURE.day])
        .groupBy("scored_at")
        .count()
        .orderBy("scored_at")
    )
    assert [row["count"] for row in run_counts_df.collect()] == [
        first_run_count - rerun_count,
        rerun_count,
    ]

    late_score = {
        "client_id": "late",
        "prediction_date": CAPTURE.day,
        "scored_at": at(CAPTURE.day, 1),
        "prediction": 0.1,
    }
    write_table(tmp_path / "score_batches.parquet", "score_batches", [late_score])
    ScorePublisher(warehouse).catch_up(
        stream_input(spark, str(tmp_path), "score_batches")
    )
    assert read_risk_statistics(warehouse, CAPTURE.day).first().scored == rerun_count
    assert warehouse.history.read([CAPTURE.day]).count() == first_run_count + 1


def test_prediction_recovers_from_crash_at_every_write(stocked, sessions):
    baseline = stocked()
    recovered = stocked()
    rerun_capture = replace(CAPTURE, day=june(23))
    PredictionRun(baseline, rerun_capture).run(sessions)
    assert (
        run_with_injected_crashes(
            lambda: PredictionRun(recovered, rerun_capture).run(sessions)
        )
        > 15
    )
    assert_published(recovered, published(baseline))


def test_task_retries_do_not_change_results(stocked, sessions):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    baseline, recovered = stocked(), stocked()
    PredictionRun(baseline, CAPTURE).run(sessions)
    flaky_df = sessions.mapInArrow(fail_at_end_of_first_attempt, sessions.schema)
    load_sessions(recovered, flaky_df, "everything")
    PredictionRun(recovered, CAPTURE).run(flaky_df)
    assert recovered.sessions.read().count() == sessions.count()
    assert_published(recovered, published(baseline))


def test_resumed_prediction_uses_original_model(stocked, sessions):
    baseline, recovered = stocked(), stocked()
    PredictionRun(baseline, CAPTURE).run(sessions)
    with crash_when(lambda path: "/history/" in path), pytest.raises(SimulatedCrash):
        PredictionRun(recovered, CAPTURE).run(sessions)
    TrainingRun(recovered, CAPTURE).run(sessions)
    PredictionRun(recovered, CAPTURE).run(sessions=None)
    assert_published(recovered, published(baseline))


def test_prediction_without_valid_model_leaves_tables_unchanged(
    spark, warehouse, sessions, awkward_dir
):
    warehouse.copy_inputs(awkward_dir, "prediction_features", "saved_models")
    warehouse.registry.replace(
        read_input(spark, awkward_dir, "model_registry").where("NOT is_model_valid")
    )
    features_df = warehouse.features["prediction"].read()
    with pytest.raises(NoValidModelError):
        PredictionRun(warehouse, CAPTURE).run(sessions)
    with pytest.raises(NoValidModelError):
        score_and_publish(warehouse, features_df, CAPTURE.day)
    assert warehouse.features["prediction"].read().count() == features_df.count() > 0
    assert published(warehouse) == [[], [], []]


def test_scoring_stored_features_matches_full_run(stocked, sessions):
    baseline, scoring_only = stocked(), stocked()
    PredictionRun(baseline, CAPTURE).run(sessions)
    score_and_publish(scoring_only, baseline.features["prediction"].read(), CAPTURE.day)
    assert_published(scoring_only, published(baseline))


def test_reload_validates_window_lengths_before_replacing_settings_and_registry(
    stocked, sessions
):
    warehouse = stocked()
    settings = collect_rows(warehouse.settings.read())
    registry = collect_rows(warehouse.registry.read())
    with pytest.raises(SetupError, match="window lengths"):
        reload_history(warehouse, sessions, replace(CAPTURE, prediction_days=45))
    assert_same_rows(warehouse.settings.read(), settings)
    assert_same_rows(warehouse.registry.read(), registry)

    training_run, prediction_run = reload_history(
        warehouse, sessions, replace(CAPTURE, training_days=90, prediction_days=30)
    )
    assert get_window_lengths(warehouse.settings.read()) == (90, 30)
    assert_same_rows(
        warehouse.settings.read().groupBy("component_name").count(),
        [("churn", 2), ("Churn", 1)],
    )
    assert collect_rows(prediction_run.scores().select("unique_hash").distinct()) == [
        (training_run.run_id.unique_hash,)
    ]


def test_backfill_matches_daily_runs_and_preserves_latest_scores(stocked, sessions):
    daily = stocked()
    backfilled = stocked()
    window = DayWindow(june(24), june(26))
    latest_scores = collect_rows(backfilled.predictions.read())
    for day in window.days():
        PredictionRun(daily, replace(CAPTURE, day=day)).run(sessions)
    for _ in range(2):
        backfill_scores(backfilled, sessions, SITE, window)
        assert_published(backfilled, [latest_scores, *published(daily)[1:]])


def test_label_backfill_overwrites_only_requested_partition(warehouse, sessions):
    first_capture, second_capture = WEEKLY_CAPTURES[-2:]
    labelled_table = backfill_labels(
        warehouse, sessions, [first_capture, second_capture]
    )
    first_day_rows = collect_rows(labelled_table.read([first_capture.day]))
    backfill_labels(warehouse, sessions.limit(0), [second_capture])
    assert first_day_rows
    assert_same_rows(labelled_table.read(), first_day_rows)


def test_catch_up_matches_scheduled_runs_despite_failures(stocked, sessions):
    delayed = stocked()
    window = DayWindow(june(28), CAPTURE.day)
    crash_policy = FirstWriteCrashPolicy()
    with crash_when(
        lambda path: ("/scaled/" in path or "/history/" in path) and crash_policy(path)
    ):
        run_log = (
            catch_up(delayed, sessions, SITE, window, retries=IMMEDIATE_RETRIES)
            .orderBy("prediction_date")
            .collect()
        )
    assert [row.model_day for row in run_log] == [
        "2024-06-23",
        "2024-06-23",
        "2024-06-30",
        "2024-06-30",
    ]
    assert [(row.training_attempts, row.prediction_attempts) for row in run_log] == [
        (0, 3),
        (0, 2),
        (2, 2),
        (0, 2),
    ]

    baseline = stocked()
    for day in window.days():
        if day == june(30):
            baseline.registry.replace(delayed.registry.read())
            baseline.saved_models.replace(delayed.saved_models.read())
        scheduled_run = PredictionRun(baseline, replace(CAPTURE, day=day)).run(sessions)
        run_files = (delayed.prediction_run(day), scheduled_run.files)
        assert_same_rows(
            *(
                get_extract_table(
                    files.folder, scheduled_run.capture, "prediction"
                ).read()
                for files in run_files
            )
        )
        for stage in ("features", "set_aside", "scaled"):
            assert_same_rows(*(getattr(files, stage).read() for files in run_files))
    assert_published(delayed, published(baseline))
    assert_same_rows(
        delayed.raw["prediction"].read(), baseline.raw["prediction"].read()
    )
    assert_same_rows(
        delayed.features["prediction"].read(), baseline.features["prediction"].read()
    )

    rerun_log_df = catch_up(delayed, sessions, SITE, window, retries=IMMEDIATE_RETRIES)
    assert {
        (row.training_attempts, row.prediction_attempts)
        for row in rerun_log_df.collect()
    } == {(0, 0)}
    assert_published(delayed, published(baseline))
    assert_same_rows(delayed.registry.read(), baseline.registry.read())


def test_schedule_replay_scores_every_missed_day(spark, data_dir):
    run_log = (
        runs.replay_run_schedule(spark, data_dir).orderBy("prediction_date").collect()
    )
    assert [row.prediction_date for row in run_log] == DayWindow(
        june(24), june(24) + timedelta(13)
    ).days()
    assert [row.model_day for row in run_log] == ["2024-06-23"] * 6 + [
        "2024-06-30"
    ] * 7 + ["2024-07-07"]
    assert sum(row.training_attempts for row in run_log) == 2 and {
        row.prediction_attempts for row in run_log
    } == {1}
    assert all(
        row.scored == row.loyal + row.neutral + row.churning + row.lost > 0
        for row in run_log
    )


@pytest.mark.parametrize(
    ("error", "expected_calls"), [(OSError, 4), (TrainingDataError, 1)]
)
def test_retry_policy_limits_retries_and_fails_fast_on_non_retryable_errors(
    error, expected_calls
):
    calls = []

    def failing_job():
        calls.append(1)
        raise error

    with pytest.raises(error):
        IMMEDIATE_RETRIES.run(failing_job)
    assert len(calls) == expected_calls
