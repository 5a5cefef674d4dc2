"""Streams reach the same result whatever the arrival order, batch sizes, stops and crashes."""

import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lapsewatch import cli
from lapsewatch.errors import NoValidModelError
from lapsewatch.queries import streams, streams_sql
from lapsewatch.queries.defaults import LAST_FULL_DAY, PREDICTION_WINDOW, SITE
from lapsewatch.sources.inputs import read_input, stream_input
from lapsewatch.sources.tables import COMPACT_AFTER, Table
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.clients import ChurnAlerts, LiveScores
from tests.awkward import at, generate_edge_case_tables, june, write_table
from tests.compare import assert_matches_sql, collect_rows
from tests.crashes import run_with_injected_crashes
from tests.rows import session

STREAMS = {
    streams.stream_session_ingest: ("web_sessions", streams_sql.INGESTED_SHARD_SIZES),
    streams.stream_client_features: ("web_sessions", streams_sql.LIVE_FEATURES),
    streams.stream_live_scores: ("web_sessions", streams_sql.LIVE_SCORES),
    streams.stream_churn_alerts: ("web_sessions", streams_sql.CHURN_ALERTS),
    streams.stream_capture_totals: (
        "landed_extracts",
        streams_sql.MERGED_CAPTURE_TOTALS,
    ),
    streams.stream_score_publishing: ("score_batches", streams_sql.PUBLISHED_DAYS),
    streams.stream_lookup_traffic: ("api_requests", streams_sql.HOURLY_LOOKUPS),
}


class ResumableWarehouse(Warehouse):
    """Takes its copies of the inputs only once, so that a query run on it again carries on."""

    copied = False

    def copy_inputs(self, data_dir, *names):
        if not self.copied:
            super().copy_inputs(data_dir, *names)
        self.copied = True
        return self


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_shuffled_batches_with_a_crash_at_every_write(
    spark, tmp_path, monkeypatch, query
):
    source, sql = STREAMS[query]
    tables = generate_edge_case_tables(seed=11)
    inputs = tmp_path / "inputs"
    arriving = tables.pop(source)
    random.Random(3).shuffle(arriving)
    for name, rows in tables.items():
        write_table(inputs / f"{name}.parquet", name, rows)
    kept = ResumableWarehouse(spark, str(tmp_path / "warehouse"))
    monkeypatch.setattr(Warehouse, "scratch", lambda _: kept)
    monkeypatch.setattr(
        streams, "stream_input", partial(stream_input, files_per_batch=1)
    )

    def arrive(name, rows):
        write_table(inputs / f"{source}.parquet" / f"{name}.parquet", source, rows)

    half = len(arriving) // 2
    arrive("first", arriving[:half])
    assert_matches_sql(query(spark, str(inputs)), sql, inputs)

    arrive("second", arriving[half:-20])
    assert run_with_injected_crashes(lambda: query(spark, str(inputs))) > 0

    arrive("empty", [])
    arrive("last", arriving[-20:])
    assert_matches_sql(query(spark, str(inputs)), sql, inputs)


def test_a_log_partitioned_by_day_can_be_streamed_and_a_missing_one_cannot(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_client_features(spark, str(tmp_path))
    log = read_input(spark, awkward_dir, "web_sessions")
    log.write.partitionBy("shard_day").parquet(str(tmp_path / "web_sessions.parquet"))
    assert_matches_sql(
        streams.stream_client_features(spark, str(tmp_path)),
        streams_sql.LIVE_FEATURES,
        awkward_dir,
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Delivers sessions as one more file and lets a job catch up with them."""
    folder = tmp_path / "web_sessions.parquet"

    def deliver(job, *sessions):
        write_table(
            folder / f"{len(list(folder.glob('*')))}.parquet",
            "web_sessions",
            list(sessions),
        )
        return job.catch_up(stream_input(spark, str(tmp_path), "web_sessions"))

    return deliver


def test_late_sessions_change_and_withdraw_alerts(
    warehouse, awkward_dir, feed, monkeypatch
):
    monkeypatch.setattr("lapsewatch.sources.tables.COMPACT_AFTER", 2)
    job = ChurnAlerts(warehouse.copy_inputs(awkward_dir, "model_registry"), SITE)
    gap = timedelta(int(job.threshold) + 1)
    left = june(1)
    today = left + gap + timedelta(1)

    assert collect_rows(feed(job, session("a", left)).alerts(today)) == []
    assert collect_rows(feed(job, session("a", left)).alerts(today)) == [
        ("a", left, left + gap, None)
    ]
    assert collect_rows(job.alerts(left + gap - timedelta(1))) == []
    assert collect_rows(feed(job, session("a", today)).alerts(today)) == [
        ("a", left, left + gap, today)
    ]
    assert collect_rows(feed(job, session("a", left + gap)).alerts(today)) == []


def test_a_live_score_goes_when_a_feature_turns_negative_and_comes_back(
    warehouse, awkward_dir, feed
):
    job = LiveScores(
        warehouse.copy_inputs(awkward_dir, "model_registry", "saved_models"),
        SITE,
        PREDICTION_WINDOW,
    )
    assert feed(job, session("a", june(1))).scores().count() == 0
    assert feed(job, session("a", june(2))).scores().first().sessions == 2
    assert feed(job, session("a", june(3), hits=0, page_views=9)).scores().count() == 0
    assert feed(job, session("a", june(4), hits=30)).scores().first().sessions == 4


def test_live_scores_keep_their_first_model_across_restarts(warehouse, awkward_dir):
    warehouse.copy_inputs(awkward_dir, "model_registry", "saved_models")
    first = LiveScores(warehouse, SITE, PREDICTION_WINDOW).model
    warehouse.registry.clear()
    assert LiveScores(warehouse, SITE, PREDICTION_WINDOW).model == first


def test_streams_that_need_a_model_fail_without_one(warehouse):
    with pytest.raises(NoValidModelError):
        LiveScores(warehouse, SITE, PREDICTION_WINDOW)
    with pytest.raises(NoValidModelError):
        ChurnAlerts(warehouse, SITE, LAST_FULL_DAY)


def make_fixed_size_batch(table: str, number: int) -> list[dict]:
    """Ten rows of new clients. They all fall on one stored day, but for sessions, which come a day at a time."""
    day, moment = june(1), at(june(1), 12)
    rows = {
        "web_sessions": session("", day + timedelta(number)) | {"visit_id": number},
        "landed_extracts": {
            "run_mode": "training",
            "day_of_data_capture": day,
            "website_url": SITE,
            "sessions": 2,
        },
        "score_batches": {
            "prediction_date": day,
            "scored_at": moment,
            "prediction": 0.5,
        },
        "api_requests": {
            "requested_at": moment,
            "authorized": True,
            "route": "getprediction",
        },
    }
    return [
        rows[table] | {"client_id": f"{number}.{row}", "request_id": 10 * number + row}
        for row in range(10)
    ]


def test_a_batch_costs_the_same_after_thirty_others(
    spark, awkward_dir, tmp_path, monkeypatch
):
    session_of_streams = spark.newSession()
    session_of_streams.conf.set("spark.sql.shuffle.partitions", 1)
    batches = defaultdict(list)
    scan = Table._scan
    save = Table._save

    def count_rows(table, folders):
        job = Path(table.folder.path).relative_to(tmp_path).parts[0]
        files = (file for folder in folders for file in Path(folder).rglob("*.parquet"))
        if batches[job]:
            batches[job][-1] += sum(pq.read_metadata(file).num_rows for file in files)

    def counted_save(table, rows, target, partitions):
        written = save(table, rows, target, partitions)
        count_rows(table, [target.path])
        return written

    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, live: count_rows(table, table._paths(live)) or scan(table, live),
    )
    monkeypatch.setattr(Table, "_save", counted_save)

    def run(name):
        table, make_job = cli.STREAM_JOBS[name]
        warehouse = Warehouse(session_of_streams, str(tmp_path / name)).copy_inputs(
            awkward_dir, "model_registry"
        )
        job = make_job(warehouse, SimpleNamespace(site=SITE))
        job.store = lambda *batch, store=job.store: batches[name].append(0) or store(
            *batch
        )
        for number in range(31):
            write_table(
                tmp_path / name / f"{table}.parquet" / f"{number}.parquet",
                table,
                make_fixed_size_batch(table, number),
            )
        job.catch_up(
            stream_input(
                session_of_streams, str(tmp_path / name), table, files_per_batch=1
            )
        )

    names = ["sessions", "extracts", "capture-totals", "scores", "alerts", "traffic"]
    with ThreadPoolExecutor(len(names)) as pool:
        list(pool.map(run, names))
    for name in names:
        *ordinary, _compacting = sorted(batches[name])
        # A batch writes its own ten rows and a row of counts. It reads a row of counts for each unmerged batch,
        # and reads and writes the day's row of statistics.
        assert len(ordinary) == 30 and max(ordinary) <= 10 + 1 + COMPACT_AFTER + 2, name
