"""End-to-end CLI tests, from an empty warehouse to a score lookup."""

import json
from datetime import datetime

import pytest

from lapsewatch.cli import main
from lapsewatch.queries.serving_sql import ALL_RESPONSES
from lapsewatch.session import create_local_dataframe
from lapsewatch.sources.tracker import TRACKER_EXPORT_SCHEMA
from tests.awkward import KIOSK_CLIENT_ID, SITE, june
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args):
        main([*map(str, args), "--warehouse", warehouse.folder.path])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_load_train_predict_and_read_for_all_sites(run, awkward_dir):
    run("load-sessions", f"{awkward_dir}/web_sessions.parquet", "--name", "everything")
    (training_run,) = run("train", "--day", "2024-06-30", "--threshold", "session_gap")
    assert [model["unique_hash"] for model in run("models")] == [
        training_run["unique_hash"]
    ]
    assert [(row["status"], row["is_current"]) for row in run("runs")] == [
        ("valid", True)
    ]

    (counts,) = run("predict", "--day", "2024-07-01")
    scores, cursor_args = {}, []
    for _ in range(0, counts["scored"], 100):
        (page,) = run("page", "--day", "2024-07-01", *cursor_args)
        scores |= {row["client_id"]: row["prediction"] for row in page["scores"]}
        cursor_args = ["--cursor", page["next_page"]]
    assert page["next_page"] is None and len(scores) == counts["scored"] > 100
    assert run("score", KIOSK_CLIENT_ID)[0]["prediction"] == scores[KIOSK_CLIENT_ID]
    assert run("score", "nobody") == [
        {"client_id": "nobody", "status": "not_found", "prediction": None}
    ]

    run("predict", "--day", "2024-07-01", "--refit-scaler")
    assert run("score", KIOSK_CLIENT_ID)[0]["prediction"] != scores[KIOSK_CLIENT_ID]


def test_imported_tables_support_backfill_and_streaming(run, awkward_dir, caplog):
    run("import-tables", awkward_dir, "web_sessions", "model_registry", "saved_models")
    counts = run("backfill", "--first", june(17), "--last", june(18), "--site", SITE)
    assert [row["prediction_date"] for row in counts] == ["2024-06-18"]
    assert "1 of the 2 days are not scored" in caplog.text

    run("stream", "scores", awkward_dir, "--files-per-batch", 2)
    assert run("statistics", "--day", june(27))[0]["scored"] > 0


def test_lookups_validate_ids_and_log_misses(run, warehouse, awkward_dir):
    run("import-tables", awkward_dir, "predictions")
    assert [
        run("score", client_id)[0]["status"] for client_id in ("nobody", "no body")
    ] == ["not_found", "invalid_id"]
    assert collect_rows(
        warehouse.access_log.read().select("client_id", "prediction")
    ) == [("nobody", -1)]


def test_serving_and_logging_requests_is_idempotent(
    spark, run, warehouse, awkward_dir, tmp_path
):
    run(
        "import-tables",
        awkward_dir,
        "predictions",
        "prediction_history",
        "model_registry",
    )
    run("publish", f"{awkward_dir}/score_batches.parquet")
    log_snapshots = []
    for output_dir in (tmp_path / "first", tmp_path / "again"):
        run("serve", f"{awkward_dir}/api_requests.parquet", "--output", output_dir)
        assert_matches_sql(
            spark.read.parquet(str(output_dir)), ALL_RESPONSES, awkward_dir
        )
        log_snapshots.append(collect_rows(warehouse.access_log.read()))
    assert_same_rows(*log_snapshots)
    assert any(prediction == -1 for _, _, prediction, _ in log_snapshots[0])


def test_permanent_error_prints_one_line_and_exits_nonzero(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("predict", "--day", "2024-07-01", "--site", SITE)
    assert exc_info.value.code == 1
    assert (
        capsys.readouterr().err
        == "lapsewatch: the registry has no valid training run; train a model first\n"
    )


def test_tracker_tables_load_into_daily_shards(spark, run, warehouse, tmp_path):
    visit = {
        "visitId": 5,
        "clientId": "1.2",
        "date": "20240601",
        "visitStartTime": 1717243200,
        "totals": {"visits": 1, "hits": 3, "timeOnSite": 70, "pageviews": 2},
        "device": {"deviceCategory": "mobile"},
        "hits": [
            {
                "hitNumber": 1,
                "time": 2500,
                "type": "PAGE",
                "page": {"hostname": SITE, "pagePath": "/a"},
            }
        ],
    }
    for day in ("20240531", "20240602"):
        create_local_dataframe(spark, [visit], TRACKER_EXPORT_SCHEMA).write.parquet(
            f"{tmp_path}/export_20240701/sessions_{day}"
        )
    for _ in range(2):
        run(
            "load-tracker-days",
            tmp_path / "export_20240701",
            "--first",
            june(1),
            "--last",
            june(3),
        )

    totals = {
        "visits": 1,
        "bounces": None,
        "hits": 3,
        "time_on_site": 70,
        "page_views": 2,
    }
    hit = {
        "hit_number": 1,
        "offset_seconds": 2,
        "hit_type": "PAGE",
        "page": {"hostname": SITE, "page_path": "/a"},
    }
    assert collect_rows(warehouse.sessions.read().drop("exported_at")) == [
        (
            5,
            "1.2",
            "20240601",
            datetime(2024, 6, 1, 12),
            totals,
            {"device_category": "mobile"},
            [hit],
            june(2),
        )
    ]


def test_query_command_writes_parquet_output(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "session_filter_funnel",
            awkward_dir,
            "--output",
            str(tmp_path / "funnel"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 12
