"""The command line: one command per job, for a scheduler or a person to call."""

from __future__ import annotations

import inspect
import json
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import queries
from lapsewatch.errors import LapsewatchError, SetupError
from lapsewatch.operators import registry
from lapsewatch.operators.labels import BY_RECENCY, THRESHOLD_METHODS
from lapsewatch.operators.paging import get_page
from lapsewatch.plans import ingest, serving
from lapsewatch.plans.backfill import backfill_scores
from lapsewatch.plans.catch_up import Retries, catch_up
from lapsewatch.plans.prediction import PredictionRun
from lapsewatch.plans.publishing import publish_batches
from lapsewatch.plans.reload import reload_history
from lapsewatch.plans.training import TrainingRun
from lapsewatch.session import build_session
from lapsewatch.sources.avro import Landing
from lapsewatch.sources.files import Folder
from lapsewatch.sources.inputs import stream_input
from lapsewatch.sources.schemas import (
    API_REQUESTS_SCHEMA,
    RUN_SCORES_SCHEMA,
    SESSIONS_SCHEMA,
)
from lapsewatch.sources.tracker import read_tracker_export
from lapsewatch.sources.warehouse import IMPORTABLE_TABLES, Warehouse
from lapsewatch.streaming.clients import ChurnAlerts, LiveFeatures, LiveScores
from lapsewatch.streaming.ingest import (
    CaptureTotals,
    DeliveryIngest,
    ScorePublisher,
    SessionIngest,
)
from lapsewatch.streaming.job import StreamJob
from lapsewatch.streaming.traffic import LookupTraffic
from lapsewatch.windows import PREDICTION, WINDOW_LENGTHS, Capture, DayWindow

# Each stream's input table, and how to make its job from the warehouse and the arguments.
STREAM_JOBS = {
    "sessions": ("web_sessions", lambda warehouse, args: SessionIngest(warehouse)),
    "extracts": ("landed_extracts", lambda warehouse, args: DeliveryIngest(warehouse)),
    "capture-totals": (
        "landed_extracts",
        lambda warehouse, args: CaptureTotals(warehouse),
    ),
    "scores": ("score_batches", lambda warehouse, args: ScorePublisher(warehouse)),
    "live-features": (
        "web_sessions",
        lambda warehouse, args: _build_windowed_job(LiveFeatures, warehouse, args),
    ),
    "live-scores": (
        "web_sessions",
        lambda warehouse, args: _build_windowed_job(LiveScores, warehouse, args),
    ),
    "alerts": (
        "web_sessions",
        lambda warehouse, args: ChurnAlerts(warehouse, args.site),
    ),
    "traffic": ("api_requests", lambda warehouse, args: LookupTraffic(warehouse)),
}


def import_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Replace warehouse tables with input tables."""
    warehouse.copy_inputs(args.data_dir, *args.tables)


def load_sessions(warehouse: Warehouse, args: Namespace) -> None:
    """Add a Parquet export of sessions to the daily shards. Loading it again under its name adds nothing."""
    ingest.load_sessions(
        warehouse,
        warehouse.spark.read.schema(SESSIONS_SCHEMA).parquet(args.path),
        args.name,
    )


def load_tracker_days(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the shards of some days with the tracker's daily tables. Days without a table stay."""
    sessions = read_tracker_export(
        Folder(warehouse.spark, args.path), DayWindow(args.first, args.last)
    )
    warehouse.sessions.replace_partitions(
        sessions, warehouse.sessions.partitions_of(sessions)
    )


def compact_sessions(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite the shards of some days in few files, after many small loads or stream batches."""
    warehouse.sessions.compact(DayWindow(args.first, args.last).days())


def ingest_extracts(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the Avro deliveries of a landing folder into the raw tables."""
    ingest.ingest_landing(warehouse, Landing(Folder(warehouse.spark, args.path)))


def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train, evaluate, save and register a model."""
    run_id = registry.RunId(str(args.day), args.run_hash) if args.run_hash else None
    run = TrainingRun(
        warehouse,
        _build_capture(warehouse, args),
        run_id,
        threshold_method=args.threshold,
    )
    _print_run(run.run(warehouse.sessions.read()))


def predict(warehouse: Warehouse, args: Namespace) -> None:
    """Score a day's returning clients and publish the scores, or finish a run that stopped."""
    PredictionRun(warehouse, _build_capture(warehouse, args), args.refit_scaler).run(
        warehouse.sessions.read()
    )
    statistics(warehouse, args)


def reload(warehouse: Warehouse, args: Namespace) -> None:
    """Start over with new window lengths: empty the registry, train and predict."""
    training, _ = reload_history(
        warehouse, warehouse.sessions.read(), _build_capture(warehouse, args)
    )
    _print_run(training)
    statistics(warehouse, args)


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute the history and the risk counts of past days."""
    days = DayWindow(args.first, args.last)
    _, prediction_days = _resolve_window_lengths(warehouse, args)
    backfill_scores(
        warehouse, warehouse.sessions.read(), args.site, days, prediction_days
    )
    _print_rows(
        warehouse.statistics.read()
        .where(days.holds("prediction_date"))
        .orderBy("prediction_date")
    )


def replay(warehouse: Warehouse, args: Namespace) -> None:
    """Make up missed weekly and daily runs in time order."""
    days = DayWindow(args.first, args.last)
    retries = Retries(args.retries, timedelta(minutes=args.retry_minutes))
    log = catch_up(
        warehouse,
        warehouse.sessions.read(),
        args.site,
        days,
        *_resolve_window_lengths(warehouse, args),
        retries,
    )
    _print_rows(log.orderBy("prediction_date"))


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Follow an input table as its files arrive, carrying on from the last stop."""
    table, make_job = STREAM_JOBS[args.name]
    arriving = stream_input(warehouse.spark, args.data_dir, table, args.files_per_batch)
    make_job(warehouse, args).start(arriving, args.every).awaitTermination()


def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a Parquet table of finished runs' scores into the latest scores, the history and the risk counts."""
    publish_batches(
        warehouse, warehouse.spark.read.schema(RUN_SCORES_SCHEMA).parquet(args.path)
    )


def serve(warehouse: Warehouse, args: Namespace) -> None:
    """Answer a Parquet table of requests of any kind, and log its lookups."""
    requests = warehouse.spark.read.schema(API_REQUESTS_SCHEMA).parquet(args.path)
    serving.serve(warehouse, requests).write.parquet(args.output)


def score(warehouse: Warehouse, args: Namespace) -> None:
    """Print a client's latest score, or why there is none, and log the lookup."""
    _print_rows(serving.look_up_prediction(warehouse, args.client_id))


def page(warehouse: Warehouse, args: Namespace) -> None:
    """Print a page of a day's scores and the cursor of the next one."""
    scores, cursor = get_page(warehouse.history.read([args.day]), args.day, args.cursor)
    _print_json(
        {
            "scores": [
                {"client_id": client, "prediction": value} for client, value in scores
            ],
            "next_page": cursor,
        }
    )


def statistics(warehouse: Warehouse, args: Namespace) -> None:
    """Print a day's risk counts."""
    _print_rows(serving.read_risk_statistics(warehouse, args.day))


def models(warehouse: Warehouse, args: Namespace) -> None:
    """Print accuracy and loss of the newest valid models."""
    _print_rows(registry.model_statistics(warehouse.registry.read()))


def runs(warehouse: Warehouse, args: Namespace) -> None:
    """Print the status of every training run."""
    status = registry.run_status(
        warehouse.registry.read(), warehouse.saved_models.read()
    )
    _print_rows(status.orderBy("day_as_str", "opened_at"))


def superseded(warehouse: Warehouse, args: Namespace) -> None:
    """Print the folders that the tables no longer use."""
    for path in warehouse.superseded():
        print(path)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    names = (
        found.name
        for found in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: function
        for module in map(import_module, names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "lapsewatch", description="Visitor churn analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=shared
        )
        command.set_defaults(job=job)
        return command

    stored, path, day, days, site, lengths = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    path.add_argument("path")
    day.add_argument("--day", required=True, type=date.fromisoformat)
    days.add_argument("--first", required=True, type=date.fromisoformat)
    days.add_argument("--last", required=True, type=date.fromisoformat)
    site.add_argument("--site", help="hostname; without it, all sites count together")
    start_over = add(reload, stored, day, site)
    for length in ("--training-days", "--prediction-days"):
        lengths.add_argument(length, type=int, help="default: the stored setting")
        start_over.add_argument(length, type=int, required=True, choices=WINDOW_LENGTHS)

    command = add(import_tables, stored)
    command.add_argument("data_dir")
    command.add_argument("tables", nargs="+", choices=IMPORTABLE_TABLES)
    add(load_sessions, stored, path).add_argument(
        "--name", required=True, help="names this export"
    )
    add(load_tracker_days, stored, path, days)
    add(compact_sessions, stored, days)
    add(ingest_extracts, stored, path)
    command = add(train, stored, day, site, lengths)
    command.add_argument(
        "--run-hash",
        type=hex_digits,
        help="names the run; give it again to resume that run",
    )
    command.add_argument("--threshold", choices=THRESHOLD_METHODS, default=BY_RECENCY)
    add(predict, stored, day, site, lengths).add_argument(
        "--refit-scaler", action="store_true"
    )
    add(backfill, stored, days, site, lengths)
    command = add(replay, stored, days, site, lengths)
    command.add_argument("--retries", type=int, default=Retries.times)
    command.add_argument(
        "--retry-minutes", type=float, default=Retries.pause / timedelta(minutes=1)
    )
    command = add(stream, stored, site, lengths)
    command.add_argument("name", choices=STREAM_JOBS)
    command.add_argument("data_dir")
    command.add_argument(
        "--day",
        type=date.fromisoformat,
        help="capture day whose window a live-* stream covers",
    )
    command.add_argument(
        "--every",
        help='pause between batches, such as "5 minutes"; without it, stop when caught up',
    )
    command.add_argument("--files-per-batch", type=int)
    add(publish, stored, path)
    add(serve, stored, path).add_argument(
        "--output", required=True, help="new folder for the answers"
    )
    add(score, stored).add_argument("client_id")
    add(page, stored, day).add_argument("--cursor", type=hex_digits)
    add(statistics, stored, day)
    for listing in (models, runs, superseded):
        add(listing, stored)
    command = add(query)
    command.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output",
        help="new folder for the whole result; without it, the first rows are shown",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.job(
            Warehouse(spark, args.warehouse) if "warehouse" in args else spark, args
        )
    except LapsewatchError as error:
        parser.exit(1, f"lapsewatch: {error}\n")


def hex_digits(text: str) -> str:
    return bytes.fromhex(text).hex()


def _resolve_window_lengths(warehouse: Warehouse, args: Namespace) -> list[int]:
    given = (args.training_days, args.prediction_days)
    stored = registry.get_window_lengths(warehouse.settings.read())
    return [
        setting if length is None else length for length, setting in zip(given, stored)
    ]


def _build_capture(warehouse: Warehouse, args: Namespace) -> Capture:
    return Capture(args.day, args.site, *_resolve_window_lengths(warehouse, args))


def _build_windowed_job(
    job: type[LiveFeatures | LiveScores], warehouse: Warehouse, args: Namespace
) -> StreamJob:
    if args.day is None:
        raise SetupError(f"the stream {args.name} needs --day")
    return job(warehouse, args.site, _build_capture(warehouse, args).window(PREDICTION))


def _print_run(run: TrainingRun) -> None:
    _print_json(
        asdict(run.run_id) | run.files.load("threshold") | run.files.load("scores")
    )


def _print_rows(rows: DataFrame) -> None:
    for row in rows.toLocalIterator():
        _print_json(row.asDict())


def _print_json(record: dict) -> None:
    print(json.dumps(record, default=str))
