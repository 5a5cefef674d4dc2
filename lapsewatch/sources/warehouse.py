"""Tables maintained by the churn jobs, stored under a single root folder."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.columns import CAPTURE_DAY_COLUMN
from lapsewatch.operators.captures import filter_by_mode
from lapsewatch.operators.registry import RunId
from lapsewatch.session import create_workspace, run_concurrently
from lapsewatch.sources import schemas
from lapsewatch.sources.files import Folder
from lapsewatch.sources.inputs import read_input
from lapsewatch.sources.runs import RunFolder
from lapsewatch.sources.tables import Table, find_tables
from lapsewatch.windows import MODES, PREDICTION, TRAINING

# Input tables that have a corresponding warehouse table.
IMPORTABLE_TABLES = (
    "web_sessions",
    "raw_captures",
    "training_features",
    "prediction_features",
    "predictions",
    "prediction_history",
    "model_registry",
    "saved_models",
    "config_writes",
)


class Warehouse:
    """Catalog of warehouse tables. Unwritten tables read as empty, so a new root needs no setup."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = folder = Folder(spark, root)
        client_column = "client_id"
        date_column = "prediction_date"

        self.sessions = Table(
            folder / "sessions", schemas.SESSIONS_SCHEMA, partition_by="shard_day"
        )
        capture_key = [client_column, CAPTURE_DAY_COLUMN, "website_url"]
        self.raw = {
            mode: Table(
                folder / f"raw_{mode}",
                schema,
                capture_key,
                CAPTURE_DAY_COLUMN,
                newest_by=["landed_at"],
            )
            for mode, schema in schemas.RAW_SCHEMAS.items()
        }
        self.features = {
            mode: Table(folder / f"features_{mode}", schema, [client_column])
            for mode, schema in schemas.CLIENT_FEATURES_SCHEMAS.items()
        }
        self.predictions = Table(
            folder / "predictions",
            schemas.RUN_SCORES_SCHEMA,
            [client_column],
            sort_by=client_column,
        )
        self.history = Table(
            folder / "history",
            schemas.RUN_SCORES_SCHEMA,
            [date_column, client_column],
            date_column,
            newest_by=["scored_at"],
        )
        self.statistics = Table(
            folder / "statistics", schemas.RISK_STATISTICS_SCHEMA, [date_column]
        )
        self.access_log = Table(
            folder / "access_log",
            schemas.build_schema(schemas.ACCESS_LOG_SCHEMA, log_day=schemas.DATE),
            [client_column, "tstamp"],
            partition_by="log_day",
        )
        self.registry = Table(folder / "registry", schemas.REGISTRY_SCHEMA)
        self.saved_models = Table(folder / "saved_models", schemas.SAVED_MODELS_SCHEMA)
        self.settings = Table(
            folder / "settings",
            schemas.SETTINGS_SCHEMA,
            ["component_name", "parameter_name"],
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared workspace, which exists for the lifetime of the application."""
        return cls(spark, create_workspace(spark))

    def copy_inputs(self, data_dir: str, *table_names: str) -> Warehouse:
        """Overwrite the corresponding warehouse tables with the named input tables. The inputs are not modified."""
        target_tables = {
            "web_sessions": self.sessions,
            "training_features": self.features[TRAINING],
            "prediction_features": self.features[PREDICTION],
            "predictions": self.predictions,
            "prediction_history": self.history,
            "model_registry": self.registry,
            "saved_models": self.saved_models,
            "config_writes": self.settings,
        }
        copy_tasks = []
        for name in dict.fromkeys(table_names):
            source_df = read_input(self.spark, data_dir, name)
            if name == "raw_captures":
                copy_tasks += [
                    partial(
                        _seed_table, self.raw[mode], filter_by_mode(source_df, mode)
                    )
                    for mode in MODES
                ]
            else:
                copy_tasks.append(partial(_seed_table, target_tables[name], source_df))
        run_concurrently(self.spark, *copy_tasks)
        return self

    def raw_captures(self) -> DataFrame:
        """Union the raw training and prediction tables, tagging each row with its ``run_mode``."""
        training_df, prediction_df = (
            self.raw[mode].read().withColumn("run_mode", F.lit(mode)) for mode in MODES
        )
        return training_df.unionByName(prediction_df, allowMissingColumns=True).select(
            schemas.RAW_CAPTURES_SCHEMA.names
        )

    def training_run(self, run_id: RunId) -> RunFolder:
        return RunFolder(self.folder / "training_runs", str(run_id), TRAINING)

    def prediction_run(self, day: date, run_number: int = 1) -> RunFolder:
        """Return the folder for a prediction run on ``day``, defaulting to the first run."""
        return RunFolder(
            self.folder / "prediction_runs", f"{day}_{run_number}", PREDICTION
        )

    def prediction_runs_started(self, day: date) -> int:
        """Return the latest prediction run number for ``day``, or 0 if no run has started."""
        run_names = (self.folder / "prediction_runs").names(f"{day}_*")
        return max((int(name.removeprefix(f"{day}_")) for name in run_names), default=0)

    def superseded(self) -> list[str]:
        """Return the obsolete folders of the warehouse tables, including tables owned by streaming jobs."""
        tables = [
            *find_tables(self.folder, "*"),
            *find_tables(self.folder, "streams/*/*"),
        ]
        return [path for table in tables for path in table.superseded()]


def _seed_table(table: Table, rows: DataFrame) -> None:
    """Overwrite ``table`` with ``rows``. Missing write timestamps are set to null, so later writes take precedence."""
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in table.schema
        if f.name not in rows.columns
    }
    table.replace(rows.withColumns(missing_columns))
