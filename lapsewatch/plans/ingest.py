"""Ingest session exports and delivered extracts into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lapsewatch.errors import SetupError
from lapsewatch.reports.quality import with_quality_problems
from lapsewatch.session import run_concurrently
from lapsewatch.sources.avro import Landing
from lapsewatch.sources.schemas import SESSIONS_SCHEMA, TEXT, build_schema
from lapsewatch.sources.tables import Table
from lapsewatch.sources.warehouse import Warehouse

CLEAN, QUARANTINED = "clean", "quarantined"
CHECKED_SESSIONS_SCHEMA = build_schema(
    SESSIONS_SCHEMA, problems=ArrayType(TEXT), verdict=TEXT
)


def load_sessions(warehouse: Warehouse, sessions: DataFrame, load_name: str) -> None:
    """Append an export to the daily shards, routing late rows to their own days. Idempotent per ``load_name``.

    Identical rows can be separate sessions, so duplicate loads are detected by name. A fingerprint of the sessions,
    excluding the large ``hits`` arrays, is stored with the name, so reusing it for different data raises an error.
    """
    row_hash = F.xxhash64(
        *(name for name in SESSIONS_SCHEMA.names if name != "hits")
    ).cast("decimal(38, 0)")
    fingerprint = "{}:{}".format(*sessions.agg(F.count("*"), F.sum(row_hash)).first())
    if warehouse.sessions.labels().get(load_name, fingerprint) != fingerprint:
        raise SetupError(
            f"other sessions were already loaded as {load_name!r}; give these a new name"
        )
    warehouse.sessions.append(sessions, load_name, fingerprint)


def quarantine_sessions(warehouse: Warehouse, sessions: DataFrame) -> Table:
    """Write sessions to the ``clean`` and ``quarantined`` partitions, with one scan each and no shuffle or sort."""
    table = Table(
        warehouse.folder / "checked_sessions",
        CHECKED_SESSIONS_SCHEMA,
        partition_by="verdict",
    )
    verdict = F.when(F.size("problems") == 0, CLEAN).otherwise(QUARANTINED)
    # Exploding a single-element array changes no rows, but stops predicate pushdown from duplicating the checks.
    checked_sessions = with_quality_problems(sessions).withColumn(
        "problems", F.explode(F.array("problems"))
    )
    table.replace(
        checked_sessions.withColumn("verdict", verdict), partitions=[CLEAN, QUARANTINED]
    )
    return table


def ingest_landing(warehouse: Warehouse, landing: Landing) -> None:
    """Upsert new file drops into the raw tables, keeping the row with the latest ``landed_at`` per key.

    A drop is marked as ingested only after it is merged. The merge is idempotent, so restarting is safe.
    """
    marker_folder = warehouse.folder / "ingested_drops"
    new_drops = sorted(set(landing.drops()) - set(marker_folder.names()))
    upserts = (
        partial(warehouse.raw[mode].upsert, rows, ["landed_at"], days)
        for mode, (rows, days) in landing.read(new_drops).items()
    )
    run_concurrently(warehouse.spark, *upserts)
    for drop in new_drops:
        marker_folder.touch(drop)
