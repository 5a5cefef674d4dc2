"""Reader for web analytics session exports: one table per day, with camelCase field names."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from lapsewatch.session import create_local_dataframe
from lapsewatch.sources.files import Folder
from lapsewatch.sources.schemas import LONG, SESSIONS_SCHEMA, TEXT, each, build_schema
from lapsewatch.windows import DayWindow

# The subset of exported fields in use. ``visitStartTime`` is in seconds and a hit's ``time`` in milliseconds.
TRACKER_EXPORT_SCHEMA = build_schema(
    visitId=LONG,
    clientId=TEXT,
    date=TEXT,
    visitStartTime=LONG,
    totals=each(("visits", "bounces", "hits", "timeOnSite", "pageviews"), LONG),
    device=build_schema(deviceCategory=TEXT),
    hits=ArrayType(
        build_schema(
            hitNumber=LONG,
            time=LONG,
            type=TEXT,
            page=build_schema(hostname=TEXT, pagePath=TEXT),
        )
    ),
)


def read_tracker_export(
    folder: Folder, window: DayWindow, file_format: str = "parquet"
) -> DataFrame:
    """Read the sessions for ``window`` from the date-sharded tables (``*_yyyyMMdd``) in ``folder``.

    Only tables within the window are opened. Days without a table produce no rows.
    """
    suffixes = tuple(f"_{day:%Y%m%d}" for day in window.days())
    table_paths = [
        (folder / name).path for name in folder.names() if name.endswith(suffixes)
    ]
    if not table_paths:
        return create_local_dataframe(folder.spark, [], SESSIONS_SCHEMA)
    column_mapping = {
        "visit_id": "visitId",
        "client_id": "clientId",
        "session_date": "date",
        "visit_start": "timestamp_seconds(visitStartTime)",
        "totals": "totals",
        "device": "device",
        "hits": "transform(hits, hit -> struct(hit.hitNumber, hit.time DIV 1000, hit.type, hit.page))",
        "shard_day": "to_date(regexp_extract(_metadata.file_path, '.*_([0-9]{8})(/[^/]+)?$'), 'yyyyMMdd')",
        "exported_at": "_metadata.file_modification_time",
    }
    # Casting a struct renames its fields by position.
    select_exprs = (
        f"CAST({column_mapping[f.name]} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in SESSIONS_SCHEMA
    )
    return (
        folder.spark.read.format(file_format)
        .schema(TRACKER_EXPORT_SCHEMA)
        .load(table_paths)
        .selectExpr(*select_exprs)
    )
