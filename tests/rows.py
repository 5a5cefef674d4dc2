"""Helpers for building test rows and small DataFrames."""

from pyspark.sql.types import StructType

from lapsewatch.columns import FEATURE_COLUMNS
from lapsewatch.session import create_local_dataframe
from lapsewatch.sources import schemas
from tests.awkward import SITE, at


def frame(spark, schema, *rows):
    """Create a DataFrame from tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def session(client_id, day, device="desktop", hosts=(SITE,), **totals) -> dict:
    return {
        "client_id": client_id,
        "session_date": day.strftime("%Y%m%d"),
        "totals": {"visits": 1, "hits": 2, "page_views": 2, "time_on_site": 5} | totals,
        "device": {"device_category": device},
        "hits": [{"page": {"hostname": host}} for host in hosts],
        "shard_day": day,
        "exported_at": at(day, 23),
    }


def make_sessions_df(spark, *sessions):
    return create_local_dataframe(spark, sessions, schemas.SESSIONS_SCHEMA)


def labelled(spark, **columns):
    """Create a DataFrame of labelled clients from the given columns; other features and the label default to 0."""
    rows = [
        dict.fromkeys([*FEATURE_COLUMNS, "churned"], 0.0)
        | {"client_id": str(i)}
        | dict(zip(columns, values))
        for i, values in enumerate(zip(*columns.values()))
    ]
    return create_local_dataframe(
        spark, rows, schemas.CLIENT_FEATURES_SCHEMAS["training"]
    )
