"""Serve all API request types from the warehouse's published tables and log the lookups."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import RISK_BUCKETS
from lapsewatch.functions.requests import SINGLE_SCORE_ROUTE, ROUTES
from lapsewatch.operators import lookups
from lapsewatch.operators.joins import salted_join
from lapsewatch.operators.paging import answer_pages
from lapsewatch.plans.publishing import log_access
from lapsewatch.session import create_local_dataframe
from lapsewatch.sources.schemas import API_REQUESTS_SCHEMA
from lapsewatch.sources.warehouse import Warehouse

_RESPONSE_COLUMNS = (
    *("prediction", "logged_prediction"),
    *("client_ids", "scores", "next_page"),
    *RISK_BUCKETS,
    *("days", "accuracies", "losses"),
)


def serve(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return one row per request with its ``status`` and response columns. Columns of other routes are null.

    Well-formed single-score lookups, including misses, are appended to the access log before this returns, and
    ``logged_prediction`` is read back from the log. Logging is idempotent: replaying requests adds no rows.
    """
    predictions = warehouse.predictions.read()
    access_log = warehouse.access_log.read(log_access(warehouse, requests, predictions))
    logged_lookups = salted_join(
        lookups.filter_logged_requests(requests)
        .select("request_id", "client_id", "tstamp")
        .distinct(),
        access_log.selectExpr("client_id", "tstamp", "prediction AS logged_prediction"),
        ["client_id", "tstamp"],
        ["request_id"],
    )
    lookup_responses = lookups.answer_lookups(
        lookups.filter_client_requests(requests), predictions
    )
    is_known_route = F.col("route").isin(*ROUTES) & (
        (F.col("route") != SINGLE_SCORE_ROUTE) | F.isnotnull("client_id")
    )
    response_dfs = [
        lookup_responses.join(
            logged_lookups.select("request_id", "logged_prediction"),
            "request_id",
            "left",
        ),
        answer_pages(requests, warehouse.history.read()),
        lookups.answer_statistics(requests, warehouse.statistics.read()),
        lookups.answer_model_statistics(requests, warehouse.registry.read()),
        requests.where(~is_known_route.eqNullSafe(True))
        .selectExpr("request_id", "'unknown_route' AS status")
        .distinct(),
    ]
    responses = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), response_dfs
    )
    return responses.select("request_id", "status", *_RESPONSE_COLUMNS)


def look_up_prediction(warehouse: Warehouse, client_id: str) -> DataFrame:
    """Return one client's ``status`` and ``prediction``, validated and logged as a request at the current time."""
    request = {
        "requested_at": datetime.now(UTC),
        "authorized": True,
        "route": SINGLE_SCORE_ROUTE,
        "client_id": client_id,
    }
    requests = create_local_dataframe(warehouse.spark, [request], API_REQUESTS_SCHEMA)
    client_prediction = warehouse.predictions.read().where(
        F.col("client_id") == client_id
    )
    log_access(warehouse, requests, client_prediction)
    return lookups.answer_lookups(
        lookups.filter_client_requests(requests), client_prediction
    ).select("client_id", "status", "prediction")


def read_risk_statistics(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Read the published risk counts for ``day``, or for all days if omitted.

    After a rerun the counts reflect only that rerun, unlike the prediction history.
    """
    counts = warehouse.statistics.read()
    return counts if day is None else counts.where(F.col("prediction_date") == day)
