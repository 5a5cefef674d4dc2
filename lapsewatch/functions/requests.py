"""Validation of raw parameters in score and statistics requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score API routes.
SINGLE_SCORE_ROUTE = "getprediction"
SCORES_ROUTE = "getpredictions"
STATISTICS_ROUTE = "getpredictionsstatistics"
MODEL_STATISTICS_ROUTE = "getmodelstatistics"
ROUTES = (SINGLE_SCORE_ROUTE, SCORES_ROUTE, STATISTICS_ROUTE, MODEL_STATISTICS_ROUTE)

# Allowed characters in client ids, page parameters and hex cursors.
CLIENT_ID_PATTERN = r"\A[a-zA-Z0-9.]+\z"
PAGE_PATTERN = r"\A[a-zA-Z0-9_]+\z"
CURSOR_PATTERN = r"\A[a-fA-F0-9]*\z"


def is_unauthorized() -> Column:
    """Return whether the request's token is invalid or missing."""
    return ~F.col("authorized").eqNullSafe(True)


def is_valid_client_id(client_id: Column) -> Column:
    return client_id.rlike(CLIENT_ID_PATTERN)


def is_valid_cursor(cursor: Column) -> Column:
    return cursor.rlike(CURSOR_PATTERN) & (F.length(cursor) % 2 == 0)


def encode_cursor(client_id: Column) -> Column:
    """Return the pagination cursor that resumes after ``client_id``: its UTF-8 bytes in lowercase hex."""
    return F.lower(F.hex(client_id))
