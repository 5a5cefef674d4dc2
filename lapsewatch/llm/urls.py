"""Column expressions for parsing URLs. The scheme is optional, and malformed URLs never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and user info, host (group 1), port, path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or leading and trailing dots, or null if it is missing."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def host_labels(url: Column) -> Column:
    return F.split(extract_host(url), r"\.")


def path_segments(url: Column) -> Column:
    """Return the non-empty path segments, excluding the query string and fragment."""
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")
