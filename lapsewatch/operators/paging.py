"""Keyset pagination of daily scores, ordered by the UTF-8 bytes of the client id.

A page's cursor is its last id in hex, and the next page starts after those bytes. A cursor therefore
remains valid when scores are added, and need not refer to an existing client.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.literals import array_literal
from lapsewatch.functions.requests import (
    PAGE_PATTERN,
    SCORES_ROUTE,
    encode_cursor,
    is_valid_cursor,
    is_unauthorized,
)
from lapsewatch.operators.joins import bloom_semi_join, salted_join
from lapsewatch.operators.lookups import with_requested_day
from lapsewatch.operators.ordering import (
    row_index_in_partition,
    range_partition_and_sort,
    with_position,
)
from lapsewatch.session import checkpoint

PAGE_SIZE = 100
_MAX_PUSHDOWN_DAYS = 5000


class Page(NamedTuple):
    """Client ids with their scores, and the cursor of the next page, which is None on a day's last page."""

    scores: list[tuple[str, float | None]]
    next_page: str | None


def get_page(
    history: DataFrame, day: date, cursor: str | None = None, size: int = PAGE_SIZE
) -> Page:
    """Return the page of ``day`` after ``cursor``, or the first page. Raises ValueError for a malformed cursor."""
    scores = history.where(F.col("prediction_date") == day)
    if cursor is not None:
        scores = scores.where(
            F.col("client_id").cast("binary") > F.lit(bytes.fromhex(cursor))
        )
    rows = (
        scores.select("client_id", "prediction")
        .orderBy("client_id")
        .limit(size + 1)
        .collect()
    )
    return Page(
        list(map(tuple, rows[:size])),
        rows[size - 1].client_id.encode().hex() if len(rows) > size else None,
    )


def build_all_pages(history: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Build one row per day and page, with the ``cursor`` that fetches the page and its ``next_page`` cursor."""
    numbered_df = with_position(history, ["prediction_date"], ["client_id"], "position")
    # Each page also gets its two adjacent scores: the previous one is its cursor, the next shows that more follow.
    page_numbers = F.expr(
        f"sequence(greatest(position - 2, 0) DIV {size} + 1, position DIV {size} + 1)"
    )
    row_in_page = F.col("position") - (F.col("page_number") - 1) * size
    entry = F.struct("client_id", "prediction")
    pages = (
        numbered_df.withColumn("page_number", F.explode(page_numbers))
        .groupBy("prediction_date", "page_number")
        .agg(
            F.max(F.when(row_in_page == 0, encode_cursor(F.col("client_id")))).alias(
                "cursor"
            ),
            F.sort_array(
                F.collect_list(F.when(row_in_page.between(1, size), entry))
            ).alias("page"),
            F.bool_or(row_in_page > size).alias("has_more"),
        )
    )
    return pages.where(F.size("page") > 0).select(
        "prediction_date", "page_number", "cursor", *_page_columns(size)
    )


def with_page_numbers(history: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Add ``page_number``, ``row_in_page`` and the page's ``next_page`` cursor, null on a day's last page."""
    page_key = ["prediction_date", "page_number"]
    scores = history.select("prediction_date", "client_id", "prediction")
    numbered_df = with_position(
        scores, ["prediction_date"], ["client_id"], "position"
    ).selectExpr(
        *scores.columns,
        f"(position - 1) DIV {size} + 1 AS page_number",
        f"CAST((position - 1) % {size} + 1 AS INT) AS row_in_page",
    )
    pages_with_next = numbered_df.where("row_in_page = 1").selectExpr(
        "prediction_date", "page_number - 1 AS page_number"
    )
    cursors = (
        numbered_df.where(F.col("row_in_page") == size)
        .join(pages_with_next, page_key, "left_semi")
        .select(*page_key, encode_cursor(F.col("client_id")).alias("next_page"))
    )
    return numbered_df.join(cursors, page_key, "left").select(
        *numbered_df.columns, "next_page"
    )


def answer_pages(
    requests: DataFrame, history: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """Answer the paginated requests with ``status``, ``client_ids``, ``scores`` and ``next_page``.

    Sorting the cursors together with their day's scores gives each cursor's offset. Its page then lies
    within two consecutive blocks of ``size`` scores, which a single join fetches. The cost scales with
    the number of requests plus scores, not with their product.
    """
    validated_df = _validate_page_requests(requests)
    scores, cursors = _count_preceding_scores(
        validated_df.where("status = 'ok'"), history
    )
    cursors = cursors.selectExpr(
        "request_id",
        "prediction_date",
        f"preceding DIV {size} AS block",
        f"CAST(preceding % {size} AS INT) AS skipped",
    )
    next_scores = F.slice("span", F.col("skipped") + 1, size + 1)
    pages = (
        salted_join(
            cursors,
            _pair_adjacent_blocks(scores, cursors, size),
            ["block"],
            ["request_id"],
        )
        .withColumn(
            "rest",
            F.coalesce(
                F.filter(
                    next_scores, lambda score: score.day == F.col("prediction_date")
                ),
                F.array(),
            ),
        )
        .withColumns(
            {"page": F.slice("rest", 1, size), "has_more": F.size("rest") > size}
        )
        .select("request_id", F.lit("ok").alias("status"), *_page_columns(size))
    )
    rejected_df = validated_df.where("status != 'ok'").select("request_id", "status")
    return pages.unionByName(rejected_df, allowMissingColumns=True)


def _page_columns(size: int) -> list[Column]:
    return [
        F.col("page.client_id").alias("client_ids"),
        F.col("page.prediction").alias("scores"),
        F.when(
            F.col("has_more"), encode_cursor(F.get("page", size - 1).client_id)
        ).alias("next_page"),
    ]


def _validate_page_requests(requests: DataFrame) -> DataFrame:
    page_requests = requests.where(
        (F.col("route") == SCORES_ROUTE) & F.col("client_id").isNull()
    )
    distinct_requests = page_requests.select(
        "request_id", "authorized", "date_arg", "page_arg"
    ).distinct()
    status = (
        F.when(is_unauthorized(), "unauthorized")
        .when(F.col("prediction_date").isNull(), "invalid_date")
        .when(~F.col("page_arg").rlike(PAGE_PATTERN), "invalid_page")
        .when(~is_valid_cursor(F.col("page_arg")), "invalid_cursor")
        .otherwise("ok")
    )
    return with_requested_day(distinct_requests).withColumn("status", status)


def _count_preceding_scores(
    accepted_df: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requested days' scores and the cursors, each with its count of ``preceding`` scores, in one shuffle.

    A request without a cursor sorts first in its day. A cursor sorts after the score with the same bytes, because
    scores have no request id. The request id breaks ties between equal cursors, so they can span partitions too.
    """
    scores = _filter_requested_days(history, accepted_df).selectExpr(
        "prediction_date",
        "CAST(client_id AS BINARY) AS bytes",
        "prediction",
        "true AS is_score",
    )
    cursors = accepted_df.selectExpr(
        "prediction_date", "unhex(page_arg) AS bytes", "request_id", "false AS is_score"
    )
    combined_df = scores.unionByName(cursors, allowMissingColumns=True)
    combined_df = range_partition_and_sort(
        combined_df, ["prediction_date", "bytes", "request_id"]
    )
    combined_df = checkpoint(combined_df.withColumn("place", row_index_in_partition()))

    score_counts = dict(
        combined_df.groupBy("_slice").agg(F.count_if("is_score")).collect()
    )
    offsets = accumulate(
        (score_counts.get(i, 0) for i in range(max(score_counts, default=0))), initial=0
    )
    partition_offset = F.get(array_literal(list(offsets), "long"), "_slice")
    # Within a partition, the scores before a cursor are all preceding rows minus the preceding cursors.
    return (
        combined_df.where("is_score").withColumn(
            "preceding", partition_offset + row_index_in_partition()
        ),
        combined_df.where("NOT is_score").withColumn(
            "preceding", partition_offset + F.col("place") - row_index_in_partition()
        ),
    )


def _filter_requested_days(history: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Push the requested dates down to the scan as literals, unless there are so many that a full scan is as cheap."""
    days = (
        accepted_df.select("prediction_date")
        .distinct()
        .limit(_MAX_PUSHDOWN_DAYS + 1)
        .collect()
    )
    date_literals = ", ".join(f"DATE '{day}'" for (day,) in days) or "NULL"
    return (
        history
        if len(days) > _MAX_PUSHDOWN_DAYS
        else history.where(f"prediction_date IN ({date_literals})")
    )


def _pair_adjacent_blocks(
    scores: DataFrame, cursors: DataFrame, size: int
) -> DataFrame:
    """For each ``block`` containing a cursor, collect its scores and those of the next block into ``span``."""
    block = F.expr(f"preceding DIV {size}")
    candidates = bloom_semi_join(
        scores.withColumn("block", F.explode(F.array(block - 1, block))),
        cursors,
        ["block"],
    )
    entry = F.expr(
        "struct(prediction_date AS day, CAST(bytes AS STRING) AS client_id, prediction)"
    )
    return candidates.groupBy("block").agg(
        F.sort_array(F.collect_list(entry)).alias("span")
    )
