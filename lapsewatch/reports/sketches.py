"""Approximate aggregations using mergeable sketches. Each task shuffles a few kilobytes instead of its client IDs."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.literals import array_literal
from lapsewatch.operators.ordering import with_position
from lapsewatch.operators.sessions import (
    filter_eligible_sessions,
    has_client_id,
    explode_sessions_by_site,
)
from lapsewatch.session import create_local_dataframe
from lapsewatch.windows import DEFAULT_WINDOW_DAYS, DayWindow

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6 percent.
REGISTER_BITS = 15

# Maximum rank error of approximate percentiles, as a fraction of the row count.
RANK_ERROR = 0.0005

# Partial sketches are first merged in this many groups, so that no single task has to merge them all.
_NUM_MERGE_GROUPS = 64

# Number of sites along each side of a tile in the pairwise comparison.
_TILE_SIZE = 32


def _merge_group() -> Column:
    return (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")


def _distinct_clients_sketch() -> Column:
    """Build an HLL sketch of distinct clients. IDs are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64("client_id"), REGISTER_BITS).alias("audience")


def estimate_trailing_audience(
    sessions: DataFrame,
    site: str | None,
    capture_days: DayWindow,
    window_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Count sessions and estimate distinct clients over the ``window_days`` days before each capture day."""
    date_range = DayWindow(
        capture_days.shifted(-window_days).first, capture_days.shifted(-1).last
    )
    daily_sketches = (
        filter_eligible_sessions(sessions, site, date_range)
        .groupBy("shard_day")
        .agg(F.count("*").alias("rows"), _distinct_clients_sketch())
    )
    capture_day = F.explode(
        F.sequence(F.date_add("shard_day", 1), F.date_add("shard_day", window_days))
    )
    trailing_totals = (
        daily_sketches.withColumn("day_of_data_capture", capture_day)
        .where(capture_days.holds("day_of_data_capture"))
        .groupBy("day_of_data_capture")
        .agg(
            F.sum("rows").alias("session_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("client_estimate"),
        )
    )
    date_records = [{"day_of_data_capture": day} for day in capture_days.days()]
    date_spine = create_local_dataframe(
        sessions.sparkSession, date_records, "day_of_data_capture date"
    )
    return date_spine.join(trailing_totals, "day_of_data_capture", "left").fillna(0)


def estimate_site_overlap(sessions: DataFrame, window: DayWindow) -> DataFrame:
    """Estimate the size of the union and intersection of clients for every pair of sites.

    Only per-site sketches are joined, never client rows. The self-join is tiled so that the work per task
    is bounded regardless of the number of sites.
    """
    visits = explode_sessions_by_site(
        filter_eligible_sessions(sessions, None, window)
    ).select("website_url", "client_id")
    partial_sketches = (
        visits.select("*", _merge_group())
        .groupBy("website_url", "merge_group")
        .agg(_distinct_clients_sketch())
    )
    site_sketches = partial_sketches.groupBy("website_url").agg(
        F.hll_union_agg("audience").alias("audience")
    )
    sites = with_position(site_sketches, [], ["website_url"], "position").selectExpr(
        "struct(website_url, audience, hll_sketch_estimate(audience) AS size) AS site",
        f"position DIV {_TILE_SIZE} AS tile",
    )
    last_tile = F.lit(sites.count() // _TILE_SIZE)
    left = sites.selectExpr("site AS a", "tile AS row").withColumn(
        "col", F.explode(F.sequence("row", last_tile))
    )
    right = sites.selectExpr("site AS b", "tile AS col").withColumn(
        "row", F.explode(F.sequence(F.lit(0), "col"))
    )
    # Spark's size estimates ignore the rows added by explode, so hint a sort-merge join to prevent a broadcast.
    return (
        left.join(right.hint("merge"), ["row", "col"])
        .where("a.website_url < b.website_url")
        .withColumn(
            "either", F.hll_sketch_estimate(F.hll_union("a.audience", "b.audience"))
        )
        .selectExpr(
            "a.website_url AS site_a",
            "b.website_url AS site_b",
            "either AS either_estimate",
            "greatest(0, least(a.size + b.size - either, a.size, b.size, either)) AS shared_estimate",
        )
    )


def find_heavy_hitters(sessions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every client with more than ``min_share`` of the identified sessions, and none with under half that.

    A frequent-items sketch with 10 / ``min_share`` counters never underestimates, and overestimates by at most
    0.27 * ``min_share``, so filtering on estimates above ``min_share`` satisfies both guarantees.
    """
    num_counters = ceil(10 / min_share)
    identified_sessions = sessions.where(has_client_id()).select(
        "client_id", _merge_group()
    )
    partial_sketches = identified_sessions.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(client_id, {num_counters}) AS sketch"),
        F.count("*").alias("rows"),
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input produces no rows instead.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_share)}))",
            "total_rows",
        )
        .where(F.col("count") > F.col("total_rows") * min_share)
        .selectExpr("item AS client_id", "count AS session_estimate", "total_rows")
    )


def estimate_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group, ignoring null and NaN. Each ``estimate`` is an actual value from its group."""
    valid_rows = df.where(F.col(value_col).isNotNull() & ~F.isnan(value_col))
    estimates = F.percentile_approx(
        value_col,
        [percentile / 100 for percentile in percentiles],
        ceil(1 / RANK_ERROR),
    )
    group_stats = valid_rows.groupBy(*group_cols).agg(
        F.count("*").alias("value_count"), estimates.alias("estimates")
    )
    return group_stats.select(
        "*", F.posexplode("estimates").alias("at", "estimate")
    ).select(
        *group_cols,
        F.get(array_literal(percentiles, "int"), "at").alias("percent_point"),
        "value_count",
        "estimate",
    )
