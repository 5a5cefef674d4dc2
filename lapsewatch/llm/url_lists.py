"""Point-in-time matching of captures against URL blocklists and allowlists, using only Spark SQL.

An entry's ``pattern`` is a domain, which also matches its subdomains, with an optional path prefix. Dated entries
are converted to validity intervals. Each capture is expanded into the few candidate patterns that could match
it, and an as-of join finds the intervals that contain its fetch time.

The join key is the pattern and a time bin. Each interval uses the smallest bin width that is at least its duration,
so it spans at most two bins, and each capture probes one bin per width. A list's intervals for a pattern do not
overlap, so a capture joins to only a few of them, even if a frequently fetched host was listed and removed often.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.frames import adaptive_join
from lapsewatch.llm.urls import host_labels, extract_host, path_segments
from lapsewatch.operators.joins import bloom_semi_join, unique_column_name
from lapsewatch.session import checkpoint

# In order of precedence, lowest first.
ACTIONS = REMOVE, ALLOW, BLOCK = "remove", "allow", "block"

_RULE_COLUMNS = ("list_name", "pattern", "valid_from", "valid_to")
# Bins are 2**scale microseconds wide, with scale a multiple of _SCALE_STEP. The widest covers all time from year 1.
_SCALE_STEP = 4
_WIDEST_SCALE = 60
_BEFORE_ALL_TIME = -(2**56)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, ``pattern`` and ``action`` with their interval [``valid_from``, ``valid_to``).

    ``entries`` has ``list_name``, ``pattern``, ``action``, ``effective_at`` and a nullable ``expires_at``.
    An entry is valid until it expires or is superseded by a newer one for the same list and pattern. A null
    ``valid_to`` means the interval is open-ended, and ``remove`` only closes the previous interval.

    Ties on ``effective_at`` are broken by ``ACTIONS`` precedence, then by the latest expiry. Entries without a
    host, an effective date or a known action are ignored. Null list names are treated as a single list.
    """
    pattern = F.concat_ws(
        "/", extract_host(F.col("pattern")), path_segments(F.col("pattern"))
    )
    valid_entries = entries.where(
        extract_host(F.col("pattern")).isNotNull() & F.col("action").isin(*ACTIONS)
    )
    precedence = F.struct(
        F.array_position(F.lit(list(ACTIONS)), F.col("action")),
        F.isnull("expires_at"),
        F.col("expires_at").cast("timestamp").alias("expires_at"),
        "action",
    )
    # Deduplicate to one row per list, pattern and effective time.
    changes = (
        valid_entries.where(F.col("effective_at").isNotNull())
        .groupBy(
            "list_name",
            pattern.alias("pattern"),
            F.col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .agg(F.max(precedence).alias("claim"))
    )
    superseded_at = F.lead("valid_from").over(
        Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    )
    valid_to = F.least(superseded_at, "claim.expires_at").alias("valid_to")
    intervals = changes.select(
        "list_name", "pattern", "claim.action", "valid_from", valid_to
    )
    return intervals.where(
        f"action != '{REMOVE}' AND coalesce(valid_from < valid_to, true)"
    )


def with_list_verdict(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``verdict`` and the applied rule's ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``.

    ``captures`` has ``url`` and ``fetched_at``, and ``intervals`` comes from :func:`build_validity_intervals`.
    Rules that match at fetch time are ranked by longest host, then longest path, then block before allow, then
    list name. The verdict is the top rule's action, ``unlisted`` if no rule matches, or ``unchecked`` if the fetch
    time or host is missing.

    URLs are never truncated, duplicate captures are preserved, and an empty list leaves all captures unlisted.
    Existing columns with the output names are replaced and others are preserved. Empty input returns no rows.
    """
    binned = checkpoint(_explode_time_bins(intervals))
    max_labels, max_depth, scales = binned.agg(
        F.max("labels"), F.max("depth"), F.collect_set("scale")
    ).first()

    capture = F.struct("url", F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    patterns = (
        captures.select(capture.alias("capture"))
        .withColumns(
            {
                "host": host_labels(F.col("capture.url")),
                "path": path_segments(F.col("capture.url")),
            }
        )
        .where(F.col("host").isNotNull())
        .select(
            "capture",
            F.explode(
                _candidate_patterns(
                    F.col("host"), F.col("path"), max_labels or 1, max_depth or 0
                )
            ),
        )
        .toDF("capture", "pattern")
    )
    probes = (
        bloom_semi_join(patterns, binned, ["pattern"])
        .withColumn("scale", F.explode(F.lit(scales or [_WIDEST_SCALE])))
        .withColumn("bin", _time_bin("capture.fetched_at"))
    )
    active_rules = adaptive_join(
        probes, binned, ["pattern", "scale", "bin"], ["capture"], "inner"
    ).where(
        "valid_from <= capture.fetched_at AND coalesce(capture.fetched_at < valid_to, true)"
    )
    join_key = unique_column_name("capture", captures)
    rule_column = unique_column_name("rule", captures)
    precedence = F.struct(
        -F.col("labels"),
        -F.col("depth"),
        F.col("action") != BLOCK,
        *_RULE_COLUMNS,
        "action",
    )
    top_rules = active_rules.groupBy(F.col("capture").alias(join_key)).agg(
        F.min(precedence).alias(rule_column)
    )

    # Captures with the same URL and fetch time share a join key, so use all possible id columns to mitigate skew.
    id_columns = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in captures.dtypes
        if dtype in ("int", "bigint", "string")
    ]
    joined = adaptive_join(
        captures.withColumn(join_key, capture), top_rules, [join_key], id_columns
    )
    is_unchecked = F.isnull("fetched_at") | extract_host(F.col("url")).isNull()
    verdict = F.coalesce(
        F.col(rule_column).action,
        F.when(is_unchecked, "unchecked").otherwise("unlisted"),
    )
    return joined.withColumns(
        {"verdict": verdict}
        | {name: F.col(rule_column)[name] for name in _RULE_COLUMNS}
    ).drop(join_key, rule_column)


def _explode_time_bins(intervals: DataFrame) -> DataFrame:
    duration = F.unix_micros("valid_to") - F.unix_micros("valid_from")
    derived_columns = {
        "labels": F.size(host_labels(F.col("pattern"))),
        "depth": F.size(path_segments(F.col("pattern"))),
        "scale": F.coalesce(
            F.ceil(F.log2(duration) / _SCALE_STEP) * _SCALE_STEP, F.lit(_WIDEST_SCALE)
        ).cast("int"),
    }
    bins = F.sequence(
        _time_bin("valid_from"), _time_bin("coalesce(valid_to, valid_from)")
    )
    return (
        intervals.select(*_RULE_COLUMNS, "action")
        .withColumns(derived_columns)
        .withColumn("bin", F.explode(bins))
    )


def _time_bin(timestamp_sql: str) -> Column:
    return F.expr(
        f"shiftright(unix_micros({timestamp_sql}) - ({_BEFORE_ALL_TIME}), scale)"
    )


def _candidate_patterns(
    host: Column, path: Column, max_labels: int, max_depth: int
) -> Column:
    """Combine each host suffix of up to ``max_labels`` labels with each path prefix of up to ``max_depth`` segments."""
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.least(F.array_size(host), F.lit(max_labels))),
            lambda num_labels: F.transform(
                F.sequence(F.lit(0), F.least(F.array_size(path), F.lit(max_depth))),
                lambda depth: F.concat_ws(
                    "/",
                    F.array_join(F.slice(host, -num_labels, num_labels), "."),
                    F.slice(path, 1, depth),
                ),
            ),
        )
    )
