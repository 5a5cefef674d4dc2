"""Tests for point-in-time URL list verdicts against hand-computed and replayed results. All hosts and lists are synthetic."""

import random
import re

from lapsewatch.llm.url_lists import (
    ACTIONS,
    build_validity_intervals,
    with_list_verdict,
)
from tests.awkward import at, june
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.rows import frame


def to_june_timestamp(day: int | None):
    return day and at(june(day))


def intervals_of(spark, *entries):
    schema = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
    return build_validity_intervals(
        frame(
            spark,
            schema,
            *(
                (*entry[:3], to_june_timestamp(entry[3]), to_june_timestamp(entry[4]))
                for entry in entries
            ),
        )
    )


def apply_list_verdicts(spark, intervals, captures):
    rows = (
        (capture_id, url, to_june_timestamp(day))
        for capture_id, (url, day, *_) in enumerate(captures)
    )
    rows = with_conflicting_columns(
        frame(spark, "id long, url string, fetched_at timestamp", *rows)
    )
    return with_list_verdict(rows, intervals).orderBy("id")


def test_entries_are_valid_until_expired_or_superseded(spark):
    intervals = intervals_of(
        spark,
        ("a", "HTTP://Bad.test/", "block", 1, None),
        ("a", "bad.test", "block", 1, 2),
        ("a", "bad.test", "remove", 5, None),
        ("a", "bad.test", "allow", 9, None),
        ("a", "bad.test", "block", 9, 12),
        (None, "bad.test/x/", "allow", 2, None),
        *[
            ("a", None, "block", 1, None),
            ("a", "b.test", None, 1, None),
            ("a", "b.test", "block", None, None),
        ],
        ("a", "b.test", "block", 4, 4),
    )
    assert_same_rows(
        intervals.selectExpr(
            "list_name", "pattern", "action", "day(valid_from)", "day(valid_to)"
        ),
        [
            ("a", "bad.test", "block", 1, 5),
            ("a", "bad.test", "block", 9, 12),
            (None, "bad.test/x", "allow", 2, None),
        ],
    )


def test_most_specific_active_entry_takes_precedence(spark, plan_of):
    intervals = intervals_of(
        spark,
        ("spam", "bad.test", "block", 2, 10),
        ("good", "bad.test/news", "allow", 4, None),
        ("good", "shop.bad.test", "allow", 1, None),
        ("spam", "shop.bad.test", "block", 6, 7),
    )
    captures = [
        ("http://bad.test/", 1, "unlisted"),
        ("http://bad.test/", 2, "block"),
        ("http://bad.test/", 2, "block"),
        ("http://bad.test/", 10, "unlisted"),
        (" HTTPS://user@WWW.Bad.Test.:8080/a?b#c", 3, "block"),
        ("http://notbad.test/?next=//bad.test", 3, "unlisted"),
        ("http://bad.test/news/1?x", 4, "allow"),
        ("http://bad.test/newsletter", 4, "block"),
        ("shop.bad.test", 5, "allow"),
        ("shop.bad.test/news", 6, "block"),
        ("http://" + "a." * 5000 + "bad.test" + "/b" * 5000, 3, "block"),
        *[
            ("http://bad.test/", None, "unchecked"),
            (None, 3, "unchecked"),
            ("", 3, "unchecked"),
        ],
    ]
    verdicts = apply_list_verdicts(spark, intervals, captures)
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan_of(verdicts))
    assert collect_rows(verdicts.select("verdict", "rule")) == [
        (capture[2], "mine") for capture in captures
    ]
    assert collect_rows(apply_list_verdicts(spark, intervals, [])) == []
    assert (
        apply_list_verdicts(spark, intervals_of(spark), captures).first().verdict
        == "unlisted"
    )


def test_verdicts_match_entry_replay_with_skewed_hosts(spark, either_join):
    rng = random.Random(2)
    hosts = ["hot.test"] * 6 + [f"{name}.test" for name in "abcdefgh"]
    entries = [
        ("list", rng.choice(hosts), rng.choice(ACTIONS), rng.randint(1, 30), None)
        for _ in range(80)
    ]
    captures = [
        (f"https://{rng.choice(hosts)}/{rng.randrange(3)}", rng.randint(1, 30))
        for _ in range(900)
    ]

    def compute_expected_verdict(url, day):
        host_entries = [
            (effective_day, ACTIONS.index(action))
            for _, host, action, effective_day, _ in entries
            if f"/{host}" in url
        ]
        return ("unlisted", "allow", "block")[
            max((entry for entry in host_entries if entry[0] <= day), default=(0, 0))[1]
        ]

    verdicts = apply_list_verdicts(spark, intervals_of(spark, *entries), captures)
    assert [row.verdict for row in verdicts.collect()] == [
        compute_expected_verdict(*capture) for capture in captures
    ]


def test_frequently_updated_host_does_not_cause_join_explosion(spark):
    # Joining these captures to every interval for their host would take twenty billion comparisons.
    minutes = spark.range(200_000)
    entries = minutes.selectExpr(
        "'list' AS list_name",
        "'hot.test' AS pattern",
        "IF(id % 2 = 0, 'block', 'remove') AS action",
        "timestamp_seconds(id * 60 - 999) AS effective_at",
        "CAST(NULL AS TIMESTAMP) AS expires_at",
    )
    fetched_at_expr = "timestamp_seconds(id * 60 - 999 + id % 60) AS fetched_at"
    captures = minutes.selectExpr("id", "'hot.test/' AS url", fetched_at_expr)
    verdicts = with_list_verdict(
        captures, build_validity_intervals(entries)
    ).selectExpr("id % 2 AS odd", "verdict")
    assert_same_rows(
        verdicts.groupBy("odd", "verdict").count(),
        [(0, "block", 100_000), (1, "unlisted", 100_000)],
    )
