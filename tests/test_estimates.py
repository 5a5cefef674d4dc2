"""Check that approximate queries stay within their error bounds of the exact results."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lapsewatch.queries import estimates
from lapsewatch.queries.common_sql import (
    ELIGIBLE_SESSIONS,
    HOSTS,
    IDENTIFIED_VISIT,
    IN_PREDICTION_WINDOW,
)
from lapsewatch.queries.defaults import PREDICTION_WINDOW
from lapsewatch.reports import sketches
from tests.compare import run_sql


def query_exact_rows(sql, input_dir) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()]


def assert_percentiles(result_df, values_by_group: dict, percentiles):
    actual = {(*row[:-2],): row for row in result_df.collect()}
    assert set(actual) == {
        (*key, percentile) for key in values_by_group for percentile in percentiles
    }
    for key, values in values_by_group.items():
        rows = [actual[(*key, percentile)] for percentile in percentiles]
        assert [row.estimate for row in rows] == sorted(row.estimate for row in rows)
        for row in rows:
            ranks = [
                rank
                for rank, value in enumerate(sorted(values), 1)
                if value == row.estimate
            ]
            assert row.value_count == len(values)
            assert (
                min(abs(rank - len(values) * row.percent_point / 100) for rank in ranks)
                <= 0.001 * len(values) + 1
            )


def assert_heavy_hitters(result_df, exact_counts: dict):
    total = sum(exact_counts.values())
    actual = {row.client_id: row for row in result_df.collect()}
    assert {
        client_id for client_id, count in exact_counts.items() if count > 0.001 * total
    } <= set(actual)
    for client_id, row in actual.items():
        assert exact_counts[client_id] >= 0.0005 * total
        assert abs(row.session_estimate - exact_counts[client_id]) <= 0.0005 * total
        assert row.total_rows == total


def assert_overlaps(result_df, audiences: dict):
    actual = {(row.site_a, row.site_b): row for row in result_df.collect()}
    assert sorted(actual) == sorted(combinations(sorted(audiences, key=str.encode), 2))
    assert result_df.count() == len(actual)
    for (a, b), row in actual.items():
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert abs(row.either_estimate - union_size) <= 0.03 * union_size + 1
        assert abs(row.shared_estimate - intersection_size) <= 0.03 * union_size + 1
        assert 0 <= row.shared_estimate <= row.either_estimate


def test_trailing_audience(spark, any_dir):
    expected = query_exact_rows(
        f"""SELECT day::DATE, count(client_id), count(DISTINCT client_id)
            FROM generate_series(DATE '2024-03-01', DATE '2024-07-01', INTERVAL 1 DAY) t(day)
            LEFT JOIN {ELIGIBLE_SESSIONS} ON day::DATE - shard_day BETWEEN 1 AND 60 GROUP BY 1 ORDER BY 1""",
        any_dir,
    )
    actual = sorted(estimates.approx_window_audience(spark, any_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        abs(row[2] - exact_row[2]) <= 0.03 * exact_row[2] + 1
        for row, exact_row in zip(actual, expected)
    )


def test_site_overlap(spark, any_dir):
    audiences = query_exact_rows(
        f"""SELECT site, list(client_id) FROM (
                SELECT client_id, unnest({HOSTS}) AS site FROM web_sessions
                WHERE {IN_PREDICTION_WINDOW} AND {IDENTIFIED_VISIT})
            WHERE site IS NOT NULL GROUP BY site""",
        any_dir,
    )
    assert_overlaps(
        estimates.approx_site_overlap(spark, any_dir),
        {site: set(ids) for site, ids in audiences},
    )


def test_site_overlap_with_large_audiences_across_multiple_tiles(spark):
    sites, client_ids = range(1, 71), range(120_000)
    hits = "transform(filter(sequence(1, 70), s -> id % s = 0), s -> struct(struct(string(s) AS hostname) AS page))"
    sessions_df = spark.range(len(client_ids)).selectExpr(
        "string(id) AS client_id",
        "struct(1 AS visits) AS totals",
        "DATE '2024-06-01' AS shard_day",
        f"{hits} AS hits",
    )
    audiences = {str(site): set(client_ids[::site]) for site in sites}
    assert_overlaps(
        sketches.estimate_site_overlap(sessions_df, PREDICTION_WINDOW), audiences
    )


def test_heavy_hitters(spark, any_dir):
    counts = query_exact_rows(
        "SELECT client_id, count(*) FROM web_sessions WHERE client_id IS NOT NULL GROUP BY 1",
        any_dir,
    )
    assert_heavy_hitters(estimates.approx_heavy_clients(spark, any_dir), dict(counts))


@pytest.mark.parametrize("tasks", [1, 150])
def test_heavy_hitters_near_thresholds_when_cardinality_exceeds_sketch_size(
    spark, tasks
):
    id_sql = """CASE WHEN id % 3 = 0 THEN '' WHEN id < 90300 THEN 'above' || id % 100
                     WHEN id < 135000 THEN 'below' || id % 100 ELSE string(id) END"""
    sessions_df = spark.range(600_000, numPartitions=tasks).select(
        F.expr(id_sql).alias("client_id")
    )
    counts = dict(
        zip(*sessions_df.groupBy("client_id").count().toArrow().to_pydict().values())
    )
    assert counts["above1"] == 602 and counts["below1"] == 298
    assert_heavy_hitters(sketches.find_heavy_hitters(sessions_df), counts)


def test_heavy_hitters_are_empty_when_all_client_ids_are_null(spark):
    assert (
        sketches.find_heavy_hitters(
            spark.range(9).selectExpr("string(NULL) AS client_id")
        ).collect()
        == []
    )


def test_feature_percentiles(spark, any_dir):
    groups = query_exact_rows(
        """SELECT name, churned::INT, list(value)
           FROM (UNPIVOT training_features ON bounces, events, page_views, sessions, session_duration)
           GROUP BY ALL""",
        any_dir,
    )
    result_df = estimates.approx_feature_quantiles(spark, any_dir)
    assert_percentiles(
        result_df, {row[:2]: row[2] for row in groups}, (1, 25, 50, 75, 90, 99)
    )


def test_score_percentiles(spark, any_dir):
    groups = query_exact_rows(
        "SELECT prediction_date, list(prediction) FROM prediction_history WHERE NOT isnan(prediction) GROUP BY 1",
        any_dir,
    )
    result_df = estimates.approx_score_quantiles(spark, any_dir)
    assert_percentiles(
        result_df, {row[:1]: row[1] for row in groups}, (5, 25, 50, 75, 95)
    )
