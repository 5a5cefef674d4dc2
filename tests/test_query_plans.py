"""Tests for the physical plan properties that the jobs rely on at scale."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import joins, ordering, paging
from lapsewatch.operators.boxcox import count_histogram
from lapsewatch.operators.joins import (
    GroupValues,
    find_hot_keys,
    bloom_semi_join,
    salted_join,
)
from lapsewatch.operators.scaling import get_valid_rows
from lapsewatch.operators.sessions import extract_features, aggregate_totals_by_window
from lapsewatch.queries import estimates, models, publishing, scores, serving, steps
from lapsewatch.queries.defaults import CAPTURE, SITE, WEEKLY_CAPTURES
from lapsewatch.sources.inputs import read_input
from lapsewatch.streaming.ingest import SessionIngest


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_feature_extraction_uses_one_pruned_scan_and_one_shuffle(
    warehouse, awkward_dir, plan_of
):
    sessions_df = warehouse.copy_inputs(awkward_dir, "web_sessions").sessions.read()
    plan = plan_of(extract_features(sessions_df, CAPTURE, "training"))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        1,
    )
    assert re.search(
        r"PartitionFilters: .*shard_day\S+ >= 2024-03-03.*<= 2024-05-01", plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(totals.visits,1\)", plan)
    assert "hits:array<struct<page:struct<hostname:string>>>" in plan
    assert "partial_sum" in plan


def test_multi_window_aggregation_uses_one_scan_and_two_shuffles(
    spark, data_dir, plan_of
):
    windows = [capture.window("training") for capture in WEEKLY_CAPTURES]
    plan = plan_of(
        aggregate_totals_by_window(
            read_input(spark, data_dir, "web_sessions"), SITE, windows
        )
    )
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        2,
    )
    assert "SortAggregate" not in plan


def test_scoring_avoids_shuffles_joins_and_python_udfs(spark, data_dir, plan_of):
    assert not re.search(
        "Exchange|Join|Python", plan_of(steps.score_clients(spark, data_dir))
    )


def test_top_at_risk_clients_applies_partial_limit_before_shuffle(
    spark, data_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 100, Partial",
        plan_of(scores.top_at_risk_clients(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_site_overlap,
        estimates.approx_window_audience,
        models.evaluate_saved_models,
        models.decision_cutoff_sweep,
        models.model_ranking_quality,
        publishing.export_prediction_pages,
        scores.score_calibration,
        serving.lookups_as_of_request_time,
        serving.serve_prediction_pages,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_avoid_cross_joins_and_python_udfs(
    spark, data_dir, plan_of, as_if_tables_were_large, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(query(spark, data_dir))
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_tables_were_large
):
    skewed_df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS client")
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS client", "-id AS score")
    salted_df = salted_join(skewed_df, lookup_df, ["client"], ["id"])
    unsalted_df = skewed_df.join(lookup_df, "client", "left")
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and salted_df.count() == unsalted_df.count()
    )

    hot_row_count = F.count_if(F.col("client") == 0).alias("hot")
    task_counts_df = (
        salted_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(hot_row_count, F.max("score"))
    )
    assert max(row.hot for row in task_counts_df.collect()) < 30_000 / 2


def test_only_hot_keys_are_salted(spark, plan_of):
    skewed_df = spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS client")
    uniform_df = spark.range(9_000)
    assert find_hot_keys(skewed_df, ["client"]) == [
        spark.range(1).select(F.xxhash64("id")).first()[0]
    ]
    assert "_salt" not in plan_of(salted_join(uniform_df, uniform_df, ["id"], ["id"]))


def test_group_values_above_broadcast_limit_exclude_float_columns_from_salt(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    # Random doubles simulate floating-point sums that vary with aggregation order.
    random_udf = F.udf(lambda _: random.random(), "double")
    df = spark.range(3_000).select(
        "id", (F.col("id") % 3).alias("site"), random_udf("id").alias("mean")
    )
    joined_df = GroupValues.of(
        spark.range(3).selectExpr("id AS site", "-id AS value"), ["site"]
    ).attach(df)
    salt_columns = " ".join(re.findall(r"pmod\(hash\(([^)]*)\)", plan_of(joined_df)))
    assert "id#" in salt_columns and "mean" not in salt_columns
    assert sorted(row.id for row in joined_df.where("value = -site").collect()) == list(
        range(3_000)
    )


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives_and_no_input_shuffle(
    spark, plan_of, as_if_tables_were_large
):
    filtered_df = bloom_semi_join(
        spark.range(200_000), spark.range(0, 200_000, 100), ["id"]
    )
    assert count_plan_nodes(plan_of(filtered_df), "Exchange") == 1
    assert (
        filtered_df.where("id % 100 = 0").count() == 2_000
        and filtered_df.count() < 2_050
    )


def test_client_lookups_use_four_shuffles(
    spark, data_dir, plan_of, as_if_tables_were_large
):
    assert (
        count_plan_nodes(
            plan_of(serving.serve_client_lookups(spark, data_dir)), "Exchange"
        )
        == 4
    )


@pytest.mark.parametrize(
    ("module", "query", "before_the_cut", "after_it"),
    [
        (paging, serving.serve_prediction_pages, 2, 5),
        (ordering, models.feature_drift, 1, 3),
    ],
)
def test_sorted_partitions_are_not_reshuffled_after_checkpoint(
    spark,
    data_dir,
    plan_of,
    as_if_tables_were_large,
    monkeypatch,
    module,
    query,
    before_the_cut,
    after_it,
):
    checkpoint_plans = []
    original_checkpoint = module.checkpoint
    monkeypatch.setattr(
        module,
        "checkpoint",
        lambda df: checkpoint_plans.append(plan_of(df)) or original_checkpoint(df),
    )
    final_plan = plan_of(query(spark, data_dir))
    assert [count_plan_nodes(plan, "Exchange") for plan in checkpoint_plans] == [
        before_the_cut
    ] and "Window" not in checkpoint_plans[0]
    assert count_plan_nodes(final_plan, "Exchange") <= after_it


def test_boxcox_search_parallelism_is_not_limited_by_feature_count(spark, data_dir):
    histogram_df = count_histogram(
        get_valid_rows(read_input(spark, data_dir, "training_features")), ()
    )
    partition_ids = {
        row.task
        for row in histogram_df.withColumn("task", F.spark_partition_id()).collect()
    }
    assert len(partition_ids) >= min(5, spark.sparkContext.defaultParallelism)


def test_null_visit_ids_bypass_deduplication_window_and_join(
    spark, warehouse, awkward_dir, capsys
):
    job = SessionIngest(warehouse.copy_inputs(awkward_dir, "web_sessions"))
    job.unseen(read_input(spark, awkward_dir, "web_sessions")).explain()
    last_branch = capsys.readouterr().out.partition("\n   +- ")[2]
    assert "isnull(visit_id" in last_branch and not re.search(
        "Exchange|Join|Window", last_branch
    )
