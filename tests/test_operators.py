"""Test the operators against hand-computed results and Spark's built-in single-task equivalents."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Window
from pyspark.sql import functions as F
from pytest import approx

from lapsewatch.columns import (
    COUNT_COLUMNS,
    DEVICE_FLAG_COLUMNS,
    MODEL_INPUT_COLUMNS,
    RECENCY_COLUMN,
)
from lapsewatch.errors import SetupError, TrainingDataError
from lapsewatch.functions.dates import compact_day, dashed_day
from lapsewatch.operators import joins, labels, paging
from lapsewatch.operators.boxcox import refine_lambdas
from lapsewatch.operators.evaluation import evaluate
from lapsewatch.operators.group_models import fit_group_models
from lapsewatch.operators.logistic import fit_logistic, predict
from lapsewatch.operators.ordering import with_position, with_running_totals
from lapsewatch.operators.registry import get_window_lengths
from lapsewatch.operators.scaling import fit_scaler, get_rejected_rows, get_valid_rows
from lapsewatch.operators.sessions import (
    aggregate_client_totals,
    filter_eligible_sessions,
    aggregate_totals_by_window,
)
from lapsewatch.operators.splits import with_fold, with_split
from lapsewatch.operators.statistics import count_risk_buckets
from lapsewatch.reports.models import compute_model_change_impact, compare_models
from lapsewatch.session import create_local_dataframe
from lapsewatch.sources import schemas
from lapsewatch.sources.inputs import read_input
from lapsewatch.windows import Capture, DayWindow
from tests import numeric
from tests.awkward import SITE, june
from tests.compare import assert_same_rows, collect_rows
from tests.rows import frame, labelled, session, make_sessions_df


def test_windows_are_contiguous_and_end_the_day_before_capture():
    capture = Capture(date(2024, 3, 1), SITE)
    assert capture.window("prediction") == DayWindow(
        date(2024, 1, 1), date(2024, 2, 29)
    )
    assert capture.window("training") == DayWindow(
        date(2023, 11, 2), date(2023, 12, 31)
    )
    with pytest.raises(SetupError):
        Capture(date(2024, 3, 1), SITE, training_days=0)


def test_window_lengths_default_to_sixty_days(spark):
    assert get_window_lengths(frame(spark, schemas.SETTINGS_SCHEMA)) == (60, 60)


def test_label_sessions_aggregates_and_labels_clients(spark):
    null_totals = {"hits": None, "page_views": None, "time_on_site": None}
    sessions_df = make_sessions_df(
        spark,
        session("a", june(11), bounces=1, hits=1, page_views=1, time_on_site=None),
        session(
            "a",
            june(20),
            "mobile",
            ["other", SITE],
            hits=5,
            page_views=3,
            time_on_site=60,
        ),
        session("a", june(21), "tablet"),
        session("b", june(16), "tv", bounces=0, page_views=None, time_on_site=10),
        session("b", june(16), None, **null_totals),
        *(session("c", june(day), "tablet") for day in (11, 12)),
        session("c", june(19), visits=None),
        session("d", june(15)),
        session("d", june(16), hosts=["other"]),
        *[session(None, june(15))] * 2,
    )
    assert_same_rows(
        labels.label_sessions(sessions_df, Capture(date(2024, 7, 1), SITE, 10, 10)),
        [
            ("a", 1, 2, 4, 60, 2, 0, 1, 0, 0, 4, 0),
            ("b", 1, 2, 0, 10, 2, 0, 0, 0, 4, 4, 0),
            ("c", 0, 0, 4, 10, 2, 0, 0, 1, 8, 4, 1),
        ],
    )
    assert (
        labels.label_sessions(
            sessions_df, Capture(date(2024, 7, 1), None, 10, 10)
        ).count()
        == 4
    )


def test_multi_window_aggregation_matches_per_window_aggregation(spark, awkward_dir):
    sessions_df = read_input(spark, awkward_dir, "web_sessions")
    windows = [
        DayWindow.ending(june(30), 60),
        DayWindow.ending(june(30), 1),
        DayWindow.ending(date(2024, 3, 3), 20),
    ]
    totals_df = aggregate_totals_by_window(
        sessions_df, SITE, [*windows, windows[0]], returning_only=False
    )
    for window in windows:
        expected_df = aggregate_client_totals(
            filter_eligible_sessions(sessions_df, SITE, window)
        )
        assert_same_rows(
            totals_df.where(F.col("window_days") == len(window)).select(
                expected_df.columns
            ),
            expected_df,
        )


def make_captures_df(spark, *captures):
    columns = ("client_id", "day_of_data_capture", RECENCY_COLUMN, "session_dates")
    rows = [
        dict(zip(columns, capture)) | {"website_url": SITE, "sessions": 2.0}
        for capture in captures
    ]
    return create_local_dataframe(spark, rows, schemas.RAW_SCHEMAS["training"])


def test_both_threshold_methods_weight_clients_equally(spark):
    captures_df = make_captures_df(
        spark,
        ("a", june(1), 6, ["20240101", "20240501"]),
        (
            "a",
            june(8),
            2,
            ["20240603", "20240601", "20240603", "20240631", None, "20240604"],
        ),
        ("b", june(1), 10, ["20240520"]),
        ("c", june(1), None, None),
    )
    for method, expected_threshold, churned in (
        ("recency", 7, [0, 1, 0]),
        ("session_gap", 1.5, [1, 1, 0]),
    ):
        clients, threshold = labels.label_captures(captures_df, method)
        assert threshold == expected_threshold
        assert_same_rows(
            clients.select("client_id", "sessions", "churned"),
            list(zip("abc", [4, 2, 2], churned)),
        )


def test_rounding_error_does_not_label_clients_at_threshold_as_churned(spark):
    means = [2 / 3, 1.0, 2 / 3, 4 / 3, 4 / 3]
    clients = frame(
        spark, f"mean double, {RECENCY_COLUMN} double", *((mean, 1.0) for mean in means)
    ).coalesce(1)
    assert clients.agg(F.avg("mean")).first()[0] < 1
    labelled_clients, threshold = labels.label_by_mean(clients, "mean")
    assert threshold == 1 and labelled_clients.where("churned = 1").isEmpty()


def test_date_parsers_return_null_for_invalid_or_malformed_dates(spark):
    compact = {
        "20240229": date(2024, 2, 29),
        "00010101": date(1, 1, 1),
        "20230229": None,
        "2024053 ": None,
    }
    dashed = {
        "2024-1-5": date(2024, 1, 5),
        "2024-02-31": None,
        "2024-13-01": None,
        "2024-1-5T": None,
        "2024": None,
    }
    for parse, cases in ((compact_day, compact), (dashed_day, dashed)):
        input_df = frame(spark, "text string", *zip(cases))
        assert (
            dict(collect_rows(input_df.select("text", parse(F.col("text"))))) == cases
        )


def test_scaler_matches_mllib_pipeline(spark, awkward_dir):
    clients = get_valid_rows(read_input(spark, awkward_dir, "training_features"))
    scaler = fit_scaler(clients)
    count_cols = list(COUNT_COLUMNS)
    boxcox_exprs = {
        name: ((F.col(name) + 1) ** lmbda - 1) / lmbda
        for name, lmbda in zip(count_cols, scaler.lambdas)
    }
    stages = [
        Imputer(inputCols=count_cols, outputCols=count_cols, missingValue=0.0),
        VectorAssembler(inputCols=count_cols, outputCol="packed"),
        Normalizer(inputCol="packed", outputCol="unit"),
        StandardScaler(inputCol="unit", outputCol="scaled", withMean=True),
    ]
    transformed_df = clients.withColumns(boxcox_exprs)
    expected_df = Pipeline(stages=stages).fit(transformed_df).transform(transformed_df)
    assert_same_rows(
        scaler.transform(clients).select("client_id", F.array(*count_cols)),
        expected_df.select("client_id", vector_to_array("scaled")),
    )


def test_scaler_does_not_depend_on_partitioning(spark, awkward_dir):
    clients = get_valid_rows(read_input(spark, awkward_dir, "training_features"))
    coalesced_scaler = fit_scaler(clients.coalesce(1))
    repartitioned_scaler = fit_scaler(clients.repartition(16))
    assert coalesced_scaler.lambdas == repartitioned_scaler.lambdas
    assert_same_rows(
        coalesced_scaler.transform(clients), repartitioned_scaler.transform(clients)
    )


@pytest.mark.parametrize(
    "columns",
    [
        {"sessions": [3.0]},
        {"sessions": [0.0, 0.0]},
        dict.fromkeys(["events", "sessions"], [1.0, 2.0, 7.0, 30.0, 91.0]),
    ],
    ids=["one_row", "all_zero", "proportional_columns"],
)
def test_zero_variance_columns_scale_to_zero(spark, columns):
    clients = labelled(spark, **columns)
    scaler = fit_scaler(clients)
    assert (scaler.lambdas[0], scaler.fills[0], scaler.deviations) == (1, 0, [0] * 4)
    assert set(collect_rows(scaler.transform(clients).select(*COUNT_COLUMNS))) == {
        (0, 0, 0, 0)
    }


def test_zeros_are_imputed_unless_disabled(spark):
    clients = labelled(spark, bounces=[0.0, 3.0, 3.0], sessions=[2.0, 2.0, 9.0])
    for impute in (True, False):
        zero_row, nonzero_row, _ = (
            fit_scaler(clients, impute)
            .transform(clients)
            .orderBy("client_id")
            .collect()
        )
        assert (zero_row.bounces == approx(nonzero_row.bounces)) == impute


def test_boxcox_lambdas_are_bounded_and_stable_for_large_counts(spark):
    clients = labelled(
        spark,
        bounces=[0.0] * 30 + [1.0],
        events=[1e12 + step**4 * 1e6 for step in range(31)],
    )
    rows_by_feature = {row.feature: row for row in refine_lambdas(clients).collect()}
    assert rows_by_feature["bounces"].boxcox_lambda == -5
    assert (
        rows_by_feature["sessions"].boxcox_lambda,
        rows_by_feature["sessions"].log_likelihood,
    ) == (1, None)
    events = clients.toPandas().events.to_numpy()
    lmbda = rows_by_feature["events"].boxcox_lambda
    assert lmbda == approx(
        max(
            np.arange(-5000, 0) / 1000, key=lambda x: numeric.log_likelihood(events, x)
        ),
        abs=1e-3,
    )


def test_rows_with_negative_features_are_rejected_with_reason(spark):
    clients = labelled(
        spark, events=[-1.0, None, 2.0], session_duration=[-5.0, 1.0, None]
    )
    assert_same_rows(
        get_valid_rows(clients).select("events", "session_duration"),
        [(0.0, 1.0), (2.0, 0.0)],
    )
    assert collect_rows(get_rejected_rows(clients).select("reason")) == [
        ("negative events, session_duration",)
    ]


def test_splits_and_folds_have_expected_proportions_and_are_deterministic_per_client(
    spark,
):
    clients = with_fold(
        with_split(spark.range(50_000).selectExpr("string(id) AS client_id")), 5
    )
    proportions = dict(
        collect_rows(clients.groupBy("split_name").agg(F.count("*") / 50_000))
    )
    assert proportions == approx(
        {"train": 0.64, "validation": 0.16, "test": 0.2}, abs=0.007
    )
    assert dict(collect_rows(clients.groupBy("fold").count())) == approx(
        dict.fromkeys(range(5), 10_000), abs=350
    )
    subset_df = with_fold(
        with_split(frame(spark, "client_id string", ("7",), ("4242",))), 5
    )
    assert subset_df.exceptAll(clients).isEmpty()


def test_evaluate_computes_loss_and_accuracy(spark):
    scored_df = frame(
        spark,
        "churned double, prediction double",
        (1, 0.8),
        (0, 0.5),
        (1, 0.25),
        (0, 1.0),
        (1, None),
    )
    assert_same_rows(
        evaluate(scored_df), [(5, -math.log(0.8 * 0.5 * 0.25 * 1e-7) / 4, 0.5)]
    )


@pytest.mark.parametrize("only", [0.0, 1.0])
def test_fit_logistic_rejects_single_class_data(spark, only):
    with pytest.raises(
        TrainingDataError, match=f"no train row has churned {1 - only:.0f}"
    ):
        fit_logistic(labelled(spark, sessions=[1.0, 2.0], churned=[only, only]))


def test_group_models_minimize_loss_on_ill_conditioned_data(spark):
    rng = np.random.default_rng(5)
    gaussian = rng.normal(size=(300, 8))
    one_hot = np.column_stack(
        [
            gaussian[:, :4],
            np.eye(len(DEVICE_FLAG_COLUMNS))[rng.integers(3, size=300)],
            gaussian[:, 7],
        ]
    )
    groups = {
        "collinear": (one_hot, rng.random(300) < 0.3),
        "separable": (gaussian, gaussian[:, 0] > 0),
        "one_label": (gaussian, np.ones(300)),
    }
    # Heavy tails and few rows make full Newton steps overshoot in some of these groups.
    for index in range(40):
        heavy_tailed = rng.standard_cauchy(size=(40, 8))
        groups[f"outliers_{index}"] = (
            heavy_tailed,
            heavy_tailed[:, 0] + rng.normal(size=40) > 1,
        )
    schema = ", ".join(
        [
            "name string",
            *(f"{column} double" for column in (*MODEL_INPUT_COLUMNS, "churned")),
        ]
    )
    df = frame(
        spark,
        schema,
        *((name, *x, float(y)) for name, data in groups.items() for x, y in zip(*data)),
    )

    models = fit_group_models(df, ["name"])
    losses = dict(
        collect_rows(
            evaluate(predict(models.attach(df)), ["name"]).select("name", "loss")
        )
    )
    assert losses.pop("one_label") is None
    assert losses == approx(
        {name: numeric.compute_min_loss(*groups[name]) for name in losses}, abs=1e-3
    )


def test_risk_bucket_boundaries(spark):
    scores = frame(
        spark,
        "prediction double",
        *zip([0, 0.39, 0.4, 0.41, 0.6, 0.61, 0.9, 0.91, 1, 1.1, None, math.nan]),
    )
    assert collect_rows(count_risk_buckets(scores)) == [(2, 2, 2, 2, 12)]
    assert collect_rows(count_risk_buckets(scores, close_gap=True)) == [
        (3, 2, 2, 2, 12)
    ]


def test_batched_model_comparison_matches_single_scan(spark, awkward_dir, monkeypatch):
    clients, saved_models = (
        read_input(spark, awkward_dir, name)
        for name in ("training_features", "saved_models")
    )
    single_scan_df = compare_models(clients, saved_models)
    monkeypatch.setattr("lapsewatch.reports.models.MODELS_PER_SCAN", 2)
    assert_same_rows(compare_models(clients, saved_models), single_scan_df)


def test_no_model_change_is_reported_with_a_single_model(spark, awkward_dir):
    features, runs, saved_models = (
        read_input(spark, awkward_dir, name)
        for name in ("prediction_features", "model_registry", "saved_models")
    )
    assert (
        collect_rows(
            compute_model_change_impact(
                features, runs.where("day_as_str = '2024-06-09'"), saved_models
            )
        )
        == []
    )


def test_cursor_pagination_matches_exported_pages(spark):
    history = frame(
        spark,
        schemas.DATED_SCORES_SCHEMA,
        *((june(1), client_id, 0.5) for client_id in ["9", "10", "", "é", "Z", "a"]),
    )
    exported_rows = (
        paging.with_page_numbers(history, size=2)
        .orderBy("page_number", "row_in_page")
        .collect()
    )
    assert [row.client_id for row in exported_rows] == ["", "10", "9", "Z", "a", "é"]
    assert [row.next_page for row in exported_rows[::2]] == ["3130", "5a", None]
    pages = [
        paging.get_page(history, june(1), cursor, 2) for cursor in (None, "3130", "5a")
    ]
    assert [page.next_page for page in pages] == ["3130", "5a", None]
    assert [score for page in pages for score in page.scores] == [
        (row.client_id, 0.5) for row in exported_rows
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_ROWS, 1])
def test_distributed_row_numbers_and_running_totals_match_window_functions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = spark.range(20_000).selectExpr(
        "IF(id % 3 = 0, id % 7, 3) AS part", "xxhash64(id) AS rank", "id % 5 AS n"
    )
    window_spec = Window.partitionBy("part").orderBy("rank")
    numbered_df = with_position(df, ["part"], ["rank"], "position")
    assert_same_rows(
        numbered_df, df.withColumn("position", F.row_number().over(window_spec))
    )
    running_totals_df = with_running_totals(df, ["part"], ["rank"], {"total": "n"})
    assert_same_rows(
        running_totals_df, df.withColumn("total", F.sum("n").over(window_spec))
    )
