"""Tests comparing reports and API responses on small inputs with hand-computed results."""

import math
from datetime import timedelta

import pytest

from lapsewatch.operators.logistic import ChurnModel, Coefficients
from lapsewatch.operators.lookups import (
    answer_lookups,
    filter_client_requests,
    scores_as_of,
)
from lapsewatch.operators.paging import build_all_pages, answer_pages
from lapsewatch.operators.scaling import Scaler
from lapsewatch.reports.audience import estimate_return_survival
from lapsewatch.reports.churn import compute_daily_churn_flow, compute_page_churn
from lapsewatch.reports.models import compute_feature_drift, compute_roc_auc
from lapsewatch.reports.scores import (
    count_bucket_transitions,
    compute_calibration,
    compute_risk_streaks,
)
from lapsewatch.session import create_local_dataframe
from lapsewatch.sources.schemas import (
    API_REQUESTS_SCHEMA,
    DATED_SCORES_SCHEMA,
    SCORES_SCHEMA,
)
from lapsewatch.windows import Capture
from tests.awkward import SITE, at, june
from tests.compare import assert_same_rows
from tests.rows import frame, labelled, session, make_sessions_df


def make_duplicated_requests(spark, route, *overrides):
    """Create a DataFrame containing each request twice. IDs start at 1 and requests are authorized by default."""
    defaults = {"requested_at": at(june(9)), "authorized": True, "route": route}
    rows = [
        defaults | {"request_id": request_id} | override
        for request_id, override in enumerate(overrides, 1)
    ]
    return create_local_dataframe(spark, rows * 2, API_REQUESTS_SCHEMA)


def history(spark, **scores_by_client):
    rows = (
        (june(day), client_id, score)
        for client_id, scores in scores_by_client.items()
        for day, score in scores.items()
    )
    return frame(spark, DATED_SCORES_SCHEMA, *rows)


def test_pagination_follows_cursors_and_stops_at_date_boundary(spark):
    scores = history(
        spark, B={1: 0.1}, a={1: 0.2, 2: 0.9}, b={1: None}, c={1: 0.4}, é={1: 0.5}
    )
    first_page_request = {"date_arg": "2024-6-1"}
    requests = [
        first_page_request,
        first_page_request | {"page_arg": "61"},
        first_page_request | {"page_arg": "62FF"},
        first_page_request | {"page_arg": "ff"},
        {"date_arg": "2024-06-02"},
        {"date_arg": "2024-06-03"},
        first_page_request | {"authorized": None},
        {"date_arg": "2024-02-31"},
        first_page_request | {"page_arg": "6 1"},
        first_page_request | {"page_arg": "616"},
    ]
    error_statuses = ["unauthorized", "invalid_date", "invalid_page", "invalid_cursor"]
    assert_same_rows(
        answer_pages(
            make_duplicated_requests(spark, "getpredictions", *requests), scores, size=2
        ),
        [
            (1, "ok", ["B", "a"], [0.1, 0.2], "61"),
            (2, "ok", ["b", "c"], [None, 0.4], "63"),
            (3, "ok", ["c", "é"], [0.4, 0.5], None),
            (4, "ok", [], [], None),
            (5, "ok", ["a"], [0.9], None),
            (6, "ok", [], [], None),
            *(
                (request_id, status, None, None, None)
                for request_id, status in enumerate(error_statuses, 7)
            ),
        ],
    )
    assert_same_rows(
        build_all_pages(scores, size=2).drop("scores"),
        [
            (june(1), 1, None, ["B", "a"], "61"),
            (june(1), 2, "61", ["b", "c"], "63"),
            (june(1), 3, "63", ["é"], None),
            (june(2), 1, None, ["a"], None),
        ],
    )


def test_lookups_return_first_applicable_status(spark):
    scores = frame(spark, SCORES_SCHEMA, ("a.1", 0.7), ("b", None), ("c-d", 0.2))
    requests = [
        {"client_id": client_id}
        for client_id in ("a.1", "A.1", "b", "c-d", "a.1\n", "", None)
    ]
    lookups = filter_client_requests(
        make_duplicated_requests(
            spark, "getprediction", *requests, {"client_id": "c-d", "authorized": False}
        )
    )
    assert_same_rows(
        answer_lookups(lookups, scores).select("request_id", "status", "prediction"),
        [
            (1, "found", 0.7),
            (2, "not_found", None),
            (3, "found", None),
            (8, "unauthorized", None),
        ]
        + [(request_id, "invalid_id", None) for request_id in (4, 5, 6)],
    )


def test_score_becomes_effective_at_noon(spark):
    timestamps = [
        at(june(1), 11),
        at(june(3), 12) - timedelta(microseconds=1),
        at(june(3), 12),
        at(june(8)),
    ]
    requests = make_duplicated_requests(
        spark,
        "getprediction",
        *({"client_id": "a", "requested_at": ts} for ts in timestamps)
    )
    assert_same_rows(
        scores_as_of(requests, history(spark, a={1: 0.1, 3: None}, A={2: 0.9})).drop(
            "client_id"
        ),
        [
            (1, None, None, None),
            (2, june(1), 0.1, 2),
            (3, june(3), None, 0),
            (4, june(3), None, 5),
        ],
    )


def test_risk_streak_spans_days_without_runs_but_ends_on_missing_row(spark):
    scores = history(
        spark,
        a={1: 0.7, 2: 1.0, 4: 0.61, 5: 0.6},
        b={1: 0.9, 4: 0.8, 5: 0.95},
        c={2: math.nan},
    )
    assert_same_rows(
        compute_risk_streaks(scores),
        [
            ("a", june(1), june(4), 3, 1.0, False),
            ("b", june(1), june(1), 1, 0.9, False),
            ("b", june(4), june(5), 2, 0.95, True),
        ],
    )


def test_bucket_transitions_include_added_and_removed_clients(spark):
    scores = history(
        spark,
        a={1: 0.1, 3: 0.6},
        b={1: 0.39, 3: 0.41},
        c={1: 0.4},
        d={3: 0.91},
        e={1: 0.9, 3: 0.9},
    )
    transitions = [
        ("loyal", "neutral", 2),
        ("unrated", "absent", 1),
        ("absent", "lost", 1),
        ("churning", "churning", 1),
    ]
    assert_same_rows(
        count_bucket_transitions(scores),
        [(june(3), june(1), *transition) for transition in transitions],
    )


def test_survival_includes_censored_intervals(spark):
    # Intervals of 1 and 2 days end in a return visit; intervals of 1 and 3 days are right-censored.
    visits = [("a", 1), ("a", 1), ("a", 2), ("a", 4), ("b", 2), ("b", 6)]
    sessions_df = make_sessions_df(
        spark, *(session(client_id, june(day)) for client_id, day in visits)
    )
    assert_same_rows(
        estimate_return_survival(sessions_df, SITE, june(5)),
        [(1, 4, 1, 0.75), (2, 2, 1, 0.375), (3, 1, 0, 0.375)],
    )


def test_calibration_uses_seven_day_horizon(spark):
    scores = history(spark, a={1: 0.9, 5: 0.5}, b={1: 1.0}, c={1: 0.05}, d={1: None})
    sessions_df = make_sessions_df(
        spark,
        session("a", june(7)),
        session("b", june(8)),
        session("c", june(1), hosts=["other"]),
    )
    assert_same_rows(
        compute_calibration(scores, sessions_df, SITE, june(10)),
        [(june(1), 9, 2, 0.95, 1, 0.5), (june(1), 0, 1, 0.05, 1, 1.0)],
    )


def test_drift_equals_kolmogorov_smirnov_statistic(spark):
    baseline_df = labelled(
        spark, sessions=[1.0, 2.0, 3.0, 4.0], events=[None, -1.0, 1.0, None]
    )
    current_df = labelled(spark, sessions=[3.0, 5.0], events=[None, None])
    assert_same_rows(
        compute_feature_drift(baseline_df, current_df).where(
            "feature IN ('sessions', 'events', 'bounces')"
        ),
        [
            ("sessions", 4, 2, 2.5, 4.0, 0.5),
            ("events", 2, 0, 0.0, None, None),
            ("bounces", 4, 2, 0.0, 0.0, 0.0),
        ],
    )


def test_roc_auc_counts_ties_as_half(spark):
    duration_model = ChurnModel(
        Scaler([1.0] * 4, [0.0] * 4, [0.0] * 4, [1.0] * 4),
        Coefficients([0.0] * 7 + [1.0], 0.0),
    )
    clients = labelled(
        spark,
        session_duration=[1.0, 2.0, 2.0, 3.0, 9.0],
        churned=[0.0, 0.0, 1.0, 1.0, 0.0],
        is_mobile=[1.0, 1.0, 1.0, 1.0, 0.0],
    )
    expected = [
        ("mobile", 2, 2, 3.5 / 4),
        ("other", 0, 1, None),
        ("all", 2, 3, 3.5 / 6),
    ]
    assert_same_rows(compute_roc_auc(clients, duration_model), expected)


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [
        (
            1.5,
            [
                (1, 0, 1, 0, 0, None),
                (2, 0, 1, 0, 0, 0.0),
                (1, 1, 0, 1, 0, 0.5),
                (1, 1, 0, 1, 1, 1.0),
            ],
        ),
        (
            -0.5,
            [
                (0, 1, 1, 1, 0, None),
                (0, 2, 1, 1, 0, None),
                (0, 2, 0, 0, 0, None),
                (0, 2, 0, 0, 0, None),
            ],
        ),
        (
            math.nan,
            [
                (1, 0, 1, 0, 0, None),
                (2, 0, 1, 0, 0, 0.0),
                (2, 0, 0, 0, 0, 0.0),
                (2, 0, 0, 0, 0, 0.0),
            ],
        ),
    ],
)
def test_churn_flow_counts_new_churned_and_reactivated_clients(
    spark, threshold, expected
):
    visits = [("a", 1), ("a", 1), ("a", 4), ("b", 1), ("b", 2), ("once", 3)]
    sessions_df = make_sessions_df(
        spark, *(session(client_id, june(day)) for client_id, day in visits)
    )
    assert_same_rows(
        compute_daily_churn_flow(sessions_df, SITE, threshold),
        [(june(day), *row) for day, row in enumerate(expected, 1)],
    )


def test_page_churn_attributes_clients_to_viewed_and_exit_pages(spark):
    def make_page_view_session(client_id, day, *paths):
        pages = ({"hostname": SITE, "page_path": path} for path in paths)
        hits = [
            {"hit_number": hit_number, "hit_type": "PAGE", "page": page}
            for hit_number, page in enumerate(pages)
        ]
        return session(client_id, june(day)) | {"hits": hits}

    churned_sessions = [
        make_page_view_session("gone", 1, "/home", "/home"),
        make_page_view_session("gone", 2, "/paywall", "/cancel"),
    ]
    retained_sessions = [
        make_page_view_session("kept", 1, "/paywall"),
        make_page_view_session("kept", 9, "/home"),
        make_page_view_session("blind", 9, None),
        make_page_view_session("blind", 9, None),
    ]
    sessions_df = make_sessions_df(
        spark,
        *churned_sessions,
        *retained_sessions,
        make_page_view_session("once", 1, "/about")
    )
    assert_same_rows(
        compute_page_churn(
            sessions_df, Capture(june(11), SITE, training_days=9, prediction_days=1)
        ),
        [
            ("/home", 2, 1, 1.5, 1, 0),
            ("/paywall", 2, 1, 1.5, 0, 0),
            ("/cancel", 1, 1, 3.0, 1, 1),
        ],
    )
