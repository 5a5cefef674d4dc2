"""Check the rows, features and loss of iteratively fitted queries against NumPy reference implementations."""

from datetime import timedelta
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lapsewatch.columns import COUNT_COLUMNS
from lapsewatch.errors import ConvergenceError, TrainingDataError
from lapsewatch.operators import joins, newton
from lapsewatch.operators.group_models import fit_group_models
from lapsewatch.operators.logistic import fit_logistic
from lapsewatch.queries import common_sql, labelling_sql, runs, scaling, training
from lapsewatch.queries.defaults import WEEKLY_CAPTURES
from lapsewatch.reports.experiments import (
    ABLATION_GROUPS,
    ablation,
    cross_validate,
    learning_curve,
    run_walk_forward_validation,
    weight_table,
)
from tests import numeric
from tests.compare import assert_same_rows, run_sql
from tests.rows import labelled, session, make_sessions_df

LOSS_TOLERANCE = 5e-4


def table(sql, input_dir) -> pd.DataFrame:
    return run_sql(sql, input_dir).to_pandas()


def load_labelled_clients(input_dir) -> pd.DataFrame:
    return numeric.usable(table("FROM training_features", input_dir))


def align_by_key(result, expected, join_keys=("client_id",)) -> pd.DataFrame:
    """Return ``result`` in the row order of ``expected``, asserting that both have the same keys."""
    result = (
        result if isinstance(result, pd.DataFrame) else result.toArrow().to_pandas()
    )
    merged = expected[list(join_keys)].merge(result, validate="one_to_one")
    assert len(merged) == len(expected) == len(result)
    return merged


def assert_optimal_model(features, labels, predictions, train_mask):
    """Assert that the predictions come from one logistic model that minimizes loss on the ``train_mask`` rows."""
    labels, predictions, train_mask = map(np.asarray, (labels, predictions, train_mask))
    numeric.recover_coefficients(features, predictions)
    min_loss = numeric.compute_min_loss(features[train_mask], labels[train_mask])
    assert numeric.cross_entropy(labels[train_mask], predictions[train_mask]) == approx(
        min_loss, abs=LOSS_TOLERANCE
    )


def test_refined_boxcox_lambdas_maximize_log_likelihood(spark, any_dir):
    clients = load_labelled_clients(any_dir)
    rows_by_feature = {
        row.feature: row
        for row in scaling.boxcox_lambda_search(spark, any_dir).collect()
    }
    assert set(rows_by_feature) == set(COUNT_COLUMNS)
    for feature, row in rows_by_feature.items():
        counts = clients[feature].to_numpy()
        assert row.row_count == len(counts)
        assert row.log_likelihood == approx(
            numeric.log_likelihood(counts, row.boxcox_lambda), rel=1e-9
        )
        for step in (-1e-4, 1e-4):
            assert (
                numeric.log_likelihood(counts, row.boxcox_lambda + step)
                < row.log_likelihood
            )


def test_trained_model_minimizes_train_loss_and_reports_metrics_per_split(
    spark, any_dir
):
    clients = load_labelled_clients(any_dir)
    result = align_by_key(training.train_churn_model(spark, any_dir), clients)
    assert list(result.churned) == list(clients.churned)
    assert_optimal_model(
        numeric.scaled(clients),
        result.churned,
        result.prediction,
        result.split_name == "train",
    )
    for _, rows in result.groupby("split_name"):
        assert rows.loss.to_numpy() == approx(
            numeric.cross_entropy(rows.churned, rows.prediction)
        )
        assert rows.accuracy.to_numpy() == approx(
            numeric.accuracy(rows.churned, rows.prediction)
        )


def test_trained_model_beats_constant_baseline_on_held_out_clients(spark, data_dir):
    held_out = (
        training.train_churn_model(spark, data_dir)
        .where("split_name != 'train'")
        .toPandas()
    )
    baseline = np.full(len(held_out), held_out.churned.mean())
    for metric, is_better in (
        (numeric.cross_entropy, np.less),
        (numeric.accuracy, np.greater),
    ):
        assert is_better(
            metric(held_out.churned, held_out.prediction),
            metric(held_out.churned, baseline),
        )


def test_reported_loss_matches_weights_and_is_minimal(spark, any_dir):
    clients = load_labelled_clients(any_dir)
    terms = training.fit_logistic_weights(spark, any_dir).toPandas().set_index("term")
    features = numeric.scaled(clients)
    predictions = numeric.probabilities(
        features, terms.weight[[*numeric.INPUTS, "intercept"]].to_numpy()
    )
    assert len(terms) == 9 and set(terms.client_count) == {len(clients)}
    assert terms.loss.to_numpy() == approx(
        numeric.cross_entropy(clients.churned, predictions)
    )
    assert terms.loss.to_numpy() == approx(
        numeric.compute_min_loss(features, clients.churned), rel=1e-4
    )


def test_ablation_minimizes_loss_for_each_variant(spark, any_dir):
    clients = load_labelled_clients(any_dir)
    features = numeric.scaled(clients)
    rows_by_variant = {
        row.left_out: row for row in training.feature_ablation(spark, any_dir).collect()
    }
    assert set(rows_by_variant) == {
        "none",
        *COUNT_COLUMNS,
        "session_duration",
        "device",
        "all",
    }
    for variant, row in rows_by_variant.items():
        feature_indices = [
            index
            for index, name in enumerate(numeric.INPUTS)
            if name not in ABLATION_GROUPS[variant]
        ]
        assert row.client_count == len(clients)
        assert row.loss == approx(
            numeric.compute_min_loss(features[:, feature_indices], clients.churned),
            rel=1e-5,
        )


def test_cross_validation_returns_out_of_fold_predictions(spark, any_dir):
    clients = load_labelled_clients(any_dir)
    result = align_by_key(training.cross_validate_churn_model(spark, any_dir), clients)
    features = numeric.scaled(clients)
    assert set(result.fold) == set(range(5))
    for fold, rows in result.groupby("fold"):
        fold_mask = (result.fold == fold).to_numpy()
        coefficients = numeric.fit_optimal_coefficients(
            features[~fold_mask], result.churned[~fold_mask]
        )
        assert rows.prediction.to_numpy() == approx(
            numeric.probabilities(features[fold_mask], coefficients), abs=5e-3
        )
        assert rows.fold_loss.to_numpy() == approx(
            numeric.cross_entropy(rows.churned, rows.prediction)
        )
        assert rows.fold_accuracy.to_numpy() == approx(
            numeric.accuracy(rows.churned, rows.prediction)
        )


def test_training_curve_converges_to_minimum_train_loss(spark, any_dir, monkeypatch):
    monkeypatch.setattr(newton, "measure", measure_spy := Mock(wraps=newton.measure))
    clients = load_labelled_clients(any_dir)
    split = clients[["client_id"]].merge(
        training.split_dataset(spark, any_dir).toPandas()
    )
    features = numeric.scaled(clients)
    train = split.split_name == "train"
    validation = split.split_name == "validation"
    expected = numeric.probabilities(
        features,
        numeric.fit_optimal_coefficients(features[train], split.churned[train]),
    )

    curve = (
        training.training_curve(spark, any_dir).toPandas().sort_values("pass_number")
    )
    assert list(curve.pass_number) == list(range(1, 51))
    assert (
        np.all(np.diff(curve.train_loss) < 1e-12)
        and curve.train_loss.iloc[0] > curve.train_loss.iloc[-1]
    )
    last_pass = curve.iloc[-1]
    assert last_pass.train_loss == approx(
        numeric.cross_entropy(split.churned[train], expected[train])
    )
    assert last_pass.validation_loss == approx(
        numeric.cross_entropy(split.churned[validation], expected[validation])
    )
    assert last_pass.validation_accuracy == approx(
        numeric.accuracy(split.churned[validation], expected[validation])
    )
    assert last_pass.converged and not curve.converged.iloc[0]

    for row, coefficients in zip(
        curve.to_dict("records"),
        numeric.compute_newton_iterates(features[train], split.churned[train], 50),
    ):
        for name, mask in (("train", train), ("validation", validation)):
            predictions = numeric.probabilities(features[mask], coefficients)
            assert row[f"{name}_loss"] == approx(
                numeric.cross_entropy(split.churned[mask], predictions)
            )
            assert row[f"{name}_accuracy"] == approx(
                numeric.accuracy(split.churned[mask], predictions)
            )
    # One pass for the initial zero coefficients, then one for each row of the curve.
    assert measure_spy.call_count == 51


@pytest.mark.parametrize(
    "experiment", [learning_curve, ablation, cross_validate, weight_table]
)
def test_experiments_reject_single_class_data(spark, experiment):
    with pytest.raises(TrainingDataError, match="churned"):
        experiment(labelled(spark, sessions=[float(count) for count in range(30)]))


def test_separable_data_reaches_loss_lower_bound(spark):
    clients = labelled(spark, is_mobile=[0.0, 1.0] * 20, churned=[0.0, 1.0] * 20)
    assert weight_table(clients).first().loss == approx(1e-7, rel=1e-3)


def test_fit_raises_convergence_error_after_max_passes(spark, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    clients = labelled(
        spark, sessions=[0.0, 1.0] * 20, churned=[0.0, 1.0] * 20
    ).selectExpr("*", "'a' AS site")
    with pytest.raises(ConvergenceError):
        fit_logistic(clients)
    with pytest.raises(ConvergenceError):
        fit_group_models(clients, ["site"])


@pytest.mark.parametrize(
    "broadcast_limit",
    [joins.MAX_BROADCAST_ROWS, 1],
    ids=["few_sites", "too_many_sites"],
)
def test_threshold_scaler_and_model_are_fitted_per_site(
    spark, any_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    latest_captures_sql = """
        SELECT *, avg(days_since_last_session) OVER (PARTITION BY website_url) AS threshold,
               coalesce(days_since_last_session > threshold, false)::DOUBLE AS churned
        FROM (FROM raw_captures WHERE run_mode = 'training' QUALIFY day_of_data_capture
              = max(day_of_data_capture) OVER (PARTITION BY website_url, client_id))"""
    clients = numeric.usable(table(latest_captures_sql, any_dir)).reset_index()
    result = align_by_key(
        training.train_site_models(spark, any_dir),
        clients,
        ["website_url", "client_id"],
    )
    assert list(result.churned) == list(clients.churned)
    assert result.threshold.to_numpy() == approx(
        clients.threshold.to_numpy(), nan_ok=True
    )
    for _, site_clients in clients.groupby("website_url"):
        predictions = result.prediction[site_clients.index]
        if site_clients.churned.nunique() < 2:
            assert predictions.isna().all()
        else:
            min_loss = numeric.compute_min_loss(
                numeric.scaled(site_clients), site_clients.churned
            )
            assert numeric.cross_entropy(site_clients.churned, predictions) == approx(
                min_loss, abs=LOSS_TOLERANCE
            )


def test_current_clients_are_scored_by_their_site_model(spark, any_dir):
    latest_captures_sql = """
        SELECT *, coalesce(days_since_last_session > avg(days_since_last_session) OVER site, false)::INT AS churned
        FROM (FROM raw_captures QUALIFY day_of_data_capture
              = max(day_of_data_capture) OVER (PARTITION BY run_mode, website_url, client_id))
        WINDOW site AS (PARTITION BY run_mode, website_url)"""
    clients = numeric.usable(table(latest_captures_sql, any_dir))
    current_clients = clients[clients.run_mode == "prediction"].reset_index()
    result = align_by_key(
        training.score_site_clients(spark, any_dir),
        current_clients,
        ["website_url", "client_id"],
    )
    for site, site_clients in current_clients.groupby("website_url"):
        training_clients = clients[
            (clients.run_mode == "training") & (clients.website_url == site)
        ]
        predictions = result.prediction[site_clients.index]
        assert set(predictions.isna()) == {training_clients.churned.nunique() < 2}
        # Skip small training sets, which may have no unique optimum to compare against.
        if len(training_clients) > 100:
            coefficients = numeric.fit_optimal_coefficients(
                numeric.scaled(training_clients), training_clients.churned
            )
            expected = numeric.probabilities(
                numeric.scaled(site_clients, fitted_on=training_clients), coefficients
            )
            assert predictions.to_numpy() == approx(expected, abs=5e-3)


def test_forecast_labels_come_from_next_window(spark, any_dir):
    labelled_sql = f"""
        SELECT *, (client_id NOT IN (SELECT client_id FROM {common_sql.ELIGIBLE_SESSIONS}
                                     WHERE {common_sql.IN_PREDICTION_WINDOW}))::DOUBLE AS stayed_away
        FROM {common_sql.TRAINING_CLIENTS}"""
    clients = numeric.usable(table(labelled_sql, any_dir))
    result = align_by_key(training.train_return_forecast(spark, any_dir), clients)
    assert list(result.stayed_away) == list(clients.stayed_away)
    assert_optimal_model(
        numeric.scaled(clients),
        result.stayed_away,
        result.prediction,
        result.split_name == "train",
    )
    for _, rows in result.groupby("split_name"):
        assert rows.accuracy.to_numpy() == approx(
            numeric.accuracy(rows.stayed_away, rows.prediction)
        )


def test_walk_forward_scores_each_week_with_previous_week_model(spark, any_dir):
    weekly_clients = numeric.usable(table(labelling_sql.WEEKLY_LABELLED_SETS, any_dir))
    clients_by_day = dict(list(weekly_clients.groupby("day_of_data_capture")))
    result = training.walk_forward_retraining(spark, any_dir).toArrow().to_pandas()
    assert sorted(set(result.day_of_data_capture)) == sorted(clients_by_day)[1:]
    for day, rows in result.groupby("day_of_data_capture"):
        prev_week = clients_by_day[day - timedelta(7)]
        rows = align_by_key(rows, clients_by_day[day])
        assert set(rows.trained_on) == {day - timedelta(7)}
        assert list(rows.churned) == list(clients_by_day[day].churned)
        assert rows.loss.to_numpy() == approx(
            numeric.cross_entropy(rows.churned, rows.prediction)
        )
        model = numeric.recover_coefficients(
            numeric.scaled(clients_by_day[day], fitted_on=prev_week), rows.prediction
        )
        features = numeric.scaled(prev_week)
        loss = numeric.cross_entropy(
            prev_week.churned, numeric.probabilities(features, model)
        )
        assert loss == approx(
            numeric.compute_min_loss(features, prev_week.churned), abs=LOSS_TOLERANCE
        )


def test_walk_forward_keeps_clients_when_previous_week_has_no_model(spark):
    weeks = WEEKLY_CAPTURES[:3]
    sessions_df = make_sessions_df(
        spark, *[session("a", weeks[1].window("training").last)] * 2
    )
    expected = [
        (week.day, "a", prev_week.day, 0.0, None, None)
        for prev_week, week in zip(weeks, weeks[1:])
    ]
    assert_same_rows(run_walk_forward_validation(sessions_df, weeks), expected)


def test_weekly_run_registers_test_split_metrics(spark, any_dir):
    clients = numeric.usable(table(labelling_sql.LABELLED_RETURNING_CLIENTS, any_dir))
    result = align_by_key(runs.weekly_training_run(spark, any_dir), clients)
    assert list(result.churned) == list(clients.churned)
    assert result.threshold.to_numpy() == approx(clients.threshold.to_numpy())
    assert_optimal_model(
        numeric.scaled(clients),
        result.churned,
        result.prediction,
        result.split_name == "train",
    )
    test_rows = result[result.split_name == "test"]
    assert result.loss.to_numpy() == approx(
        numeric.cross_entropy(test_rows.churned, test_rows.prediction)
    )
    assert result.accuracy.to_numpy() == approx(
        numeric.accuracy(test_rows.churned, test_rows.prediction)
    )


def test_reload_scores_both_windows_with_one_new_model(spark, any_dir):
    def returning_sql(first, last):
        return common_sql.returning(
            f"{common_sql.ELIGIBLE_SESSIONS} WHERE shard_day BETWEEN '{first}' AND '{last}'"
        )

    labelled_sql = f"""
        SELECT *, coalesce(DATE '2024-05-31' - newest_date, 0) AS recency,
               (recency > avg(recency) OVER ())::DOUBLE AS churned
        FROM {returning_sql("2024-03-03", "2024-05-31")}"""
    training_clients = numeric.usable(table(labelled_sql, any_dir)).assign(
        run_mode="training"
    )
    current_clients = numeric.usable(
        table(f"FROM {returning_sql('2024-06-01', '2024-06-30')}", any_dir)
    )
    all_clients = pd.concat(
        [training_clients, current_clients.assign(run_mode="prediction")]
    )

    result = align_by_key(
        runs.historical_reload(spark, any_dir), all_clients, ["run_mode", "client_id"]
    )
    assert set(result.registry_rows) == {2}
    assert list(result.sessions) == list(all_clients.sessions)
    assert result.churned.to_numpy() == approx(
        all_clients.churned.to_numpy(), nan_ok=True
    )
    assert list(result.split_name.isna()) == list(all_clients.run_mode == "prediction")
    features = numeric.scaled(all_clients, fitted_on=training_clients)
    assert_optimal_model(
        features, result.churned, result.prediction, result.split_name == "train"
    )
