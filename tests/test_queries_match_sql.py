"""Compare every SQL-expressible query with its reference SQL on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapsewatch.queries import (
    audience,
    audience_sql,
    extraction,
    extraction_sql,
    labelling,
    labelling_sql,
    models,
    models_sql,
    publishing,
    publishing_sql,
    runs,
    runs_sql,
    scaling,
    scaling_sql,
    scores,
    scores_sql,
    serving,
    serving_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.compare import assert_matches_sql

EXPECTED_SQL_BY_QUERY = {
    runs.daily_prediction_run: runs_sql.LATEST_SCORES_AFTER_DAILY_RUN,
    runs.batch_inference: runs_sql.CURRENT_CLIENT_SCORES,
    runs.backfill_daily_predictions: runs_sql.BACKFILLED_SCORES,
    extraction.extract_training_features: extraction_sql.TRAINING_EXTRACT,
    extraction.extract_prediction_features: extraction_sql.PREDICTION_EXTRACT,
    extraction.extract_features_per_site: extraction_sql.FEATURES_PER_SITE,
    extraction.analysis_windows: extraction_sql.WINDOW_COVERAGE,
    extraction.session_filter_funnel: extraction_sql.FILTER_FUNNEL,
    extraction.slide_feature_window: extraction_sql.WINDOW_MOVE_CHANGES,
    extraction.load_session_shards: extraction_sql.LOADED_SHARD_SIZES,
    extraction.validate_sessions: extraction_sql.SESSION_PROBLEMS,
    extraction.late_session_corrections: extraction_sql.LATE_CORRECTIONS,
    extraction.cross_host_hits: extraction_sql.HITS_BY_HOST,
    labelling.label_returning_clients: labelling_sql.LABELLED_RETURNING_CLIENTS,
    labelling.consolidate_training_clients: labelling_sql.CONSOLIDATED_TRAINING_CLIENTS,
    labelling.consolidate_prediction_clients: labelling_sql.CONSOLIDATED_PREDICTION_CLIENTS,
    labelling.label_by_session_gap: labelling_sql.SESSION_GAP_LABELS,
    labelling.backfill_weekly_labels: labelling_sql.WEEKLY_LABELLED_SETS,
    labelling.capture_overlap_audit: labelling_sql.CAPTURE_OVERLAPS,
    scaling.scale_training_features: scaling_sql.SCALED_TRAINING_CLIENTS,
    scaling.scale_prediction_features: scaling_sql.SELF_SCALED_CURRENT_CLIENTS,
    scaling.scale_with_training_fit: scaling_sql.TRAINING_SCALED_CURRENT_CLIENTS,
    scaling.fit_feature_scaler: scaling_sql.SCALER_PARAMETERS,
    training.split_dataset: training_sql.CLIENT_SPLITS,
    publishing.publish_latest_predictions: publishing_sql.MERGED_LATEST_SCORES,
    publishing.publish_prediction_history: publishing_sql.MERGED_HISTORY,
    publishing.publish_risk_statistics: publishing_sql.LAST_RUN_RISK_COUNTS,
    publishing.export_prediction_pages: publishing_sql.NUMBERED_PAGES,
    serving.request_serving_run: serving_sql.ALL_RESPONSES,
    serving.serve_client_lookups: serving_sql.LOOKUP_RESPONSES,
    serving.log_lookup_access: serving_sql.ACCESS_LOG,
    serving.lookups_as_of_request_time: serving_sql.SCORES_AS_OF_REQUEST,
    serving.serve_prediction_pages: serving_sql.PAGE_RESPONSES,
    serving.serve_statistics_requests: serving_sql.STATISTICS_RESPONSES,
    serving.serve_model_statistics_requests: serving_sql.MODEL_STATISTICS_RESPONSES,
    serving.model_statistics: serving_sql.LATEST_RUN_METRICS,
    serving.registry_run_status: serving_sql.RUN_STATUS,
    audience.rank_clients_by_sessions: audience_sql.CLIENTS_BY_SESSIONS,
    audience.retention_cohorts: audience_sql.WEEKLY_COHORTS,
    audience.return_gap_survival: audience_sql.RETURN_SURVIVAL,
    audience.window_length_sweep: audience_sql.WINDOW_LENGTH_COMPARISON,
    audience.label_backtest: audience_sql.LABEL_RETURN_RATES,
    audience.daily_churn_flow: audience_sql.CHURN_FLOW,
    audience.churn_by_page: audience_sql.PAGE_CHURN,
    scores.risk_bucket_transitions: scores_sql.RISK_BUCKET_TRANSITIONS,
    scores.at_risk_spells: scores_sql.RISK_STREAKS,
    scores.reconcile_prediction_tables: scores_sql.RECONCILIATION_FINDINGS,
    scores.score_calibration: scores_sql.CALIBRATION,
    scores.top_at_risk_clients: scores_sql.MOST_ENGAGED_AT_RISK,
    scores.risk_by_segment: scores_sql.SEGMENT_PROFILE,
    models.evaluate_saved_models: models_sql.SAVED_MODEL_METRICS,
    models.decision_cutoff_sweep: models_sql.CUTOFF_ERRORS,
    models.model_ranking_quality: models_sql.RANKING_QUALITY,
    models.score_contributions: models_sql.SCORE_EXPLANATIONS,
    models.model_change_impact: models_sql.MODEL_CHANGE_TRANSITIONS,
    models.feature_drift: models_sql.FEATURE_DRIFT,
    streams.stream_session_ingest: streams_sql.INGESTED_SHARD_SIZES,
    streams.stream_client_features: streams_sql.LIVE_FEATURES,
    streams.stream_live_scores: streams_sql.LIVE_SCORES,
    streams.stream_churn_alerts: streams_sql.CHURN_ALERTS,
    streams.stream_capture_totals: streams_sql.MERGED_CAPTURE_TOTALS,
    streams.stream_score_publishing: streams_sql.PUBLISHED_DAYS,
    streams.stream_lookup_traffic: streams_sql.HOURLY_LOOKUPS,
    steps.scan_sessions: steps_sql.WINDOW_VISITS,
    steps.filter_visits: steps_sql.INTERACTIVE_VISITS,
    steps.filter_identified: steps_sql.IDENTIFIED_VISITS,
    steps.filter_site: steps_sql.SITE_VISITS,
    steps.event_count: steps_sql.VISIT_EVENTS,
    steps.device_flags: steps_sql.VISIT_FLAGS,
    steps.session_count: steps_sql.CLIENT_SESSIONS,
    steps.bounce_count: steps_sql.CLIENT_BOUNCES,
    steps.engagement_totals: steps_sql.CLIENT_ENGAGEMENT,
    steps.client_device: steps_sql.CLIENT_FLAGS,
    steps.filter_retained: steps_sql.RETAINED_CLIENTS,
    steps.session_dates: steps_sql.CLIENT_VISIT_DAYS,
    steps.days_since_last_session: steps_sql.CLIENT_RECENCY,
    steps.stamp_capture: steps_sql.EXTRACT_WITH_METADATA,
    steps.capture_totals: steps_sql.CAPTURE_SUMS,
    steps.latest_capture_values: steps_sql.LATEST_CAPTURE_VALUES,
    steps.latest_capture: steps_sql.LATEST_CAPTURES,
    steps.mean_recency: steps_sql.MEAN_RECENCIES,
    steps.churn_threshold: steps_sql.THRESHOLD,
    steps.boxcox_fit: steps_sql.BOXCOX_GRID_LAMBDAS,
    steps.shift_counts: steps_sql.SHIFTED_LOG_COUNTS,
    steps.boxcox_transform: steps_sql.TRANSFORMED_COUNTS,
    steps.impute_zeros: steps_sql.IMPUTED_COUNTS,
    steps.l2_normalize: steps_sql.L2_NORMALIZED_COUNTS,
    steps.standardize: steps_sql.STANDARDIZED_COUNTS,
    steps.log_duration: steps_sql.LOG_DURATIONS,
    steps.assemble_features: steps_sql.INPUT_VECTORS,
    steps.score_clients: steps_sql.LABELLED_SCORES,
    steps.evaluate_model: steps_sql.MODEL_METRICS,
    steps.risk_buckets: steps_sql.LATEST_RISK_COUNTS,
    steps.prediction_statistics: publishing_sql.PUBLISHED_RISK_COUNTS,
    steps.page_predictions: steps_sql.PAGES_WITH_CURSORS,
    steps.validate_client_ids: steps_sql.CLIENT_ID_VALIDATION,
    steps.validate_dates: steps_sql.DATE_VALIDATION,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected comparisons in a thread pool and yield their futures, as each small query uses only one core."""
    input_dirs = {"sample": data_dir, "awkward": awkward_dir}

    def compare(query, tables):
        assert_matches_sql(
            query(spark, input_dirs[tables]),
            EXPECTED_SQL_BY_QUERY[query],
            input_dirs[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    "query", EXPECTED_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
