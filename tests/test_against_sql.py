"""Compare every SQL-expressible query with its DuckDB reference, on the sample and edge-case datasets."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetblend.plans import (
    audits,
    audits_sql,
    intake,
    intake_sql,
    prediction,
    prediction_inputs,
    prediction_inputs_sql,
    prediction_sql,
    stored_predictions,
    stored_predictions_sql,
    training_data,
    training_data_sql,
)
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    intake.load_client_tables: intake_sql.LOAD_CLIENT_TABLES,
    intake.ingest_forecast_deliveries: intake_sql.INGEST_FORECAST_DELIVERIES,
    intake.pivot_providers: intake_sql.PIVOT_PROVIDERS,
    intake.resolve_run_requests: intake_sql.RESOLVE_RUN_REQUESTS,
    audits.farm_inventory: audits_sql.FARM_INVENTORY,
    audits.check_readings: audits_sql.CHECK_READINGS,
    audits.check_forecasts: audits_sql.CHECK_FORECASTS,
    audits.repeated_key_audit: audits_sql.REPEATED_KEY_AUDIT,
    audits.match_audit: audits_sql.MATCH_AUDIT,
    training_data.scan_forecast_history: training_data_sql.SCAN_FORECAST_HISTORY,
    training_data.scan_actuals: training_data_sql.SCAN_ACTUALS,
    training_data.training_rows: training_data_sql.TRAINING_ROWS,
    training_data.training_status: training_data_sql.TRAINING_STATUS,
    training_data.model_signatures: training_data_sql.MODEL_SIGNATURES,
    training_data.provider_coverage: training_data_sql.PROVIDER_COVERAGE,
    prediction_inputs.latest_forecast: prediction_inputs_sql.LATEST_FORECAST,
    prediction_inputs.horizon_forecasts: prediction_inputs_sql.HORIZON_FORECASTS,
    prediction_inputs.prediction_features: prediction_inputs_sql.PREDICTION_FEATURES,
    prediction_inputs.check_complete_provider: prediction_inputs_sql.CHECK_COMPLETE_PROVIDER,
    prediction_inputs.prediction_status: prediction_inputs_sql.PREDICTION_STATUS,
    prediction_inputs.provider_drift: prediction_inputs_sql.PROVIDER_DRIFT,
    prediction.predict_fleet_linear: prediction_sql.PREDICT_FLEET_LINEAR,
    prediction.predict_fleet_forest: prediction_sql.PREDICT_FLEET_FOREST,
    prediction.predict_fleet_boosted: prediction_sql.PREDICT_FLEET_BOOSTED,
    prediction.predict_all_model_types: prediction_sql.PREDICT_ALL_MODEL_TYPES,
    prediction.predict_requested_runs: prediction_sql.PREDICT_REQUESTED_RUNS,
    prediction.predict_on_schedule: prediction_sql.PREDICT_ON_SCHEDULE,
    prediction.ingest_then_predict: prediction_sql.INGEST_THEN_PREDICT,
    prediction.predict_with_best_model: prediction_sql.PREDICT_WITH_BEST_MODEL,
    prediction.fleet_forecast_totals: prediction_sql.FLEET_FORECAST_TOTALS,
    stored_predictions.upsert_predictions: stored_predictions_sql.UPSERT_PREDICTIONS,
    stored_predictions.current_predictions: stored_predictions_sql.CURRENT_PREDICTIONS,
    stored_predictions.stale_predictions: stored_predictions_sql.STALE_PREDICTIONS,
    stored_predictions.published_accuracy: stored_predictions_sql.PUBLISHED_ACCURACY,
}


@pytest.fixture(scope="module")
def results(request, spark, any_dir):
    """Yield a future for each selected query. Queries run concurrently because they mostly wait on small Spark jobs."""
    selected = {
        item.callspec.params["query"]
        for item in request.session.items
        if "results" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, any_dir).toArrow(), query
            )
            for query in selected
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, any_dir, query):
    result = results[query].result()
    expected = run_sql(any_dir, REFERENCE_SQL[query])
    assert len(expected) > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
