"""Tests for what the prediction jobs store and report. Predicted values are compared with SQL elsewhere."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from fleetblend.clients import Client
from fleetblend.jobs.predict import apply_writes, predict, predict_for_clients
from fleetblend.plans import prediction, prediction_inputs_sql, prediction_sql
from fleetblend.settings import FOREST, Settings
from fleetblend.sources.model_store import ReadOnlyModelStore
from fleetblend.sources.readers import ParquetSource
from fleetblend.sources.schemas import PREDICTION_KEY
from fleetblend.sources.scratch import new_scratch_path
from tests.compare import assert_same_rows, index_by, to_records, run_sql
from tests.odd_fleet import IDLE, NO_DATA, PLAIN, START, at


def expected_rows_after_upsert(data_dir: str, sql: str) -> list[dict]:
    existing, updates = (
        index_by(run_sql(data_dir, statement), *PREDICTION_KEY)
        for statement in ("FROM prediction_data", sql)
    )
    assert existing.keys() & updates.keys() and existing.keys() - updates.keys()
    return list((existing | updates).values())


def test_predict_upserts_whole_rows_and_is_idempotent(spark, odd_dir, scenario):
    client = scenario.client(spark, odd_dir)
    for _ in range(2):
        prediction.predict_all_model_types(spark, odd_dir, scenario)
        assert_same_rows(
            client.predictions.read(),
            expected_rows_after_upsert(odd_dir, prediction_sql.PREDICT_ALL_MODEL_TYPES),
        )
    outcomes = client.prediction_outcomes.read().drop("available_date", "message")
    assert_same_rows(
        outcomes, run_sql(odd_dir, prediction_inputs_sql.PREDICTION_STATUS)
    )


def test_empty_result_reports_outcomes_without_writing_predictions(
    spark, odd_dir, scenario
):
    client = scenario.client(spark, odd_dir)
    result = predict(client, assets=[NO_DATA, IDLE], start=START)
    statuses = {row["asset_id"]: row["status"] for row in to_records(result.outcomes)}
    assert statuses == {NO_DATA: "no_data", IDLE: "no_champion"}
    assert result.predictions.isEmpty() and not Path(client.predictions.path).exists()


def test_predict_cleans_up_scratch_files(spark, odd_dir, scenario):
    scratch_root = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    paths_before = set(scratch_root.iterdir())
    result = predict(scenario.client(spark, odd_dir), FOREST, start=START)
    assert set(scratch_root.iterdir()) == paths_before and {
        row["model_version"] for row in to_records(result.predictions)
    } == {1}


def test_horizon_and_grid_are_configurable_and_naive_start_is_utc(
    spark, odd_dir, scenario
):
    settings = Settings(horizon=timedelta(hours=1), grid_minutes=5)
    result = predict(
        replace(scenario, settings=settings).client(spark, odd_dir),
        start=datetime(2024, 7, 1),
    )
    values = {
        row["prediction_date"]: row["forecast_value"]
        for row in to_records(result.predictions)
    }
    inputs = {
        at(): 10,
        at(minutes=5): 50,
        at(minutes=15, seconds=30): 60,
        at(hours=1): 13,
    }
    assert values == pytest.approx(
        {time: -30 + (0.25 + 0.52) * value for time, value in inputs.items()}
    )


def test_clients_are_isolated_and_one_failure_does_not_block_others(
    spark, odd_dir, tmp_path
):
    sources = {"broken": ParquetSource(spark, str(tmp_path / "nowhere"))}
    sources |= dict.fromkeys(["tenant_a", "tenant_b"], ParquetSource(spark, odd_dir))
    clients = [
        Client(
            spark, name, str(tmp_path), source=source, models=ReadOnlyModelStore(source)
        )
        for name, source in sources.items()
    ]
    results = predict_for_clients(clients, start=START)
    predicted_assets = [
        {row["asset_id"] for row in to_records(client.predictions.read())}
        for client in clients
    ]
    assert isinstance(results["broken"], Exception)
    assert (
        predicted_assets[0] == set()
        and PLAIN in predicted_assets[1]
        and IDLE not in predicted_assets[1]
        and predicted_assets[2] == {IDLE}
    )


@pytest.mark.parametrize("name", [None, "", " ", "..", "a/b"])
def test_client_rejects_invalid_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="needs a name"):
        Client(spark, name, str(tmp_path))


def test_empty_write_batch_is_noop(spark, odd_dir, scenario):
    client = scenario.client(spark, odd_dir, copy_predictions=True)
    apply_writes(client, client.source.read("prediction_writes").filter("false"))
    assert client.predictions.last_label() == "seed"
