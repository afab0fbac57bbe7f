"""Test custom regressors with their metrics and weights, multiple tasks per client, and the client-wide model."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from fleetblend.clients import UnknownTaskError
from fleetblend.jobs.predict import predict
from fleetblend.jobs.train import train
from fleetblend.models.catalog import UnknownModelTypeError
from fleetblend.models.plugins import EqualBlend
from fleetblend.settings import FOREST, LINEAR, Settings
from tests import brute_force
from tests.compare import to_records
from tests.odd_fleet import LARGE, START, at


def skill_weights(farm) -> np.ndarray:
    errors = (farm.features - farm.target[:, None])[~farm.is_test]
    weights = np.array(
        [1 / (1 + np.mean(provider_errors**2)) for provider_errors in errors.T]
    )
    return weights / weights.sum()


def test_non_mergeable_regressor_receives_all_rows_of_large_farm_in_order(
    spark, odd_dir, odd_farms, scenario
):
    class NearestNeighborsRegressor:
        def fit(self, features, target):
            self.features, self.target = features, target

        def predict(self, features):
            distances = np.abs(features[:, None] - self.features).sum(axis=2).round(6)
            return np.median(
                self.target[distances.argsort(axis=1, kind="stable")[:, :5]], axis=1
            )

    settings = Settings(task_rows=100).with_regressor(
        "equal_blend", NearestNeighborsRegressor
    )
    client = replace(scenario, settings=settings).client(
        spark, odd_dir, copy_models=True
    )
    (outcome,) = to_records(train(client, "equal_blend", [LARGE], START))
    farm = odd_farms[LARGE]
    local_model = NearestNeighborsRegressor()
    local_model.fit(farm.features[~farm.is_test], farm.target[~farm.is_test])
    errors = (
        local_model.predict(farm.features[farm.is_test]) - farm.target[farm.is_test]
    )
    assert dict(outcome["metrics"]) == brute_force.compute_error_metrics(errors)
    assert [
        row["importances"]
        for row in to_records(client.registry("equal_blend").resolve())
    ] == [[]]


def test_farm_is_retried_on_next_run_after_regressor_error(
    spark, odd_dir, scenario, tmp_path
):
    recovery_marker = tmp_path / "repaired"

    class FlakyBlend(EqualBlend):
        def evaluate(self, features, target):
            return {"mae": 1, "rmse": len(recovery_marker.read_text())}

    settings = Settings().with_regressor("equal_blend", FlakyBlend)
    client = replace(scenario, settings=settings).client(
        spark, odd_dir, copy_models=True
    )
    assert (
        train(client, "equal_blend", [LARGE], START)
        .first()
        .message.startswith("FileNotFoundError")
    )
    recovery_marker.write_text("ok")
    (outcome,) = to_records(train(client, "equal_blend", [LARGE], START))
    assert (outcome["rmse"], outcome["model_version"], outcome["message"]) == (
        2,
        1,
        None,
    )


@pytest.mark.parametrize("job", [train, predict])
def test_jobs_reject_unknown_tasks_and_model_types_not_enabled_for_task(
    spark, odd_dir, scenario, job
):
    client = scenario.client(
        spark,
        odd_dir,
        tasks={"all": Settings(), "linear": Settings(model_types=(LINEAR,))},
    )
    with pytest.raises(UnknownTaskError, match="other"):
        job(client, task="other")
    with pytest.raises(UnknownModelTypeError, match=FOREST):
        job(client, FOREST, task="linear")
