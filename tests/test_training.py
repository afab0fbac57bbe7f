"""Tests for the training job: outcomes, model store contents and restarts."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark import TaskContext

from fleetblend.jobs.predict import predict
from fleetblend.jobs.train import train
from fleetblend.models.catalog import UnknownModelTypeError
from fleetblend.models.plugins import EqualBlend
from fleetblend.operators.training_set import TrainingSet
from fleetblend.plans import training_data_sql
from fleetblend.plans.shared_sql import HORIZON_CTES
from fleetblend.settings import BOOSTED, LINEAR, MetricBounds, Settings
from tests import brute_force, odd_fleet
from tests.compare import index_by, to_records, run_sql
from tests.odd_fleet import (
    COLLINEAR,
    IDLE,
    JUST_ENOUGH,
    LARGE,
    PLAIN,
    START,
    SUBSTATION,
    at,
)

# Linear model version created for each asset by training on the odd_fleet dataset.
NEW_VERSIONS = {PLAIN: 6, COLLINEAR: 9001, LARGE: 2, IDLE: 1, JUST_ENOUGH: 1}


def expected_outcomes(data_dir, farms, compute_residuals, versions):
    outcomes = {}
    for asset_id, row in index_by(
        run_sql(data_dir, training_data_sql.TRAINING_STATUS), "asset_id"
    ).items():
        errors = (
            brute_force.compute_error_metrics(compute_residuals(farms[asset_id]))
            if asset_id in farms
            else {}
        )
        acceptance_fields = {
            "accepted": asset_id in versions,
            "model_version": versions.get(asset_id),
        }
        status_fields = {name: row[name] for name in ("asset_id", "status", "n_rows")}
        outcomes[asset_id] = {
            **status_fields,
            "mae": None,
            "rmse": None,
            **errors,
            **acceptance_fields,
        }
    return outcomes


def get_champion_versions(client, model_type=LINEAR):
    return {
        asset_id: row["model_version"]
        for asset_id, row in index_by(
            client.registry(model_type).resolve(), "asset_id"
        ).items()
    }


@pytest.fixture(scope="module")
def linear_outcomes(odd_dir, odd_farms):
    def compute_residuals(farm):
        return brute_force.compute_blend_residuals(
            farm.features, farm.target, ~farm.is_test, farm.is_test
        )

    return expected_outcomes(odd_dir, odd_farms, compute_residuals, NEW_VERSIONS)


@pytest.mark.parametrize(
    "table", ["model_versions", "model_aliases", "training_outcomes"]
)
def test_interrupted_run_resumes_without_duplicate_versions(
    spark, odd_dir, scenario, stop_writing, table
):
    client = scenario.client(spark, odd_dir, copy_models=True)
    before = client.models.read()
    stop_writing(table)
    with pytest.raises(InterruptedError):
        train(client, assets=[PLAIN, PLAIN, SUBSTATION], as_of=START)
    assert get_champion_versions(client)[PLAIN] == (
        6 if table == "training_outcomes" else 2
    )

    outcomes = train(client, assets=[PLAIN, PLAIN, SUBSTATION], as_of=START)
    after = client.models.read()
    assert [
        (row["asset_id"], row["model_version"]) for row in to_records(outcomes)
    ] == [(PLAIN, 6)]
    assert (
        after.versions.count() - before.versions.count(),
        after.aliases.count() - before.aliases.count(),
    ) == (1, 1)
    assert get_champion_versions(client)[PLAIN] == 6


def test_worse_model_with_different_params_is_promoted_to_champion(
    spark, odd_dir, scenario
):
    for n_estimators in (20, 1):
        tuned_scenario = replace(
            scenario,
            settings=Settings().with_params(
                BOOSTED, n_estimators=n_estimators, max_depth=2
            ),
        )
        client = tuned_scenario.client(spark, odd_dir, copy_models=True)
        train(client, BOOSTED, [COLLINEAR], START)
    versions = index_by(
        client.registry(BOOSTED).versions.filter(f"asset_id = {COLLINEAR}"),
        "model_version",
    )
    assert (
        versions[2]["rmse"] > versions[1]["rmse"]
        and get_champion_versions(client, BOOSTED)[COLLINEAR] == 2
    )
    assert [len(tree) for tree in versions[2]["trees"]] == [7]
    assert [tuple(param.values()) for param in versions[2]["params"]] == [
        ("max_depth", "2"),
        ("n_estimators", "1"),
    ]


def test_rerun_uses_current_settings(spark, odd_dir, scenario):
    def rerun(**overrides) -> tuple:
        client = replace(scenario, settings=Settings(**overrides)).client(
            spark, odd_dir, copy_models=True
        )
        (outcome,) = to_records(train(client, assets=[LARGE], as_of=START))
        return (
            outcome["message"] or outcome["status"],
            outcome["model_version"],
            get_champion_versions(client)[LARGE],
        )

    assert rerun() == rerun(task_rows=1_000, grid_minutes=5) == ("ready", 2, 2)
    assert rerun(quality_limits=(MetricBounds("mae", maximum=-1),)) == (
        "mae above_max",
        None,
        2,
    )
    assert rerun(seed=1) == ("ready", 3, 3)
    assert rerun(training_interval=timedelta(days=5)) == ("too_few_rows", None, 3)
    assert rerun() == ("ready", 2, 2)


def test_each_training_setting_changes_training_terms():
    overrides = {
        "test_share": 0.3,
        "seed": 1,
        "min_training_rows": 5,
        "power_min": -1.0,
        "power_max": 9.0,
    }
    variants = [
        Settings(**{name: value}).with_regressor("own", EqualBlend)
        for name, value in overrides.items()
    ]
    variants += [
        Settings().with_regressor("own", factory)
        for factory in (EqualBlend, dict, lambda: EqualBlend())
    ]
    variants.append(variants[-1].with_params("own", alpha=1))
    assert len({settings.training_terms("own") for settings in variants}) == len(
        variants
    )
    assert "0x" not in variants[-1].training_terms("own")


def test_rejected_farms_can_be_retried_after_data_fix(
    spark, odd_dir, scenario, tmp_path
):
    tables = odd_fleet.tables()
    tables["farm_data_power_real"].append((LARGE, at(-2), -1.0))
    faulty_client = scenario.client(
        spark, odd_fleet.write_tables(tmp_path / "faulty", **tables), copy_models=True
    )
    repaired_client = scenario.client(spark, odd_dir, copy_models=True)
    for client, retry, expected in (
        (faulty_client, False, None),
        (repaired_client, False, None),
        (repaired_client, True, 2),
    ):
        outcomes = train(
            client, assets=[PLAIN, LARGE], as_of=START, retry_rejected=retry
        )
        assert dict(outcomes.select("asset_id", "model_version").collect()) == {
            PLAIN: 6,
            LARGE: expected,
        }


def test_empty_asset_list_trains_no_models(spark, odd_dir, scenario):
    assert train(scenario.client(spark, odd_dir), assets=[], as_of=START).isEmpty()


@pytest.mark.parametrize("job", [train, predict])
@pytest.mark.parametrize("model_type", ["Positive_Linear", "equal_blend"])
def test_unknown_model_type_is_rejected(spark, odd_dir, scenario, job, model_type):
    with pytest.raises(UnknownModelTypeError, match=model_type):
        job(scenario.client(spark, odd_dir), model_type)


@pytest.mark.parametrize(
    ("params", "error"),
    [({"sub_sample": 0.5}, TypeError), ({"n_estimators": 0}, ValueError)],
)
def test_invalid_params_are_rejected_before_building_training_set(
    spark, odd_dir, scenario, monkeypatch, params, error
):
    monkeypatch.delattr(TrainingSet, "build")
    with pytest.raises(error, match=next(iter(params))):
        train(
            replace(
                scenario, settings=Settings().with_params(BOOSTED, **params)
            ).client(spark, odd_dir),
            BOOSTED,
        )


def test_regressor_exceptions_are_isolated_per_farm(
    spark, odd_dir, odd_farms, scenario
):
    class FailingRegressor(EqualBlend):
        def fit(self, features, target):
            if not target.any():
                raise ValueError("idle")
            return super().fit(features, target)

        def predict(self, features):
            if features.shape[1] == 1 or (features == 13).all(axis=1).any():
                raise ValueError("unlucky")
            return super().predict(features)

    settings = Settings(task_rows=1000).with_regressor("equal_blend", FailingRegressor)
    client = replace(scenario, settings=settings).client(
        spark, odd_dir, copy_models=True
    )
    outcomes = index_by(
        train(
            client, "equal_blend", [PLAIN, COLLINEAR, IDLE, JUST_ENOUGH, LARGE], START
        ),
        "asset_id",
    )
    assert {asset_id for asset_id, row in outcomes.items() if row["accepted"]} == {
        PLAIN,
        COLLINEAR,
        LARGE,
    }
    assert outcomes[IDLE]["message"] == "ValueError: idle"
    assert outcomes[JUST_ENOUGH]["message"] == "ValueError: unlucky"

    result = predict(client, "equal_blend", [PLAIN, COLLINEAR], START)
    assert {row["asset_id"]: row["status"] for row in to_records(result.outcomes)} == {
        PLAIN: "failed",
        COLLINEAR: "ready",
    }
    predictions = index_by(client.predictions.read(), "asset_id", "prediction_date")
    offers = index_by(
        run_sql(odd_dir, f"WITH {HORIZON_CTES} FROM current_offers"),
        "asset_id",
        "prediction_date",
    )
    farm = odd_farms[COLLINEAR]
    key = (COLLINEAR, at(hours=7))
    offset = np.mean((farm.target - farm.features.mean(axis=1))[~farm.is_test])
    assert {asset_id for asset_id, _ in predictions} == {COLLINEAR} and predictions[
        key
    ]["model_type_id"] == 4
    unweighted_mean = brute_force.build_offer_features(
        [offers[key]], farm.providers
    ).mean()
    assert predictions[key]["forecast_value"] == pytest.approx(unweighted_mean + offset)


def test_training_recovers_from_worker_crash(spark, odd_dir, scenario, tmp_path):
    crash_marker = tmp_path / "died"

    class CrashingRegressor(EqualBlend):
        def fit(self, features, target):
            if not target.any() and TaskContext.get().attemptNumber() == 0:
                crash_marker.touch()
                os._exit(1)
            return super().fit(features, target)

    settings = Settings().with_regressor("equal_blend", CrashingRegressor)
    client = replace(scenario, settings=settings).client(
        spark, odd_dir, copy_models=True
    )
    outcomes = index_by(train(client, "equal_blend", as_of=START), "asset_id")
    assert crash_marker.exists() and outcomes.keys() == odd_fleet.FARMS
    assert (
        index_by(client.registry("equal_blend").versions, "asset_id").keys()
        == NEW_VERSIONS.keys()
    )
