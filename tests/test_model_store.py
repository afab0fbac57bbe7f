"""Test the state of the model store after registration, promotion and resumed runs."""

from __future__ import annotations

import pytest

from fleetblend.operators.checks import validate_model_metrics
from fleetblend.settings import MetricBounds
from fleetblend.sources.schemas import MODEL_KEY
from tests.compare import index_by
from tests.odd_fleet import NAN, frame


def champions(registry):
    return {
        key: row["model_version"]
        for key, row in index_by(registry.resolve(), *MODEL_KEY).items()
    }


@pytest.fixture
def client(spark, odd_dir, scenario):
    return scenario.client(spark, odd_dir, copy_models=True)


def test_validation_flags_out_of_bounds_and_missing_metrics(spark):
    models_df = frame(
        spark, "id int, r2 double", [(1, 0.49), (2, 0.5), (3, 1.01), (4, NAN)]
    )
    results = index_by(
        validate_model_metrics(
            models_df,
            [MetricBounds("r2", minimum=0.5, maximum=1), MetricBounds("bias")],
        ),
        "id",
    )
    assert [
        (results[model_id]["failed_metric"], results[model_id]["reason"])
        for model_id in (1, 2, 3, 4)
    ] == [
        ("r2", "below_min"),
        ("bias", "missing"),
        ("r2", "above_max"),
        ("r2", "missing"),
    ]
    assert validate_model_metrics(models_df, []).filter("passed").count() == 4
