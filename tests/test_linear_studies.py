"""Test the train/test split and linear experiments against brute-force references, with the largest farm sharded."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from fleetblend.plans import training_data
from fleetblend.plans.scenario import DEFAULT
from fleetblend.settings import Settings
from tests import brute_force
from tests.brute_force import (
    fit_best_blend,
    compute_blend_residuals,
    impute_missing,
    compute_error_metrics,
)
from tests.compare import assert_same_rows

SHARDED = replace(DEFAULT, settings=Settings(task_rows=300))


@pytest.fixture(scope="module")
def farms(any_dir):
    return brute_force.ready_farms(any_dir)


def compute_holdout_residuals(farm, features=None):
    features = farm.features if features is None else features
    return compute_blend_residuals(features, farm.target, ~farm.is_test, farm.is_test)


def test_split_by_day(spark, any_dir):
    expected = []
    for asset_id, farm in brute_force.load_farms(any_dir).items():
        days = list(dict.fromkeys(farm.days))
        for index, day in enumerate(days if len(days) > 1 else []):
            day_stats = {
                "n_rows": int((farm.days == day).sum()),
                "is_test": index in brute_force.held_out(len(days)),
            }
            expected.append(
                {"asset_id": asset_id, "utc_day": day, "day_index": index, **day_stats}
            )
    assert_same_rows(training_data.split_by_day(spark, any_dir), expected)
