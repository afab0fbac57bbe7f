"""Brute-force reference implementations of the train/test split and the models, used to verify the Spark jobs."""

from __future__ import annotations

import random
from dataclasses import dataclass
from datetime import UTC, date
from itertools import combinations

import numpy as np

from fleetblend.plans.training_data_sql import IMPUTED_PAIRS_CTES, TRAINING_STATUS
from tests.compare import to_records, run_sql


@dataclass(frozen=True)
class Farm:
    """One farm's training rows, sorted by issue and target time. ``own`` is NaN where a provider is missing."""

    providers: list[int]
    own: np.ndarray
    target: np.ndarray
    days: np.ndarray

    @property
    def features(self) -> np.ndarray:
        return impute_missing(self.own)

    @property
    def is_test(self) -> np.ndarray:
        unique_days = list(dict.fromkeys(self.days))
        return np.isin(
            self.days, [unique_days[index] for index in held_out(len(unique_days))]
        )


def load_farms(data_dir: str) -> dict[int, Farm]:
    """Load every farm that has training rows, using DuckDB."""
    rows_by_asset: dict[int, list[dict]] = {}
    for row in to_records(
        run_sql(
            data_dir,
            f"WITH {IMPUTED_PAIRS_CTES} FROM pairs ORDER BY available_date, prediction_date",
        )
    ):
        rows_by_asset.setdefault(row["asset_id"], []).append(row)
    farms = {}
    for asset_id, rows in rows_by_asset.items():
        providers = sorted({provider for row in rows for provider in row["present"]})
        farms[asset_id] = Farm(
            providers,
            _pivot_provider_values(rows, providers),
            np.array([row["power_real"] for row in rows], float),
            np.array(
                [row["prediction_date"].astimezone(UTC).date() for row in rows], date
            ),
        )
    return farms


def ready_farms(data_dir: str) -> dict[int, Farm]:
    """Return the farms that pass validation."""
    ready_ids = {
        row["asset_id"]
        for row in to_records(run_sql(data_dir, TRAINING_STATUS))
        if row["status"] == "ready"
    }
    return {
        asset_id: farm
        for asset_id, farm in load_farms(data_dir).items()
        if asset_id in ready_ids
    }


def impute_missing(values: np.ndarray) -> np.ndarray:
    """Replace NaNs with the mean of the row's other values, or with 0 if there are none."""
    is_missing = np.isnan(values)
    means = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        (~is_missing).sum(axis=1, keepdims=True), 1
    )
    return np.where(is_missing, means, values)


def held_out(n_days: int, seed: int = 42) -> list[int]:
    """Return the first fifth of the day indices after a Fisher-Yates shuffle using a 32-bit Mersenne Twister."""
    state = [seed]
    for index in range(1, 624):
        state.append((1812433253 * (state[-1] ^ state[-1] >> 30) + index) % 2**32)
    rng, order = random.Random(), list(range(n_days))
    rng.setstate((3, (*state, 624), None))
    for i in range(n_days - 1, 0, -1):
        while (j := rng.getrandbits(32) % 2 ** i.bit_length()) > i:
            pass
        order[i], order[j] = order[j], order[i]
    return order[: -(-n_days // 5)]


def rms(errors: np.ndarray) -> float:
    """Return the root mean square."""
    return float(np.sqrt(np.mean(errors**2)))


def compute_error_metrics(errors: np.ndarray) -> dict[str, float]:
    """Return ``mae`` and ``rmse``, rounded to two decimals."""
    return {
        "mae": round(float(np.abs(errors).mean()), 2),
        "rmse": round(rms(errors), 2),
    }


def fit_best_blend(
    features: np.ndarray, target: np.ndarray
) -> tuple[float, np.ndarray]:
    """Solve non-negative least squares by trying every feature subset, and return the intercept and weights."""
    centred = features - features.mean(axis=0)
    n_features = features.shape[1]
    best_weights = np.zeros(n_features)
    best_rmse = rms(target - target.mean())
    for subset in (
        list(subset)
        for size in range(n_features)
        for subset in combinations(range(n_features), size + 1)
    ):
        weights = np.zeros(n_features)
        weights[subset] = np.linalg.lstsq(
            centred[:, subset], target - target.mean(), rcond=1e-12
        )[0]
        rmse = rms(target - target.mean() - centred @ weights)
        if weights.min() >= 0 and rmse < best_rmse * (1 - 1e-12):
            best_weights, best_rmse = weights, rmse
    return float(target.mean() - features.mean(axis=0) @ best_weights), best_weights


def compute_blend_residuals(
    features: np.ndarray, target: np.ndarray, train: np.ndarray, test: np.ndarray
) -> np.ndarray:
    """Fit the best blend on the ``train`` rows and return its residuals on the ``test`` rows."""
    intercept, weights = fit_best_blend(features[train], target[train])
    return target[test] - intercept - features[test] @ weights


def fit_predict_tree(
    features: np.ndarray,
    target: np.ndarray,
    max_depth: int,
    l2: float = 0.0,
    min_leaf: int = 1,
) -> np.ndarray:
    """Fit a greedy squared-error regression tree and return each row's leaf value."""

    def score(node_target: np.ndarray) -> float:
        return node_target.sum() ** 2 / (len(node_target) + l2)

    predictions = np.full(len(target), target.sum() / (len(target) + l2))
    splits = [
        column <= threshold for column in features.T for threshold in np.unique(column)
    ]
    splits = [
        left
        for left in splits
        if max_depth and min(left.sum(), (~left).sum()) >= min_leaf
    ]
    gains = [
        score(target[left]) + score(target[~left]) - score(target) for left in splits
    ]
    if gains and max(gains) > 1e-9:
        left = splits[int(np.argmax(gains))]
        for mask in (left, ~left):
            predictions[mask] = fit_predict_tree(
                features[mask], target[mask], max_depth - 1, l2, min_leaf
            )
    return predictions


def predict_with_stored_model(model: dict, features: np.ndarray) -> np.ndarray:
    """Predict with a model store record, traversing its trees (if any) one row at a time."""
    if not model["trees"]:
        return model["intercept"] + features @ model["coefficients"]

    def get_leaf_value(tree: list[dict], row: np.ndarray) -> float:
        node = tree[0]
        while node["feature"] != -1:
            node = tree[
                node[
                    (
                        "left_child"
                        if row[node["feature"]] <= node["threshold"]
                        else "right_child"
                    )
                ]
            ]
        return node["leaf_value"]

    leaf_values = np.array(
        [[get_leaf_value(tree, row) for tree in model["trees"]] for row in features]
    )
    return (
        leaf_values.mean(axis=1)
        if model["model_type"] == "random_forest"
        else model["intercept"] + leaf_values.sum(axis=1)
    )


def build_offer_features(offers: list[dict], providers: list[int]) -> np.ndarray:
    """Build the imputed feature matrix from DuckDB offer rows, which have ``present`` and ``cells`` lists."""
    return impute_missing(_pivot_provider_values(offers, providers))


def assert_best_blends(models: dict[int, dict], farms: dict[int, Farm]) -> None:
    """Assert that exactly these farms have a model, and that each model minimizes RMSE over all of its farm's rows."""
    assert models.keys() == farms.keys()
    for asset_id, farm in farms.items():
        model, (intercept, weights) = models[asset_id], fit_best_blend(
            farm.features, farm.target
        )
        best_rmse = rms(farm.target - intercept - farm.features @ weights)
        actual_rmse = rms(
            farm.target - model["intercept"] - farm.features @ model["coefficients"]
        )
        assert (model["n_rows"], model["providers"]) == (
            len(farm.target),
            farm.providers,
        )
        assert min(model["coefficients"]) >= 0
        assert abs(actual_rmse - best_rmse) < 1e-6 and model["fit_rmse"] == round(
            best_rmse, 2
        )


def _pivot_provider_values(offers: list[dict], providers: list[int]) -> np.ndarray:
    by_provider = [dict(zip(offer["present"], offer["cells"])) for offer in offers]
    return np.array(
        [
            [values.get(provider, np.nan) for provider in providers]
            for values in by_provider
        ]
    )
