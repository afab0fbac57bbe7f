"""Support for user-defined regressors.

A regressor is any object that implements scikit-learn-style ``fit(features, target)`` and ``predict(features)``
on NumPy arrays. ``Settings.with_regressor`` registers it under a name, and the jobs then treat it like a
built-in model type. It receives all of a farm's rows, including duplicates, sorted by issue and target time.
Unless it supports merging, the largest farm must therefore fit in one task's memory. Five methods are optional:

- ``use_providers(providers)`` is called before fitting with the provider of each feature.
- ``evaluate(features, target)`` receives the test rows and returns metrics keyed by name. These replace ``mae``
  and ``rmse``, and are used as is to assess the model and stored unchanged.
- ``provider_weights()`` returns weights keyed by provider, which are stored as the model's ``importances``.
- ``merge(other)`` merges in a regressor fitted on other rows of the same farm. A class that implements it is
  fitted on shards of ``Settings.task_rows`` rows, one task per shard, and the results are merged sequentially.
  A custom ``evaluate`` needs all test rows at once, so it disables sharding unless ``tally`` is also implemented.
- ``tally(features, target)`` aggregates one shard of the test rows into an accumulator with ``merge(other)``
  and ``metrics()`` methods. Merging all accumulators must produce the same metrics as ``evaluate``.

Fitted regressors are pickled and can run arbitrary code when loaded, so only use model stores that you trust.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

import numpy as np
from pyspark import cloudpickle

from fleetblend.models.learners import FarmDataset, Learner, Model, format_error


@dataclass(frozen=True)
class PluginLearner(Learner):
    """Builds one regressor per farm with ``factory(**params)``. A regressor exception fails only that farm."""

    factory: Callable[..., Any]
    params: Mapping[str, Any]

    farm_errors = (Exception,)

    @property
    def can_merge(self) -> bool:
        """Whether a farm can be fitted in shards."""
        return hasattr(self.factory, "merge") and (
            self.can_tally or not hasattr(self.factory, "evaluate")
        )

    @property
    def can_tally(self) -> bool:
        """Whether the regressor's custom metrics can be aggregated across shards."""
        return hasattr(self.factory, "evaluate") and hasattr(self.factory, "tally")

    def fit(self, farms: Sequence[FarmDataset]) -> Iterator[Model]:
        for farm in farms:
            try:
                yield _serialize_regressor(self._fitted(farm), farm.providers)
            except Exception as error:
                yield {"message": format_error(error)}

    def merge(self, shard_models: Iterable[Model], providers: Sequence[int]) -> Model:
        """Merge per-shard models into one model for the farm. Any failed shard fails the farm."""
        return _merge_shard_payloads(
            shard_models, lambda regressor: _serialize_regressor(regressor, providers)
        )

    def tally(self, model: Model, test: FarmDataset) -> dict:
        """Return the pickled metric accumulator for a test shard as ``payload``, or an error ``message``."""
        try:
            return {
                "payload": cloudpickle.dumps(
                    pickle.loads(model["payload"]).tally(*_expand_weighted_rows(test))
                )
            }
        except Exception as error:
            return {"message": format_error(error)}

    def report(self, accumulators: Iterable[dict]) -> dict:
        """Compute a farm's ``metrics`` from its per-shard accumulators. Any failed shard fails the farm."""
        return _merge_shard_payloads(
            accumulators, lambda acc: _serialize_metrics(acc.metrics())
        )

    def predict(self, model: Model, features: np.ndarray) -> np.ndarray:
        predictions = pickle.loads(model["payload"]).predict(features.copy())
        return np.asarray(predictions, float).reshape(len(features))

    def evaluate(self, model: Model, test: FarmDataset) -> dict:
        regressor = pickle.loads(model["payload"])
        if not hasattr(regressor, "evaluate"):
            return super().evaluate(model, test)
        return _serialize_metrics(regressor.evaluate(*_expand_weighted_rows(test)))

    def _fitted(self, farm: FarmDataset) -> Any:
        regressor = self.factory(**self.params)
        if hasattr(regressor, "use_providers"):
            regressor.use_providers(list(farm.providers))
        regressor.fit(*_expand_weighted_rows(farm))
        return regressor


class EqualBlend:
    """Example regressor that predicts the unweighted mean of the provider forecasts plus a bias correction."""

    def __init__(self) -> None:
        self.offset, self.n_rows = 0.0, 0

    def fit(self, features: np.ndarray, target: np.ndarray) -> EqualBlend:
        """Set the offset to the mean residual: measured power minus the mean provider forecast."""
        self.offset, self.n_rows = float(np.mean(target - features.mean(axis=1))), len(
            target
        )
        return self

    def merge(self, other: EqualBlend) -> None:
        """Merge ``other`` into this regressor, weighting the offsets by row count."""
        self.n_rows += other.n_rows
        self.offset += (other.offset - self.offset) * other.n_rows / self.n_rows

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the mean provider forecast plus the offset."""
        return features.mean(axis=1) + self.offset


class SkillBlend:
    """Example regressor with all optional methods: a weighted mean that downweights less accurate providers."""

    def __init__(self) -> None:
        self.providers, self.weights = [], np.zeros(0)
        self.squared, self.n_rows = np.zeros(0), 0

    def use_providers(self, providers: list[int]) -> None:
        """Store the provider of each feature."""
        self.providers = providers

    def fit(self, features: np.ndarray, target: np.ndarray) -> SkillBlend:
        """Set each provider's weight to ``1 / (1 + MSE)``."""
        self._weigh(np.sum((features - target[:, None]) ** 2, axis=0), len(target))
        return self

    def merge(self, other: SkillBlend) -> None:
        """Merge the error statistics of ``other`` into this regressor and recompute the weights."""
        self._weigh(self.squared + other.squared, self.n_rows + other.n_rows)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the provider forecasts."""
        return np.average(features, axis=1, weights=self.weights)

    def evaluate(
        self, features: np.ndarray, target: np.ndarray
    ) -> dict[str, float | None]:
        """Return ``mae``, ``rmse`` and ``r2`` rounded to two decimals. ``r2`` is None if the target is constant."""
        return self.tally(features, target).metrics()

    def tally(self, features: np.ndarray, target: np.ndarray) -> ErrorAccumulator:
        """Aggregate a shard of test rows into the statistics that ``evaluate`` needs."""
        return ErrorAccumulator(self.predict(features) - target, target)

    def provider_weights(self) -> dict[int, float]:
        """Return the weight of each provider."""
        return dict(zip(self.providers, self.weights))

    def _weigh(self, sum_squared_errors: np.ndarray, n_rows: int) -> None:
        self.squared, self.n_rows, self.weights = (
            sum_squared_errors,
            n_rows,
            1 / (1 + sum_squared_errors / n_rows),
        )


class ErrorAccumulator:
    """Tracks absolute and squared error sums, and the target's mean, range and sum of squared deviations."""

    def __init__(self, errors: np.ndarray, target: np.ndarray):
        self.n_rows = len(target)
        self.absolute = np.abs(errors).sum()
        self.squared = np.sum(errors**2)
        self.mean = target.mean()
        self.lowest = target.min()
        self.highest = target.max()
        self.spread = np.sum((target - self.mean) ** 2)

    def merge(self, other: ErrorAccumulator) -> None:
        """Merge ``other`` in place using the parallel variance algorithm (Chan, Golub and LeVeque, 1979)."""
        mean_delta = other.mean - self.mean
        other_fraction = other.n_rows / (self.n_rows + other.n_rows)
        self.spread += other.spread + mean_delta**2 * self.n_rows * other_fraction
        self.mean += mean_delta * other_fraction
        self.n_rows += other.n_rows
        self.absolute += other.absolute
        self.squared += other.squared
        self.lowest, self.highest = min(self.lowest, other.lowest), max(
            self.highest, other.highest
        )

    def metrics(self) -> dict[str, float | None]:
        """Return ``mae``, ``rmse`` and ``r2`` rounded to two decimals. ``r2`` is None if the target is constant."""
        r2 = (
            _round_metric(1 - self.squared / self.spread)
            if self.lowest < self.highest
            else None
        )
        mae = self.absolute / self.n_rows
        rmse = (self.squared / self.n_rows) ** 0.5
        return {"mae": _round_metric(mae), "rmse": _round_metric(rmse), "r2": r2}


def _merge_shard_payloads(
    shards: Iterable[dict], finalize: Callable[[Any], dict]
) -> dict:
    """Unpickle and merge the shard payloads in order, then apply ``finalize``. Return a ``message`` on any error."""
    merged = None
    for shard in shards:
        if shard["message"]:
            return {"message": shard["message"]}
        try:
            partial_result = pickle.loads(shard["payload"])
            if merged is None:
                merged = partial_result
            else:
                merged.merge(partial_result)
        except Exception as error:
            return {"message": format_error(error)}
    try:
        return finalize(merged)
    except Exception as error:
        return {"message": format_error(error)}


def _serialize_metrics(metrics: Mapping[str, Any]) -> dict:
    return {
        "metrics": {
            str(name): None if value is None else float(value)
            for name, value in metrics.items()
        }
    }


def _serialize_regressor(regressor: Any, providers: Sequence[int]) -> Model:
    weights = (
        regressor.provider_weights() if hasattr(regressor, "provider_weights") else None
    )
    importances = (
        [float(weights.get(provider, 0)) for provider in providers] if weights else []
    )
    return {
        "intercept": 0.0,
        "importances": importances,
        "payload": cloudpickle.dumps(regressor),
    }


def _expand_weighted_rows(farm: FarmDataset) -> tuple[np.ndarray, np.ndarray]:
    return farm.features.repeat(farm.weight, axis=0), farm.target.repeat(farm.weight)


def _round_metric(value: float) -> float:
    """Round to two places with decimal half-even rounding, matching the jobs' built-in metrics."""
    return (
        float(round(Decimal(f"{value:.8f}"), 2)) if abs(value) < 1e15 else float(value)
    )
