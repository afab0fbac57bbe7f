"""Client-configurable settings for training and prediction."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Any

from dateutil.relativedelta import relativedelta

# Names of the built-in model types, as they appear in ``ml_model_type`` and in the model store.
LINEAR = "positive_linear"
BOOSTED = "xgboost"
FOREST = "random_forest"

# A bootstrap sample of more rows than this is never empty, so tasks need no cross-task emptiness check.
MIN_TASK_ROWS = 50


@dataclass(frozen=True)
class MetricBounds:
    """Inclusive bounds that a test metric must meet for a model to be accepted."""

    metric: str
    minimum: float | None = None
    maximum: float | None = None


@dataclass(frozen=True)
class Settings:
    """Settings for the blending service. Power is in kW."""

    # Names of the supported asset types.
    farm_types: tuple[str, ...] = ("Wind farm", "Solar farm")

    # Available model types, parameter overrides per type, and factories for custom regressors.
    default_model_type: str = LINEAR
    model_types: tuple[str, ...] = (LINEAR, BOOSTED, FOREST)
    model_params: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    regressors: Mapping[str, Callable[..., Any]] = field(default_factory=dict)

    # A task's custom features by name, replacing the per-provider defaults. Each is a Spark SQL expression over
    # ``forecasts`` (a map of the available values by provider), their issue time ``issued_at``, and ``prediction_date``.
    features: Mapping[str, str] = field(default_factory=dict)

    # Training: lookback window, fraction of each farm's days held out for testing, and validation thresholds.
    training_interval: relativedelta | timedelta = relativedelta(years=1)
    test_share: float = 0.2
    seed: int = 42
    min_training_rows: int = 100
    power_min: float = 0.0
    power_max: float = 1_000_000.0

    # Evaluation: limits are checked in order. A lower selection metric is better unless ``highest_is_best`` is set.
    quality_limits: tuple[MetricBounds, ...] = (
        MetricBounds("mae", maximum=10_000.0),
        MetricBounds("rmse", maximum=15_000.0),
    )
    selection_metric: str = "rmse"
    highest_is_best: bool = False

    # Prediction: forecast horizon and time grid resolution.
    horizon: timedelta = timedelta(days=15)
    grid_minutes: int = 15

    # Schedule intervals, aligned to midnight UTC.
    train_every: timedelta = timedelta(days=1)
    predict_every: timedelta = timedelta(hours=4)

    # Maximum distinct rows per farm in one Python task. Affects how work is distributed, never the results.
    task_rows: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie strictly between 0 and 1")
        if self.grid_minutes < 1 or self.task_rows < MIN_TASK_ROWS:
            raise ValueError(
                f"grid_minutes must be positive, and task_rows at least {MIN_TASK_ROWS}"
            )

    def training_terms(self, model_type: str) -> str:
        """Serialize all settings that affect training of ``model_type`` to a string that is stable across processes."""
        parts = [
            self.training_interval,
            self.test_share,
            self.seed,
            self.min_training_rows,
            self.power_min,
        ]
        parts += [
            self.power_max,
            self.quality_limits,
            sorted(self.model_params.get(model_type, {}).items()),
        ]
        parts += self.features.items()
        if factory := self.regressors.get(model_type):
            parts += [factory, _get_source_code(factory)]
        return re.sub(r" at 0x[0-9a-f]+", "", repr(parts))

    def with_params(self, model_type: str, **params: Any) -> Settings:
        """Return a copy with the parameter overrides for ``model_type`` replaced."""
        return replace(self, model_params={**self.model_params, model_type: params})

    def with_regressor(self, model_type: str, factory: Callable[..., Any]) -> Settings:
        """Return a copy with a custom regressor registered; see ``fleetblend.models.plugins``."""
        if model_type in (LINEAR, BOOSTED, FOREST, *self.model_types):
            raise ValueError(f"model type {model_type!r} exists already")
        return replace(
            self,
            model_types=(*self.model_types, model_type),
            regressors={**self.regressors, model_type: factory},
        )


def _get_source_code(factory: Callable[..., Any]) -> str:
    try:
        return inspect.getsource(factory)
    except (OSError, TypeError):
        return ""
