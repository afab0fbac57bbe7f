"""Resolve model type names to learners."""

from __future__ import annotations

from collections.abc import Sequence

from fleetblend.models.learners import BoostedTrees, Learner, RandomForest
from fleetblend.models.plugins import PluginLearner
from fleetblend.settings import BOOSTED, FOREST, LINEAR, Settings


class UnknownModelTypeError(ValueError):
    """Raised when a model type is not registered or is missing from the client's ``ml_model_type`` table."""


def get_learners(model_types: Sequence[str], settings: Settings) -> dict[str, Learner]:
    """Return a learner for each model type, skipping the linear type, which does not need one."""
    return {
        model_type: get_learner(model_type, settings)
        for model_type in model_types
        if model_type != LINEAR
    }


def get_learner(model_type: str, settings: Settings) -> Learner:
    """Build the learner for any model type except linear, applying the parameter overrides in ``settings``.

    Raises ``TypeError`` if a built-in learner is given an unknown parameter.
    """
    params = dict(settings.model_params.get(model_type, {}))
    if model_type in (FOREST, BOOSTED):
        return (RandomForest if model_type == FOREST else BoostedTrees)(
            **{"random_state": settings.seed, **params}
        )
    if model_type in settings.regressors:
        return PluginLearner(settings.regressors[model_type], params)
    raise UnknownModelTypeError(f"no regressor is registered as {model_type!r}")
