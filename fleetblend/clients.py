"""Per-client context: source tables and storage for models, predictions and job outcomes."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from fleetblend.models.catalog import UnknownModelTypeError
from fleetblend.operators.farms import Assets, select_farms
from fleetblend.operators.registry import RegistrySnapshot
from fleetblend.operators.requests import model_type_ids
from fleetblend.settings import Settings
from fleetblend.sources import schemas
from fleetblend.sources.database import ConnectionConfig, DatabaseSource, DatabaseTable
from fleetblend.sources.model_store import ModelStore, ReadOnlyModelStore
from fleetblend.sources.readers import LakeSource, Source
from fleetblend.sources.tables import KeyedTable

RUN_KEY = ["asset_id", "model_type", "available_date"]
DEFAULT_TASK = "default"

# Settings for a single task, or a mapping from task name to settings.
Tasks = Settings | Mapping[str, Settings]


class UnknownTaskError(ValueError):
    """Raised when a task is not configured for the client."""


def _validate_name(name: str | None) -> None:
    if not re.fullmatch(r"[^\W_][\w.-]*", name or ""):
        raise ValueError(
            f"a client or task needs a name of letters, digits, '_', '.' and '-', not {name!r}"
        )


class Client:
    """Job context for a single client, scoped to one of its tasks.

    All client output is written under ``<root>/<name>``. By default, jobs read from the ``lake``
    in that directory, which the load and ingest jobs populate. Tasks share the source and the model
    store, but each has its own settings, versions, champions, outcomes and predictions. A new instance
    is scoped to its first task, and the ``models`` and ``predictions`` arguments apply to that task only.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        settings: Tasks = Settings(),
        *,
        source: Source | None = None,
        models: ModelStore | ReadOnlyModelStore | None = None,
        predictions: KeyedTable | DatabaseTable | None = None,
    ):
        tasks = {DEFAULT_TASK: settings} if isinstance(settings, Settings) else settings
        for identifier in (name, *(tasks or [""])):
            _validate_name(identifier)
        self.spark = spark
        self.name = name
        self.home = f"{root}/{name}"
        self.lake = LakeSource(spark, f"{self.home}/tables")
        self.source = source or self.lake
        self._by_task: dict[str, Client] = {}
        for task, task_settings in tasks.items():
            (copy(self) if self._by_task else self)._take_on(task, task_settings)
        self.models, self.predictions = (
            models or self.models,
            predictions or self.predictions,
        )

    def _take_on(self, task: str, settings: Settings) -> None:
        self.task, self.settings, self.task_home = (
            task,
            settings,
            f"{self.home}/tasks/{task}",
        )
        self._by_task[task] = self
        self.models = ModelStore(self.spark, f"{self.home}/models", task)
        self.predictions, self.training_outcomes, self.prediction_outcomes = (
            KeyedTable(
                self.spark, f"{self.task_home}/{table}", schema, key_cols, run_time_col
            )
            for table, schema, key_cols, run_time_col in (
                (
                    "prediction_data",
                    schemas.PREDICTIONS,
                    schemas.PREDICTION_KEY,
                    "available_date",
                ),
                (
                    "training_outcomes",
                    schemas.TRAINING_OUTCOMES,
                    ["run_id", "trained_at"],
                    "trained_at",
                ),
                (
                    "prediction_outcomes",
                    schemas.PREDICTION_OUTCOMES,
                    RUN_KEY,
                    "available_date",
                ),
            )
        )

    @classmethod
    def with_database(
        cls,
        spark: SparkSession,
        name: str,
        root: str,
        connection: ConnectionConfig,
        settings: Tasks = Settings(),
    ) -> Client:
        """Create a client that uses its own relational database for input tables and its first task's predictions."""
        database = DatabaseSource(spark, connection)
        journal_path = f"{root}/{name}/sent_predictions"
        predictions = DatabaseTable(
            database, "prediction_data", schemas.PREDICTION_KEY, journal_path
        )
        return cls(
            spark, name, root, settings, source=database, predictions=predictions
        )

    def add_task(self, task: str, settings: Settings) -> Client:
        """Register a new task and return the client scoped to it."""
        _validate_name(task)
        if task in self._by_task:
            raise ValueError(f"client {self.name} has a task {task!r} already")
        copy(self)._take_on(task, settings)
        return self._by_task[task]

    def for_task(self, task: str | None) -> Client:
        """Return the client scoped to ``task``, or ``self`` for None. Raises ``UnknownTaskError`` if not found."""
        if task is not None and task not in self._by_task:
            raise UnknownTaskError(
                f"client {self.name} has the tasks {sorted(self._by_task)}, not {task!r}"
            )
        return self if task is None else self._by_task[task]

    def farms(self, assets: Assets = None) -> DataFrame:
        """Return the client's farms, optionally filtered to ``assets``."""
        return select_farms(self.source, self.settings, assets)

    def registry(self, *model_types: str) -> RegistrySnapshot:
        """Return a registry snapshot of the client's models of the given types."""
        return self.models.read().of(self.name, *model_types)

    def model_type_ids(self, model_types: Sequence[str]) -> dict[str, int]:
        """Map each model type to the id used in predictions. Raises ``UnknownModelTypeError`` if a type has no id."""
        ids = dict(
            model_type_ids(self.source.read("ml_model_type"), self.settings).collect()
        )
        for model_type in model_types:
            if model_type not in ids:
                raise UnknownModelTypeError(
                    f"client {self.name} has the model types {sorted(ids)}, not {model_type!r}"
                )
        return {model_type: ids[model_type] for model_type in model_types}
