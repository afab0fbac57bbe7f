"""Run configuration for a query: client, as-of time and settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetblend.clients import Client, Tasks
from fleetblend.operators.farms import select_farms
from fleetblend.operators.forecasts import get_horizon, read_horizon_offers
from fleetblend.operators.training_set import TrainingSet
from fleetblend.settings import Settings
from fleetblend.sources.model_store import ReadOnlyModelStore
from fleetblend.sources.readers import ParquetSource, Period
from fleetblend.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Scenario:
    """The client, as-of time and settings for a query. The defaults match the sample tables.

    If ``output`` is unset, each query writes to a new folder under ``spark.checkpoint.dir``.
    If it is set, rerunning a query resumes from the existing output.
    """

    client_name: str = "tenant_a"
    as_of: datetime = datetime(2024, 7, 1, tzinfo=UTC)
    settings: Settings = Settings()
    output: str | None = None

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")

    def root(self, spark: SparkSession) -> str:
        """Return the configured output folder, or a new scratch path if none is set."""
        return self.output or new_scratch_path(spark, "output")

    def client(
        self,
        spark: SparkSession,
        folder: str,
        *,
        copy_models: bool = False,
        copy_predictions: bool = False,
        tasks: Tasks | None = None,
    ) -> Client:
        """Create a client that reads from ``folder``, optionally with writable copies of its models and predictions.

        The copies belong to the first task in ``tasks``, which defaults to one task with the scenario's settings.
        """
        source = ParquetSource(spark, folder)
        source_store = ReadOnlyModelStore(source)
        model_store = None if copy_models else source_store
        client = Client(
            spark,
            self.client_name,
            self.root(spark),
            tasks or self.settings,
            source=source,
            models=model_store,
        )
        if copy_models:
            client.models.seed(source_store.read())
        if copy_predictions:
            client.predictions.replace(source.read("prediction_data"), "seed")
        return client

    def horizon(self) -> Period:
        """Return the target time range of a prediction run starting at ``as_of``."""
        return get_horizon(self.as_of, self.settings)

    def current_offers(self, client: Client) -> DataFrame:
        """Return the scoring inputs of a run starting at ``as_of``, for all of the client's farms."""
        return read_horizon_offers(
            client.source, client.farms(), self.horizon(), self.settings
        )

    def training_set(self, spark: SparkSession, folder: str) -> TrainingSet:
        """Build the training set for all farms."""
        source = ParquetSource(spark, folder)
        return TrainingSet.build(
            source, select_farms(source, self.settings), self.as_of, self.settings
        )


DEFAULT = Scenario()
