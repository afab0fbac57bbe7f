"""Streaming jobs that process provider forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetblend.clients import Client
from fleetblend.functions.times import as_utc, is_minute_aligned
from fleetblend.jobs.load import DeliveryIntake
from fleetblend.jobs.predict import Predictor
from fleetblend.operators import forecasts
from fleetblend.operators.farms import of_assets
from fleetblend.operators.forecasts import CELL_KEY, TARGET_KEY
from fleetblend.sources.schemas import BIGINT, DOUBLE, FORECASTS, TIMESTAMP, struct
from fleetblend.sources.scratch import materialize, materialize_and_count
from fleetblend.streaming.base import StreamJob, accumulate
from fleetblend.streaming.offer_state import stream_changed_offers

_SERIES_KEY = [*TARGET_KEY, "provider_id"]
_LATEST_ISSUES_SCHEMA = struct(
    asset_id=BIGINT,
    prediction_date=TIMESTAMP,
    provider_id=BIGINT,
    available_date=TIMESTAMP,
    n_rows=BIGINT,
    n_values=BIGINT,
    total=DOUBLE,
)


class DeliveryStream(StreamJob):
    """Deduplicates deliveries, appends valid rows to the forecast table and quarantines malformed ones."""

    name = "deliveries"
    inputs = ("forecast_delivery",)

    def __init__(self, client: Client):
        super().__init__(client)
        self.intake = DeliveryIntake(client)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.intake.ingest(batch_df.dropDuplicates(["delivery_id"]))

    def accepted(self) -> DataFrame:
        """Return the rows ingested into the forecast table, each with its ``delivery_id``."""
        return (
            self.intake.ledger.read()
            .filter("bad_field IS NULL")
            .select("delivery_id", *FORECASTS.names)
        )


class LatestForecasts(StreamJob):
    """Maintains the latest issue per asset, target and provider. Issue-time ties are aggregated across batches."""

    name = "latest_forecasts"
    inputs = ("power_forecast_data",)

    def __init__(self, client: Client):
        super().__init__(client)
        self.newest = self.table(
            "newest_issues", _LATEST_ISSUES_SCHEMA, _SERIES_KEY, "prediction_date"
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        def merge_aggregates(partials_df: DataFrame) -> DataFrame:
            sum_exprs = (
                F.sum(name).alias(name) for name in ("n_rows", "n_values", "total")
            )
            return forecasts.newest_issues(
                partials_df.groupBy(*CELL_KEY).agg(*sum_exprs)
            )

        valid_df = forecasts.drop_null_key_forecasts(
            forecasts.normalize_forecasts(batch_df)
        )
        n_partitions = self.tasks_for(valid_df)
        updates_df = forecasts.newest_issues(
            forecasts.issue_totals(valid_df.repartition(n_partitions, *_SERIES_KEY))
        )
        accumulate(self.newest, updates_df, merge_aggregates, label, n_partitions)

    def latest(self) -> DataFrame:
        """Return the latest issues with their mean forecast value, which is null if all values are null."""
        mean_expr = "try_divide(total, n_values) AS power_forecast"
        return self.newest.read().selectExpr(
            *_SERIES_KEY, "available_date", "n_rows", mean_expr
        )


class PredictionRefresh(StreamJob):
    """Incrementally updates one run's predictions to match the batch job's output for the forecasts received so far.

    The latest issues are held in Spark's state store, and each micro-batch contains the targets whose offer has
    changed. Only those are rescored, and the prediction is deleted for any target that no longer has a value. The
    client's predictions must be a ``KeyedTable``.
    """

    inputs = ("power_forecast_data",)

    def __init__(self, client: Client, start: datetime, model_type: str | None = None):
        self.run_start = as_utc(start)
        self.model_type = model_type or client.settings.default_model_type
        self.name = f"refresh_{self.model_type}_{self.run_start:%Y%m%dT%H%M%S}"
        super().__init__(client)
        self.predictor = Predictor(client, [self.model_type])
        self._served = materialize(of_assets(client.farms(), self.predictor.champions))

    def relevant(self) -> Column:
        horizon = forecasts.get_horizon(self.run_start, self.settings)
        return horizon.condition() & is_minute_aligned(
            "prediction_date", self.settings.grid_minutes
        )

    def stream(self) -> DataFrame:
        return stream_changed_offers(forecasts.normalize_forecasts(super().stream()))

    def process(self, batch_df: DataFrame, label: str) -> None:
        # Spark only commits state once the whole micro-batch is computed, so materialize it even on a replay.
        changed_df, n_changed = materialize_and_count(batch_df)
        if n_changed:
            run_cols = {
                "available_date": lit(self.run_start),
                "model_type": lit(self.model_type),
                "model_type_id": lit(self.predictor.type_ids[self.model_type]),
            }
            changed_df = of_assets(changed_df, self._served).withColumns(run_cols)
            scored_df = self.predictor.score(changed_df.filter("issued_at IS NOT NULL"))
            predictions_df = materialize(self.predictor.predictions(scored_df))
            deletes_df = changed_df.join(predictions_df, TARGET_KEY, "left_anti")
            self.client.predictions.upsert(predictions_df, label, delete=deletes_df)
