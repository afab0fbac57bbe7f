"""Prediction job: blend the latest forecasts using each farm's champion model and store the results."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from fleetblend.clients import RUN_KEY, Client
from fleetblend.functions.times import resolve_run_time
from fleetblend.models.scoring import MODEL_HEADER_COLUMNS, score
from fleetblend.operators.checks import with_run_status
from fleetblend.operators.farms import Assets, push_down_asset_filter
from fleetblend.operators.forecasts import get_horizon, read_horizon_offers
from fleetblend.operators.lots import LOT_BUCKET_COLUMNS, LotPartitioning
from fleetblend.operators.predictions import (
    to_prediction_rows,
    lookup_model_type_id,
    deduplicate_writes,
)
from fleetblend.sources.schemas import PREDICTIONS
from fleetblend.sources.scratch import materialize, materialize_and_count, scratch_scope
from fleetblend.sources.tables import KeyedTable, create_empty_df

_log = logging.getLogger(__name__)

_HAS_PREDICTION = "model_version IS NOT NULL AND message IS NULL"


class PredictionResult(NamedTuple):
    """A job's stored output: predictions with their ``model_version``, and the outcome of each run."""

    predictions: DataFrame
    outcomes: DataFrame


class Predictor:
    """Scores and stores runs using a snapshot of the client's champion models taken at construction."""

    def __init__(self, client: Client, model_types: Sequence[str]):
        self.client = client
        self.model_types = list(dict.fromkeys(model_types))
        self.type_ids = client.model_type_ids(self.model_types)
        self.registry = client.registry(*self.model_types)
        self.champions = materialize(
            self.registry.resolve().select("asset_id", *MODEL_HEADER_COLUMNS)
        )

    def for_each_type(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``model_type``."""
        return df.withColumn("model_type", explode(lit(self.model_types)))

    def score(
        self, offers: DataFrame, partitioning: LotPartitioning | None = None
    ) -> DataFrame:
        """Score offers that have a ``model_type`` column. Offers for farms without a champion are kept unscored.

        If the offers' ``partitioning`` is given, the champions are co-partitioned with them for the join.
        """
        if partitioning is None:
            joined = offers.join(self.champions, ["asset_id", "model_type"], "left")
        else:
            joined = partitioning.join(
                offers, self.champions, ["asset_id", "model_type"], "left"
            ).drop(*LOT_BUCKET_COLUMNS)
        return score(joined, self.registry, self.model_types, self.client.settings)

    def run(self, assets: Assets, start: datetime) -> tuple[DataFrame, DataFrame]:
        """Return the runs starting at ``start`` and their scored offers, reading only the requested farms."""
        client = self.client
        farms = self.client.farms(assets)
        start_columns = {"available_date": lit(start)}
        source = (
            client.source
            if assets is None
            else push_down_asset_filter(client.source, farms)
        )
        offers = read_horizon_offers(
            source, farms, get_horizon(start, client.settings), client.settings
        )
        runs = self.for_each_type(farms)
        scored = self.score(self.for_each_type(offers))
        return runs.withColumns(start_columns), scored.withColumns(start_columns)

    def predictions(self, scored: DataFrame, *extra_cols: str) -> DataFrame:
        """Project scored rows to the prediction table schema, followed by ``model_version`` and ``extra_cols``."""
        valid = scored.filter(_HAS_PREDICTION)
        settings = self.client.settings
        if settings.features or settings.regressors.keys() & self.model_types:
            valid = valid.join(
                scored.filter("message IS NOT NULL").select(*RUN_KEY).distinct(),
                RUN_KEY,
                "left_anti",
            )
        return to_prediction_rows(valid, self.type_ids, "model_version", *extra_cols)

    def publish(
        self,
        runs: DataFrame,
        scored: DataFrame,
        journal: KeyedTable | None = None,
        *,
        is_even: bool = False,
    ) -> PredictionResult:
        """Upsert the predictions in a single write, then record the outcome of each run in ``runs``.

        Runs are keyed by ``(asset_id, model_type, available_date)``, where ``available_date`` is the start time. The
        result is read back from storage, so it stays valid after intermediate data is removed. Predictions and their
        ``model_version`` are also upserted into ``journal``, if given. For ``is_even``, see ``KeyedTable.upsert``.
        """
        scored, n_predictions = materialize_and_count(scored, _HAS_PREDICTION)
        stored = create_empty_df(self.client.spark, PREDICTIONS)
        if n_predictions:
            stored = self.client.predictions.upsert(
                self.predictions(scored), is_even=is_even
            )
        run_stats = scored.groupBy(*RUN_KEY).agg(
            expr("count(*) AS n_targets"), expr("min(message) AS message")
        )
        outcomes = with_run_status(
            runs.select(*RUN_KEY).join(run_stats, RUN_KEY, "left"), self.champions
        )
        outcomes = outcomes.withColumn(
            "status", expr("IF(message IS NULL, status, 'failed')")
        )
        outcomes = self.client.prediction_outcomes.upsert(outcomes)
        if journal is not None:
            journal.upsert(self.predictions(scored), is_even=is_even)
        by_run = outcomes.groupBy(
            "asset_id",
            lookup_model_type_id(self.type_ids).alias("model_type_id"),
            "available_date",
        )
        versions = by_run.agg(expr("max(model_version) AS model_version"))
        return PredictionResult(
            stored.join(
                versions, ["asset_id", "model_type_id", "available_date"], "left"
            ),
            outcomes,
        )


def predict(
    client: Client,
    model_type: str | Sequence[str] | None = None,
    assets: Assets = None,
    start: datetime | None = None,
    *,
    task: str | None = None,
) -> PredictionResult:
    """Predict the horizon from ``start`` for the requested farms, using one or more of a task's model types.

    Runs use the latest forecasts in the source, even when backdated. Farms without forecasts or
    without a champion are reported in the outcomes and do not block the others.
    """
    client = client.for_task(task)
    model_type = model_type or client.settings.default_model_type
    with scratch_scope(client.spark):
        predictor = Predictor(
            client, [model_type] if isinstance(model_type, str) else model_type
        )
        return predictor.publish(*predictor.run(assets, resolve_run_time(start)))


def predict_for_clients(
    clients: Iterable[Client],
    model_type: str | None = None,
    start: datetime | None = None,
) -> Mapping[str, PredictionResult | Exception]:
    """Run ``predict`` for each client. Exceptions are logged and returned without stopping the other clients."""
    start, results = resolve_run_time(start), {}
    for client in clients:
        try:
            results[client.name] = predict(client, model_type, start=start)
        except Exception as error:
            _log.exception("prediction failed for client %s", client.name)
            results[client.name] = error
    return results


def apply_writes(client: Client, writes: DataFrame) -> None:
    """Upsert externally generated predictions in a single commit, deduplicating by key (last write wins)."""
    if not writes.isEmpty():
        client.predictions.upsert(deduplicate_writes(writes))
