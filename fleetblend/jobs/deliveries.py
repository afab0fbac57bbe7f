"""Refresh predictions for the affected farms as soon as new forecasts are delivered."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame

from fleetblend.clients import Client
from fleetblend.functions.times import resolve_run_time
from fleetblend.jobs.load import DeliveryIntake
from fleetblend.jobs.predict import Predictor
from fleetblend.operators.deliveries import parse_deliveries
from fleetblend.sources.schemas import INT, PREDICTIONS, TIMESTAMP, struct
from fleetblend.sources.scratch import materialize, scratch_scope
from fleetblend.sources.tables import AppendTable

_JOURNAL_SCHEMA = struct(PREDICTIONS, model_version=INT, issued_at=TIMESTAMP)


def predict_after_delivery(
    client: Client,
    deliveries: DataFrame,
    model_type: str | None = None,
    start: datetime | None = None,
) -> DataFrame:
    """Ingest a batch of deliveries into the lake and predict the full horizon for the farms in its valid rows.

    The client must read its forecasts from the lake. Returns the run's predictions, each with its ``model_version``
    and the ``issued_at`` time of its input forecasts. Completed runs are journaled, so the call is idempotent for
    the same batch and start time, even after later batches have been ingested.
    """
    model_type = model_type or client.settings.default_model_type
    start = resolve_run_time(start)
    journal = AppendTable(
        client.spark, f"{client.task_home}/delivery_runs", _JOURNAL_SCHEMA
    )
    batch_fingerprint = deliveries.selectExpr(
        "count(*)", "bit_xor(xxhash64(delivery_id))"
    ).first()
    idempotency_key = hashlib.sha256(
        repr((model_type, start.isoformat(), *batch_fingerprint)).encode()
    ).hexdigest()[:32]
    if not journal.has(idempotency_key):
        with scratch_scope(client.spark):
            predictor = Predictor(client, [model_type])
            DeliveryIntake(client).ingest(deliveries)
            affected_assets = (
                parse_deliveries(deliveries)
                .filter("bad_field IS NULL")
                .select("asset_id")
                .distinct()
            )
            runs, scored = map(
                materialize, predictor.run(materialize(affected_assets), start)
            )
            predictor.publish(runs, scored)
            journal.replace(predictor.predictions(scored, "issued_at"), idempotency_key)
    return journal.written(idempotency_key)
