"""Streaming jobs that apply change logs: prediction writes and model alias updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetblend.clients import Client
from fleetblend.operators.predictions import deduplicate_writes
from fleetblend.operators.registry import ALIAS_KEY, VERSION_KEY
from fleetblend.operators.relational import join_null_safe, latest_per_key
from fleetblend.sources.schemas import MODEL_ALIASES, PREDICTION_KEY, PREDICTION_WRITES
from fleetblend.sources.scratch import materialize
from fleetblend.streaming.base import StreamJob


class PredictionUpserter(StreamJob):
    """Upserts writes into the client's predictions, keeping the highest ``write_id`` regardless of arrival order.

    The prediction table has no ``write_id`` column, so applied writes are also stored in ``applied``.
    """

    name = "prediction_writes"
    inputs = ("prediction_writes",)

    def __init__(self, client: Client):
        super().__init__(client)
        self.applied = self.table(
            "applied", PREDICTION_WRITES, PREDICTION_KEY, "available_date"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        if not self.applied.has(label):
            writes = materialize(deduplicate_writes(batch))
            applied_ids = self.applied.lookup(writes).selectExpr(
                *PREDICTION_KEY, "write_id AS applied_id"
            )
            joined = writes.join(applied_ids, PREDICTION_KEY, "left")
            self.applied.upsert(
                joined.filter("applied_id IS NULL OR write_id > applied_id"), label
            )
        self.client.predictions.upsert(self.applied.written(label))


class AliasTracker(StreamJob):
    """Maintains a table of the current model version for each alias.

    The number of aliases does not grow over time, so each alias's latest update (by ``seq``) is held
    in Spark's state store, and a micro-batch contains only the aliases that received updates.
    """

    name = "model_aliases"
    inputs = ("model_aliases",)

    def __init__(self, client: Client):
        super().__init__(client)
        self.moves = self.table("moves_in_force", MODEL_ALIASES, ALIAS_KEY, "asset_id")

    def stream(self) -> DataFrame:
        return latest_per_key(super().stream().drop("origin"), ALIAS_KEY, "seq")

    def process(self, batch: DataFrame, label: str) -> None:
        # Spark commits its state only if the whole batch is computed, so materialize it even on replay.
        self.moves.upsert(materialize(batch), label)

    def current(self) -> DataFrame:
        """Return each alias's latest update, with the ``run_id`` of its model version if that version is stored."""
        resolved = join_null_safe(
            self.moves.read(),
            self.client.models.read().named_runs(),
            VERSION_KEY,
            "left",
        )
        return resolved.select(*ALIAS_KEY, "seq", "model_version", "run_id")
