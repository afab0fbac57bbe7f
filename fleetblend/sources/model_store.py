"""The model store: a table of model versions and a log of alias updates, both append-only."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetblend.models.storage import with_nodes, with_trees
from fleetblend.operators import registry
from fleetblend.operators.registry import RegistrySnapshot
from fleetblend.sources.readers import Source
from fleetblend.sources.schemas import (
    MODEL_ALIASES,
    MODEL_PARTS,
    MODEL_VERSIONS,
    STORED_VERSIONS,
)
from fleetblend.sources.tables import AppendTable, conform_to_schema

# Commit label prefix for versions to be promoted to champion. Their alias updates are committed
# under the same label, so a label found only in the versions table indicates an interrupted save.
_PROMOTE_PREFIX = "promote-"


@dataclass(frozen=True)
class ReadOnlyModelStore:
    """Read-only view of a source's ``model_versions`` and ``model_aliases``, sufficient for prediction."""

    source: Source

    def read(self) -> RegistrySnapshot:
        """Read the model versions and aliases."""
        return RegistrySnapshot(
            _to_stored_schema(self.source.read("model_versions")),
            self.source.read("model_aliases"),
        )


class ModelStore:
    """Writable, folder-backed model store scoped to one task and isolated from other tasks' models."""

    def __init__(self, spark: SparkSession, folder: str, task: str):
        self.versions = AppendTable(
            spark, f"{folder}/model_versions/{task}", STORED_VERSIONS
        )
        self.aliases = AppendTable(
            spark, f"{folder}/model_aliases/{task}", MODEL_ALIASES
        )
        self.parts = AppendTable(spark, f"{folder}/model_parts/{task}", MODEL_PARTS)

    def read(self) -> RegistrySnapshot:
        """Return a snapshot of the store that is unaffected by later writes."""
        aliases = self.aliases.read()
        versions = self.versions.read()
        return RegistrySnapshot(
            versions, aliases, None if self.parts.is_new() else self.parts.read()
        )

    def seed(self, snapshot: RegistrySnapshot) -> None:
        """Initialize the store from another store's snapshot. Repeated calls are no-ops."""
        if snapshot.parts is not None:
            self.parts.append(snapshot.parts, "seed")
        self.versions.append(_to_stored_schema(snapshot.versions), "seed")
        self.aliases.append(snapshot.aliases, "seed")

    def register(self, candidates: DataFrame, label: str | None = None) -> DataFrame:
        """Register each candidate from a new run as its model's next version, and return the new versions."""
        self.finish_last_save()
        return self.versions.append(
            _to_stored_schema(
                registry.assign_versions(candidates, self.versions.read())
            ),
            label,
        )

    def save_champions(self, candidates: DataFrame) -> DataFrame:
        """Register the candidates, promote each key's highest new version to champion, and return the new versions."""
        new_versions = self.register(candidates, f"{_PROMOTE_PREFIX}{uuid4().hex}")
        self.finish_last_save()
        return new_versions

    def save_fitted(self, models: DataFrame, parts: DataFrame | None = None) -> None:
        """Like ``save_champions``, for one training run's models (inline or by row address) and their forest parts."""
        self.finish_last_save()
        if parts is not None:
            existing_runs = self.parts.read().select("run_id").distinct()
            self.parts.append(
                with_nodes(parts.join(existing_runs, "run_id", "left_anti"))
            )
        new_versions = registry.assign_versions_for_unique_keys(
            models, self.versions.read()
        )
        self.versions.append(
            _to_stored_schema(with_trees(new_versions)),
            f"{_PROMOTE_PREFIX}{uuid4().hex}",
        )
        self.finish_last_save()

    def move_alias(
        self,
        targets: DataFrame,
        alias: str = registry.CHAMPION,
        label: str | None = None,
    ) -> None:
        """Point the alias of each model key in ``targets`` at its ``model_version``."""
        self.aliases.append(
            registry.build_alias_updates(targets, alias, self.aliases.read()), label
        )

    def resume_saves(self) -> DataFrame:
        """Promote each model's latest version if it never became champion, and return those versions."""
        unfinished = self.read().unfinished_saves()
        self.finish_last_save()
        self.move_alias(self.read().unfinished_saves())
        return unfinished

    def finish_last_save(self) -> None:
        """Commit the pending champion alias updates if the last ``save_champions`` was interrupted."""
        label = self.versions.last_label() or ""
        if label.startswith(_PROMOTE_PREFIX) and not self.aliases.has(label):
            self.move_alias(self.versions.written(label), label=label)


def _to_stored_schema(versions: DataFrame) -> DataFrame:
    return conform_to_schema(
        versions, STORED_VERSIONS, optional=STORED_VERSIONS.names[len(MODEL_VERSIONS) :]
    )
