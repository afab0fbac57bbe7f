"""Model registry versions and aliases.

Models are keyed by client, type and asset. A null asset is a distinct key value that denotes a
fleet-wide model. Aliases are stored as a log of updates, where the highest ``seq`` takes precedence.
A version number shared by several runs resolves to the latest, by ``trained_at`` and then ``run_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from fleetblend.functions.values import metric_value, nan_to_null, round_metric
from fleetblend.operators.relational import (
    join_null_safe,
    latest_per_key,
    running_total,
)
from fleetblend.sources.schemas import MODEL_KEY
from fleetblend.sources.scratch import materialize

CHAMPION = "champion"
CHALLENGER = "challenger"
VERSION_KEY = [*MODEL_KEY, "model_version"]
ALIAS_KEY = [*MODEL_KEY, "alias_name"]

_RECENCY_ORDER = "struct(trained_at, run_id)"
_SEQ_LANES = 256
_VERSIONS_PER_BLOCK = 4096


@dataclass(frozen=True)
class RegistrySnapshot:
    """A point-in-time snapshot of a model store. ``parts`` is set only for stores with large forest models."""

    versions: DataFrame
    aliases: DataFrame
    parts: DataFrame | None = None

    def of(self, client_name: str, *model_types: str) -> RegistrySnapshot:
        """Filter the snapshot to one client and the given model types."""
        condition = (col("client_name") == client_name) & col("model_type").isin(
            *model_types
        )
        return RegistrySnapshot(
            self.versions.filter(condition), self.aliases.filter(condition), self.parts
        )

    def resolve(self, alias: str = CHAMPION) -> DataFrame:
        """Resolve the alias to its current version per key, omitting keys whose version no longer exists."""
        updates = self.aliases.filter(col("alias_name") == alias)
        current = updates.groupBy(*MODEL_KEY).agg(
            expr("max_by(model_version, seq) AS model_version")
        )
        recency_window = Window.partitionBy(*MODEL_KEY).orderBy(
            desc("trained_at"), desc("run_id")
        )
        aliased_runs = join_null_safe(self.versions, current, VERSION_KEY, "left_semi")
        return (
            aliased_runs.withColumn("_age", row_number().over(recency_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def named_runs(self) -> DataFrame:
        """Return the latest ``run_id`` for each stored version."""
        return self.versions.groupBy(*VERSION_KEY).agg(
            expr(f"max_by(run_id, {_RECENCY_ORDER}) AS run_id")
        )

    def best_champions(self, metric: str, greater_is_better: bool = False) -> DataFrame:
        """Select the champion with the best stored metric per client and asset, breaking ties by model type name.

        The metric may be a custom one reported by the model. Champions with no value for it are excluded.
        """
        champions = self.resolve().withColumn(
            "value", metric_value(self.versions, metric)
        )
        loss = -col("value") if greater_is_better else col("value")
        best = (
            champions.dropna(subset=["asset_id", "value"])
            .groupBy("client_name", "asset_id")
            .agg(
                F.min(
                    struct(loss.alias("loss"), "model_type", "model_version", "value")
                ).alias("best"),
                expr("count(*) AS n_compared"),
            )
        )
        best_columns = (
            "best.model_type",
            "best.model_version",
            col("best.value").alias(metric),
        )
        return best.select("client_name", "asset_id", *best_columns, "n_compared")

    def with_old_version(self, keys: DataFrame) -> DataFrame:
        """Add each key's current champion version as ``old_version``, or null if it has none."""
        champions = self.resolve().selectExpr(
            *MODEL_KEY, "model_version AS old_version"
        )
        return join_null_safe(keys, champions, MODEL_KEY, "left")

    def unfinished_saves(self) -> DataFrame:
        """Return each key's latest version if it exceeds every version ever promoted to champion.

        Versions that were promoted and then rolled back are therefore excluded.
        """
        latest = latest_per_key(self.named_runs(), MODEL_KEY, "model_version")
        updates = self.aliases.filter(col("alias_name") == CHAMPION)
        max_promoted = updates.groupBy(*MODEL_KEY).agg(
            expr("max(model_version) AS reached")
        )
        candidates = join_null_safe(latest, max_promoted, MODEL_KEY, "left")
        return self.with_old_version(
            candidates.filter("reached IS NULL OR reached < model_version").drop(
                "reached"
            )
        )


def run_name() -> Column:
    """Build the run name from the model key columns."""
    return expr(
        "concat(model_type, '_client_', client_name, coalesce(concat('_asset_', asset_id), ''))"
    )


def assign_versions(candidates: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the candidate runs that are not yet registered, with ``run_name`` and ``model_version`` added.

    New versions continue from the key's highest stored version, ordered by ``trained_at`` and ``run_id``. Ranking uses
    balanced range partitions, so no task sorts all candidates of one key, even if they share a training timestamp.
    """
    sort_columns = ["trained_at", "run_id"]
    new_runs = candidates.select(*MODEL_KEY, *sort_columns).join(
        versions, "run_id", "left_anti"
    )
    # Spark resamples range partition boundaries for every plan, so materialize the result before reading it twice.
    partitioned = materialize(
        new_runs.repartitionByRange(*MODEL_KEY, *sort_columns).withColumn(
            "stretch", spark_partition_id()
        )
    )
    ranked = running_total(
        partitioned, MODEL_KEY, sort_columns, col("stretch"), lit(1), "rank"
    )
    max_versions = versions.groupBy(*MODEL_KEY).agg(
        expr("max(model_version) AS highest")
    )
    new_versions = join_null_safe(ranked, max_versions, MODEL_KEY, "left").select(
        "run_id",
        run_name().alias("run_name"),
        expr("int(coalesce(highest, 0) + rank) AS model_version"),
    )
    # Fitted models can be large. Materializing gives Spark the lookup's size, so it can avoid shuffling the models.
    return candidates.join(materialize(new_versions), "run_id")


def assign_versions_for_unique_keys(
    candidates: DataFrame, versions: DataFrame
) -> DataFrame:
    """Assign versions like ``assign_versions``, for small rows with unique keys, such as one training job's output."""
    max_versions = versions.groupBy(*MODEL_KEY).agg(
        expr("max(model_version) AS highest")
    )
    new_runs = join_null_safe(
        candidates.join(versions, "run_id", "left_anti"),
        max_versions,
        MODEL_KEY,
        "left",
    )
    return new_runs.withColumns(
        {"run_name": run_name(), "model_version": expr("coalesce(highest, 0) + 1")}
    )


def build_alias_updates(
    targets: DataFrame, alias: str, alias_log: DataFrame
) -> DataFrame:
    """Build alias log rows that point ``alias`` at each target version in ascending order.

    ``seq`` must be unique and higher than any in ``alias_log``, but may have gaps. To avoid a global
    sort, keys are hashed into partitions (``lane``) with interleaved sequence numbers, and each key
    reserves a range in its partition that is as long as its version range.
    """
    preceding_keys = (
        Window.partitionBy("lane")
        .orderBy(*MODEL_KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seq_ranges = (
        targets.groupBy(*MODEL_KEY)
        .agg(
            expr("bigint(min(model_version)) AS lowest"),
            expr("max(model_version) AS highest"),
        )
        .withColumn("lane", pmod(xxhash64(*MODEL_KEY), lit(_SEQ_LANES)))
        .withColumn("taken", F.sum(expr("highest - lowest + 1")).over(preceding_keys))
    )
    last_seq = alias_log.agg(expr("coalesce(max(seq), 0)")).scalar()
    seq_offset = expr(
        f"(coalesce(taken, 0) + model_version - lowest) * {_SEQ_LANES} + lane + 1"
    )
    updates = join_null_safe(targets.select(*VERSION_KEY), seq_ranges, MODEL_KEY)
    return updates.select(
        (last_seq + seq_offset).alias("seq"),
        *VERSION_KEY,
        lit(alias).alias("alias_name"),
    )


def with_previous_version(versions: DataFrame, metric: str) -> DataFrame:
    """Return runs whose key has an earlier version, with ``previous_version`` and the metric for both versions.

    The lag is computed within blocks of consecutive version numbers, and only each block's last version
    is carried forward, so no task sorts a key's entire history.
    """
    run_metrics = versions.select(
        *VERSION_KEY, "run_id", "trained_at", nan_to_null(metric)
    )
    version_metrics = (
        run_metrics.groupBy(*VERSION_KEY)
        .agg(
            struct(
                "model_version", expr(f"max_by({metric}, {_RECENCY_ORDER}) AS metric")
            ).alias("this")
        )
        .withColumn("block", expr(f"floor(model_version / {_VERSIONS_PER_BLOCK})"))
    )
    previous_block_last = (
        version_metrics.groupBy(*MODEL_KEY, "block")
        .agg(F.max("this").alias("handed_on"))
        .withColumn(
            "handed_on",
            lag("handed_on").over(Window.partitionBy(*MODEL_KEY).orderBy("block")),
        )
    )
    previous_in_block = lag("this").over(
        Window.partitionBy(*MODEL_KEY, "block").orderBy("model_version")
    )
    lagged = join_null_safe(version_metrics, previous_block_last, [*MODEL_KEY, "block"])
    lagged = lagged.withColumn(
        "previous", coalesce(previous_in_block, "handed_on")
    ).filter("previous IS NOT NULL")
    comparison_exprs = [
        "previous.model_version AS previous_version",
        metric,
        f"previous.metric AS previous_{metric}",
    ]
    return join_null_safe(run_metrics, lagged, VERSION_KEY).selectExpr(
        *VERSION_KEY, "run_id", *comparison_exprs
    )


def provider_weights(models: DataFrame, weights: str) -> DataFrame:
    """Return one row per model and provider, with ``weight``, ``weight_pct`` and ``weight_rank``.

    ``weights`` names an array column aligned with ``providers``. Percentages are relative to the sum of
    absolute weights, rounded to one decimal, and 0 if that sum is 0. Ties preserve provider order.
    Ranking is done within each row, so no shuffle is needed.
    """

    def build_weight_struct(weight: Column, index: Column) -> Column:
        percentage = coalesce(
            round_metric(try_divide(100 * F.abs(weight), "_total"), 1), lit(0.0)
        )
        return struct(
            percentage.alias("weight_pct"),
            (-index).alias("_priority"),
            col("providers")[index].alias("provider_id"),
            weight.alias("weight"),
        )

    ranked = posexplode(
        sort_array(transform(weights, build_weight_struct), asc=False)
    ).alias("_rank", "_share")
    return (
        models.withColumn(
            "_total",
            expr(f"aggregate({weights}, 0D, (total, weight) -> total + abs(weight))"),
        )
        .select(*models.columns, ranked)
        .selectExpr(*models.columns, "_share.*", "_rank + 1 AS weight_rank")
        .drop("_priority")
    )
