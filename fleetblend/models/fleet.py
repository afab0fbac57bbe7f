"""Fit and evaluate model types on every ready farm in a training set."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from fleetblend.functions.values import rounded_error_metrics, rmse, round_metric
from fleetblend.models import linear
from fleetblend.models.arrow import column
from fleetblend.models.catalog import get_learners
from fleetblend.models.learners import (
    BoostedTrees,
    FarmDataset,
    Learner,
    Model,
    split_into_blocks,
)
from fleetblend.models.scoring import apply_to_shards
from fleetblend.models.storage import ERRORS_SCHEMA, TREE_SHAPE_SCHEMA
from fleetblend.models.tasks import (
    FleetFitResult,
    fit_fleet,
    fit_fleets,
    get_rows_for_farms,
)
from fleetblend.operators.relational import union_all
from fleetblend.operators.training_set import TrainingSet
from fleetblend.settings import LINEAR
from fleetblend.sources.schemas import BIGINT, DOUBLE, FITTED_MODEL, struct
from fleetblend.sources.scratch import materialize

_STAGE_SUMS_SCHEMA = struct(asset_id=BIGINT, n_trees=BIGINT, fit=DOUBLE, test=DOUBLE)


class FitResults(NamedTuple):
    """One metrics row and one model row per ready farm and ``label``, stored separately because models can be large.

    ``errors`` holds the reported ``metrics``, with ``mae`` and ``rmse`` also as columns, or an error
    ``message`` if the farm failed. ``models`` holds the fitted model, or its small columns and storage address.
    ``parts`` holds the addresses of the trees referenced by large forests, or is None if there are none.
    """

    errors: DataFrame
    models: DataFrame
    parts: DataFrame | None

    @classmethod
    def union(cls, results: Iterable[FitResults]) -> FitResults:
        """Union the corresponding DataFrames of several results."""
        errors, models, parts = zip(*results)
        parts = [df for df in parts if df is not None]
        return cls(
            union_all(errors), union_all(models), union_all(parts) if parts else None
        )


def fit_and_test(
    training: TrainingSet, model_types: Sequence[str], keep_models: bool = True
) -> FitResults:
    """Fit each model type on the farms' training days and evaluate it on their test days, using its name as the label."""
    learners = get_learners(model_types, training.settings)
    results = (
        [fit_and_test_learners(training, learners, keep_models)] if learners else []
    )
    if LINEAR in model_types:
        results.append(_fit_and_test_linear(training))
    return FitResults.union(results)


def fit_and_test_learners(
    training: TrainingSet, learners: Mapping[str, Learner], keep_models: bool
) -> FitResults:
    """Like ``fit_and_test``, but for learners keyed by custom labels."""
    return FitResults.union(
        map(
            _to_fit_results,
            fit_fleets(training, list(learners.values()), keep_models),
            learners,
        )
    )


def importances(training: TrainingSet, learner: Learner) -> DataFrame:
    """Fit on all rows of each ready farm and return the feature importances as ``(asset_id, importances)``."""
    return fit_fleet(training.unsplit(), learner, keep_models=False).models.select(
        "asset_id", "importances"
    )


def loss_curves(training: TrainingSet, learner: BoostedTrees) -> DataFrame:
    """Return ``fit_rmse`` and ``test_rmse`` for each ready farm at each boosting stage ``n_trees``.

    A farm's curve is computed by the task that fits it. Only farms too large for one task have their trees
    stored and then applied to each shard of their rows.
    """

    def compute_staged_sse(model: Model, *splits: FarmDataset) -> list[np.ndarray]:
        sse = np.zeros((len(splits), len(model["trees"].sizes) + 1))
        for split_sse, split in zip(sse, splits):
            for block in split_into_blocks(
                np.arange(len(split.target)), model["trees"]
            ):
                errors = (
                    learner.stages(model, split.features[block]) - split.target[block]
                )
                split_sse += (errors**2 * split.weight[block]).sum(axis=1)
        return list(sse)

    def evaluate_shard(
        shard: pa.RecordBatch, stored_models: Iterator[Model]
    ) -> pa.RecordBatch:
        fields = FarmDataset.of(shard)[:4]
        is_test = column(shard, "is_test")
        splits = (
            FarmDataset(*(field[mask] for field in fields))
            for mask in (~is_test, is_test)
        )
        sse = compute_staged_sse(next(stored_models), *splits)
        n_trees = np.arange(len(sse[0]))
        asset_ids = np.full_like(n_trees, shard["asset_id"][0].as_py())
        return pa.record_batch([asset_ids, n_trees, *sse], _STAGE_SUMS_SCHEMA.names)

    models_df = fit_fleet(
        training, learner, keep_models=False, study=compute_staged_sse
    ).models
    counts_df = training.farms.select("asset_id", "n_fit", "n_test")
    large_farms_df = models_df.filter("figures IS NULL")
    small_farms_df = models_df.filter("figures IS NOT NULL").join(counts_df, "asset_id")
    small_farms_df = small_farms_df.selectExpr(
        *counts_df.columns, "figures[0] AS fit", "figures[1] AS test"
    )
    small_farms_df = small_farms_df.selectExpr(
        *counts_df.columns, "posexplode(arrays_zip(fit, test)) AS (n_trees, sums)"
    )
    curves = [small_farms_df.select(*counts_df.columns, "n_trees", "sums.*")]
    if n_large := large_farms_df.count():
        df = get_rows_for_farms(training, training.only(large_farms_df).farms, n_large)
        df = df.withColumn("key", xxhash64(*training.identity)).select(
            "asset_id", *FarmDataset.COLUMNS, "is_test"
        )
        sse_df = apply_to_shards(
            df,
            large_farms_df,
            None,
            ["asset_id"],
            evaluate_shard,
            _STAGE_SUMS_SCHEMA,
            training.settings.task_rows,
        )
        by_stage = sse_df.groupBy("asset_id", expr("int(n_trees) AS n_trees"))
        curves.append(
            by_stage.agg(expr("sum(fit) AS fit"), expr("sum(test) AS test")).join(
                counts_df, "asset_id"
            )
        )
    rmse_cols = (
        round_metric(expr(f"sqrt({split} / n_{split})")).alias(f"{split}_rmse")
        for split in ("fit", "test")
    )
    return union_all(curves).select(
        "asset_id", "n_trees", "n_fit", "n_test", *rmse_cols
    )


def _fit_and_test_linear(training: TrainingSet) -> FitResults:
    placeholder_cols = {"importances": array(), "trees": array(), "payload": lit(None)}
    summaries_df = linear.summarize_shards(
        training.rows_in_place().filter("NOT is_test"), in_place=True
    )
    fitted_df = materialize(
        linear.solve(summaries_df).drop(*linear.SUMMARY_SCHEMA.names)
    )
    models_df = fitted_df.withColumns(placeholder_cols)
    test_df = linear.with_residual(training.rows_in_place(fitted_df).filter("is_test"))
    baseline = rmse("power_real - fit_mean", "weight").alias("baseline_rmse")
    errors_df = test_df.groupBy("asset_id", "message").agg(
        *rounded_error_metrics("residual", "weight"), baseline
    )
    errors_df = errors_df.withColumns(
        {
            field.name: lit(None).cast(field.dataType)
            for field in (ERRORS_SCHEMA["metrics"], *TREE_SHAPE_SCHEMA)
        }
    )
    return _to_fit_results(
        FleetFitResult(
            errors_df,
            models_df.select("asset_id", *FITTED_MODEL.names, "payload"),
            None,
        ),
        LINEAR,
    )


def _to_fit_results(fitted: FleetFitResult, label: str) -> FitResults:
    default_metrics = create_map(
        lit("mae"), round_metric("mae"), lit("rmse"), round_metric("rmse")
    )
    errors_df = fitted.errors.withColumn(
        "metrics", when(isnull("message"), coalesce("metrics", default_metrics))
    )
    metric_cols = {name: col("metrics")[name] for name in ("mae", "rmse")} | {
        "baseline_rmse": round_metric("baseline_rmse")
    }
    tables = fitted._replace(errors=errors_df.withColumns(metric_cols))
    return FitResults(
        *(None if df is None else df.withColumn("label", lit(label)) for df in tables)
    )
