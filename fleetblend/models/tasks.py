"""Distributed model training in Python tasks. Farm size affects where the work runs, never the result.

Most farms are fitted and evaluated in a single task, so their models need not be written out. Tree models too
expensive for one task are delegated to ``large_farms``; such forests are stored in *parts* that their trees link
to. A user-defined regressor is fitted in shards if it supports merging, and on the whole farm otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, chain, repeat
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fleetblend.functions.values import mae, rmse
from fleetblend.models import large_farms
from fleetblend.models.arrow import (
    column,
    retain_freed_memory,
    combine_batches,
    iter_sorted_groups,
)
from fleetblend.models.learners import (
    BATCH_POINTS,
    FarmDataset,
    Learner,
    Model,
    RandomForest,
    format_error,
    fit_forests,
)
from fleetblend.models.plugins import PluginLearner
from fleetblend.models.scoring import apply_models, apply_to_shards
from fleetblend.models.storage import (
    ERRORS_SCHEMA,
    FITS_SCHEMA,
    LARGE_MODEL_COLUMNS,
    TREE_SHAPE_SCHEMA,
    to_record_batch,
    to_record_batches,
)
from fleetblend.operators.farms import of_assets
from fleetblend.operators.relational import shard_count, union_all
from fleetblend.operators.training_set import TrainingSet
from fleetblend.sources.addresses import with_row_address
from fleetblend.sources.schemas import DOUBLE_MATRIX, DOUBLES, INT, struct
from fleetblend.sources.scratch import materialize

_FITS_ARROW_SCHEMA = to_arrow_schema(FITS_SCHEMA)
_WHOLE_FARM_PART = -1

# ``learner`` is an index into the list of learners that are fitted together.
_TASK_RESULTS_SCHEMA = struct(FITS_SCHEMA, learner=INT, figures=DOUBLE_MATRIX)

# A farm's *role* for a learner: the task that receives its rows fits and evaluates it, only fits it, or skips it
# because it is fitted by other tasks.
_TESTED, _FITTED, _LEFT = range(3)

# Fitting costs far more per row than Spark assumes when it coalesces small partitions.
_MIN_ROWS_PER_TASK = 4_000

# Broadcast limits: this many farm profiles take about 10 MB, and this many IDs take less.
_MAX_BROADCAST_FARMS = 20_000
_MAX_BROADCAST_IDS = 100_000

# Callback that computes rows of statistics for a model from its farm's training and test data.
ModelAnalysis = Callable[[Model, FarmDataset, FarmDataset], list[np.ndarray]]


class FleetFitResult(NamedTuple):
    """Unrounded ``errors`` and fitted ``models``, each with one row per farm, plus any forest ``parts``.

    Large columns of ``models`` and ``parts`` are referenced by row address; see ``models.storage``.
    """

    errors: DataFrame
    models: DataFrame
    parts: DataFrame | None


def fit_fleet(
    training_set: TrainingSet,
    learner: Learner,
    keep_models: bool,
    study: ModelAnalysis | None = None,
) -> FleetFitResult:
    """Fit a model on each ready farm's training rows and evaluate it on the test rows.

    Set ``keep_models`` to retain trees and payloads. If ``study`` is given, its output goes in the models'
    ``figures`` column. If a farm's rows were not all in one task, that column is null and the model is kept instead.
    """
    return fit_fleets(training_set, [learner], keep_models, study)[0]


def fit_fleets(
    training_set: TrainingSet,
    learners: Sequence[Learner],
    keep_models: bool,
    study: ModelAnalysis | None = None,
) -> list[FleetFitResult]:
    """Like ``fit_fleet``, for several learners. Tree learners share the row preparation and the shuffle."""
    has_plugin = any(isinstance(learner, PluginLearner) for learner in learners)
    if not learners or (has_plugin and len(learners) > 1):
        return [
            fit_fleet(training_set, learner, keep_models, study) for learner in learners
        ]
    task_rows = training_set.settings.task_rows
    farms = training_set.ready_farms()
    roles = {
        f"role_{index}": _assign_task_role(learner, task_rows)
        for index, learner in enumerate(learners)
    }
    is_fitted_in_task = reduce(or_, (role != _LEFT for role in roles.values()))
    is_evaluated_in_task = reduce(or_, (role == _TESTED for role in roles.values()))
    is_deferred = reduce(or_, (role != _TESTED for role in roles.values()))
    aggregations = {
        "n_points": F.sum(when(is_fitted_in_task, col("n_pairs"))),
        "n_sent": count_if(is_fitted_in_task),
        "n_apart": count_if(is_deferred),
        "n_divided": F.array(
            *(
                count_if(_needs_multiple_tasks(learner, task_rows))
                for learner in learners
            )
        ),
        "n_untested": F.array(
            *(
                count_if((role != _TESTED) & (col("n_test") > 0))
                for role in roles.values()
            )
        ),
    }
    workload_stats = (
        farms.groupBy(*_workload_class())
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .collect()
    )
    multi_task_learners, deferred_eval_learners = (
        {
            index
            for row in workload_stats
            for index, count in enumerate(row[name])
            if count
        }
        for name in ("n_divided", "n_untested")
    )

    routing_columns = {"key": xxhash64(*training_set.identity), **roles}
    df = _prune_training_set(
        training_set,
        farms.where(is_fitted_in_task),
        sum(row.n_sent for row in workload_stats),
    ).sharded_rows()
    df = df.withColumns(routing_columns)
    is_sharded = _needs_multiple_tasks(learners[0], task_rows) & lit(has_plugin)
    shard_id = when(
        is_sharded, pmod("key", shard_count("n_fit_pairs", task_rows))
    ).otherwise(_WHOLE_FARM_PART)
    sort_keys = [*training_set.identity] if has_plugin else []
    columns = dict.fromkeys(
        [
            "asset_id",
            *FarmDataset.COLUMNS,
            "is_test",
            *roles,
            *sort_keys,
            *(sort_keys and ["providers"]),
        ]
    )
    n_tasks, task_id = _assign_tasks(
        df.sparkSession,
        {row[:2]: row.n_points for row in workload_stats if row.n_points},
        task_rows,
    )
    input_df = (
        df.where(is_fitted_in_task & (is_evaluated_in_task | ~col("is_test")))
        .withColumn("part", shard_id)
        .withColumn("task", task_id)
    )
    partitioned_df = input_df.select(*columns, "part", "task").repartitionById(
        n_tasks, "task"
    )
    partitioned_df = partitioned_df.sortWithinPartitions("asset_id", "part", *sort_keys)
    outputs = [
        partitioned_df.mapInArrow(
            _FitTask(learners, keep_models, study).fit_partition, _TASK_RESULTS_SCHEMA
        )
    ]

    deferred_df = get_rows_for_farms(
        training_set,
        farms.where(is_deferred),
        sum(row.n_apart for row in workload_stats),
    ).withColumns(routing_columns)
    if len(multi_task_learners) > 1:
        deferred_df = materialize(deferred_df.drop("forecasts", "providers"))
    for index in [] if has_plugin else sorted(multi_task_learners):
        is_multi_task = _needs_multiple_tasks(learners[index], task_rows)
        train_df = deferred_df.where(is_multi_task & ~col("is_test"))
        keep_parts = keep_models or index in deferred_eval_learners
        large_farm_fits = large_farms.fit_large_farms(
            train_df, farms.where(is_multi_task), learners[index], task_rows, keep_parts
        )
        outputs.insert(-1, large_farm_fits.withColumn("learner", lit(index)))

    fits = materialize(
        union_all(outputs) if study else union_all(outputs).drop("figures")
    )
    results = []
    for index, (learner, role) in enumerate(zip(learners, roles)):
        fit_result = _assemble_models(
            fits.where(col("learner") == index),
            farms,
            learner,
            index in multi_task_learners,
        )
        if index in deferred_eval_learners:
            test_df = deferred_df.where(col("is_test") & (col(role) != _TESTED))
            results.append(
                _evaluate_separately(test_df, fit_result, learner, task_rows)
            )
        else:
            results.append(
                fit_result if keep_models else fit_result._replace(parts=None)
            )
    return results


def get_rows_for_farms(
    training_set: TrainingSet, farms: DataFrame, n_farms: int
) -> DataFrame:
    """Return the rows for the given farm profiles, broadcasting the profiles if ``n_farms`` is small enough.

    Spark cannot tell when there are few of them, and would otherwise shuffle the whole fleet's rows.
    """
    return replace(
        training_set,
        farms=broadcast(farms) if n_farms <= _MAX_BROADCAST_FARMS else farms,
    ).rows


def _prune_training_set(
    training_set: TrainingSet, farms: DataFrame, n_farms: int
) -> TrainingSet:
    """Filter the training pairs to ``farms`` before the shuffle, if there are few enough IDs to broadcast."""
    if n_farms > _MAX_BROADCAST_IDS:
        return training_set
    return replace(
        training_set,
        pairs=of_assets(training_set.pairs, broadcast(farms.select("asset_id"))),
    )


def _assemble_models(
    fits: DataFrame, farms: DataFrame, learner: Learner, has_multi_task_farms: bool
) -> FleetFitResult:
    """Combine one learner's task outputs into one model per farm."""
    results, parts = [fits], None
    if has_multi_task_farms and isinstance(learner, PluginLearner):
        results.append(
            materialize(_merge_shards(fits.where("part IS NOT NULL"), farms, learner))
        )
    elif has_multi_task_farms and isinstance(learner, RandomForest):
        results.append(materialize(large_farms.assemble_forests(fits, learner)))
        parts = with_row_address(
            fits.where("part IS NOT NULL").select("asset_id", "part", "nodes"),
            LARGE_MODEL_COLUMNS,
        )
    complete_fits = [
        result.where("part IS NULL AND first_tree IS NULL") for result in results
    ]
    model_columns = (
        "asset_id",
        "intercept",
        "importances",
        "nodes",
        "payload",
        "message",
        "figures",
    )
    model_dfs = (
        df.select(*(name for name in model_columns if name in df.columns))
        for df in complete_fits
    )
    models = (
        union_all(with_row_address(df, LARGE_MODEL_COLUMNS) for df in model_dfs)
        .where("message IS NULL")
        .drop("message")
    )
    errors = union_all(
        df.select("asset_id", *ERRORS_SCHEMA.names, *TREE_SHAPE_SCHEMA.names)
        for df in complete_fits
    )
    return FleetFitResult(
        errors, models.withColumn("coefficients", F.array().cast(DOUBLES)), parts
    )


def _assign_task_role(learner: Learner, task_rows: int) -> Column:
    if isinstance(learner, PluginLearner):
        return when(_needs_multiple_tasks(learner, task_rows), _FITTED).otherwise(
            _TESTED
        )
    has_large_test_set = col("n_pairs") - col("n_fit_pairs") > task_rows
    return (
        when(_needs_multiple_tasks(learner, task_rows), _LEFT)
        .when(has_large_test_set, _FITTED)
        .otherwise(_TESTED)
    )


def _needs_multiple_tasks(learner: Learner, task_rows: int) -> Column:
    """Return a predicate for farms that need more than one task to fit."""
    if isinstance(learner, PluginLearner) and not learner.can_merge:
        return lit(False)
    is_large = col("n_fit_pairs") > task_rows
    if isinstance(learner, RandomForest):
        return is_large | (large_farms.trees_per_part(task_rows) < learner.n_estimators)
    return is_large


def _workload_class() -> tuple[Column, Column]:
    """Return the columns that classify a farm's workload: whether it is slow to fit, and its feature count."""
    return col("n_pairs") >= _MIN_ROWS_PER_TASK, size("providers")


def _assign_tasks(
    spark: SparkSession, row_counts: Mapping[tuple[bool, int], int], task_rows: int
) -> tuple[int, Column]:
    """Return the number of tasks and an expression for each row's task ID.

    Farms with the same feature count are fitted together, so each workload class is allocated tasks in proportion
    to its estimated cost. Slow classes are scheduled first.
    """
    total_rows = sum(row_counts.values())
    task_id = lit(0)
    max_parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    n_tasks = max(
        min(total_rows // _MIN_ROWS_PER_TASK, max_parallelism), total_rows // task_rows
    )
    costs = {
        workload: n * (workload[1] + 2)
        for workload, n in sorted(row_counts.items(), reverse=True)
    }
    task_counts, (is_slow, n_features) = [
        max(round(n_tasks * cost / sum(costs.values())), 1) for cost in costs.values()
    ], _workload_class()
    for workload, offset, count in zip(
        costs, accumulate(task_counts, initial=0), task_counts
    ):
        workload_task_id = offset + pmod(F.hash("asset_id") + col("part"), count).cast(
            "int"
        )
        task_id = when(
            (is_slow == workload[0]) & (n_features == workload[1]), workload_task_id
        ).otherwise(task_id)
    return max(sum(task_counts), 1), task_id


def _merge_shards(
    shards: DataFrame, farms: DataFrame, learner: PluginLearner
) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for farm_key, farm_batches in iter_sorted_groups(batches, ["asset_id"]):
            models = (row for batch in farm_batches for row in batch.to_pylist())
            first_model = next(models)
            yield to_record_batch(
                farm_key
                | learner.merge(chain([first_model], models), first_model["providers"]),
                _FITS_ARROW_SCHEMA,
            )

    shards = shards.join(farms, "asset_id").select(
        "asset_id", "part", "payload", "message", "providers"
    )
    return (
        shards.repartition("asset_id")
        .sortWithinPartitions("asset_id", "part")
        .mapInArrow(merge_partition, FITS_SCHEMA)
    )


def _evaluate_separately(
    test_df: DataFrame, fit_result: FleetFitResult, learner: Learner, task_rows: int
) -> FleetFitResult:
    """Fill in the test metrics for farms that were not evaluated in the task that fitted them."""
    test_df = materialize(test_df.select("asset_id", *FarmDataset.COLUMNS, "fit_mean"))
    baseline = rmse("fit_mean - power_real", "weight").alias("baseline_rmse")
    if isinstance(learner, PluginLearner) and learner.can_tally:
        custom_metrics_df = _compute_custom_metrics(
            test_df, fit_result.models, learner, task_rows
        )
        metrics_df = (
            test_df.groupBy("asset_id")
            .agg(baseline)
            .join(custom_metrics_df, "asset_id", "left")
        )
    else:
        scored_df = apply_models(
            test_df,
            fit_result.models,
            fit_result.parts,
            "asset_id",
            lambda _: learner,
            task_rows,
        )
        metrics_df = scored_df.groupBy("asset_id").agg(
            mae("forecast_value - power_real", "weight").alias("mae"),
            rmse("forecast_value - power_real", "weight").alias("rmse"),
            baseline,
            F.min("message").alias("message"),
        )
    metric_columns = metrics_df.drop("asset_id").columns
    metrics_df = metrics_df.select("asset_id", F.struct(*metric_columns).alias("apart"))
    merged_columns = {name: coalesce(name, f"apart.{name}") for name in metric_columns}
    return fit_result._replace(
        errors=fit_result.errors.join(metrics_df, "asset_id", "left")
        .withColumns(merged_columns)
        .drop("apart")
    )


def _compute_custom_metrics(
    test_df: DataFrame, models: DataFrame, learner: PluginLearner, task_rows: int
) -> DataFrame:
    """Return each farm's ``metrics``, or an error ``message``, by merging the accumulators of its test shards."""

    def aggregate_shard(
        shard: pa.RecordBatch, artifacts: Iterator[Model]
    ) -> pa.RecordBatch:
        shard_key = {
            "asset_id": shard["asset_id"][0].as_py(),
            "part": shard["shard"][0].as_py(),
        }
        return to_record_batch(
            shard_key | learner.tally(next(artifacts), FarmDataset.of(shard)),
            _FITS_ARROW_SCHEMA,
        )

    def merge_accumulators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for farm_key, farm_batches in iter_sorted_groups(batches, ["asset_id"]):
            yield to_record_batch(
                farm_key
                | learner.report(
                    row for batch in farm_batches for row in batch.to_pylist()
                ),
                _FITS_ARROW_SCHEMA,
            )

    accumulators_df = apply_to_shards(
        test_df, models, None, ["asset_id"], aggregate_shard, FITS_SCHEMA, task_rows
    )
    metrics_df = (
        accumulators_df.repartition("asset_id")
        .sortWithinPartitions("asset_id", "part")
        .mapInArrow(merge_accumulators, FITS_SCHEMA)
    )
    return metrics_df.select("asset_id", "metrics", "message")


class _FarmShard(NamedTuple):
    """Training and test data for a whole farm or one of its shards."""

    identity: dict
    fitting: FarmDataset
    test: FarmDataset
    roles: list[int]


@dataclass(frozen=True)
class _FitTask:
    learners: Sequence[Learner]
    keep_models: bool
    study: ModelAnalysis | None

    def fit_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fit a partition of farms that have the same feature count. Each farm's rows must be contiguous."""
        retain_freed_memory()
        farms = (
            _read_farm(combine_batches(farm_batches))
            for _, farm_batches in iter_sorted_groups(batches, ["asset_id", "part"])
        )
        return to_record_batches(
            self._fit(farms), to_arrow_schema(_TASK_RESULTS_SCHEMA)
        )

    def _fit(self, farms: Iterable[_FarmShard]) -> Iterator[dict]:
        for index, farm, model in chain.from_iterable(
            map(self._models, _batch_farms(farms))
        ):
            is_evaluated_in_task = farm.roles[index] == _TESTED
            can_evaluate = is_evaluated_in_task and len(farm.test.target)
            metrics = (
                self._test(self.learners[index], model, farm.fitting, farm.test)
                if can_evaluate
                else {}
            )
            cleared_artifacts = (
                {"trees": None, "payload": None}
                if is_evaluated_in_task and not self.keep_models
                else {}
            )
            analysis = (
                {"figures": self.study(model, farm.fitting, farm.test)}
                if is_evaluated_in_task and self.study
                else {}
            )
            yield farm.identity | model | metrics | analysis | cleared_artifacts | {
                "learner": index
            }

    def _models(
        self, farms: list[_FarmShard]
    ) -> Iterator[tuple[int, _FarmShard, Model]]:
        forest_indices = [
            index
            for index, learner in enumerate(self.learners)
            if isinstance(learner, RandomForest)
        ]
        for farm in farms:
            indices_to_fit = [
                index for index in forest_indices if farm.roles[index] != _LEFT
            ]
            yield from zip(
                indices_to_fit,
                repeat(farm),
                fit_forests(
                    [self.learners[index] for index in indices_to_fit], farm.fitting
                ),
            )
        for index, learner in enumerate(self.learners):
            if index not in forest_indices and (
                farms_to_fit := [farm for farm in farms if farm.roles[index] != _LEFT]
            ):
                yield from zip(
                    repeat(index),
                    farms_to_fit,
                    learner.fit([farm.fitting for farm in farms_to_fit]),
                )

    @staticmethod
    def _test(
        learner: Learner, model: Model, train: FarmDataset, test: FarmDataset
    ) -> dict:
        baseline_residuals = test.target - np.average(
            train.target, weights=train.weight
        )
        baseline = {
            "baseline_rmse": np.average(baseline_residuals**2, weights=test.weight)
            ** 0.5
        }
        try:
            return (
                baseline
                if "message" in model
                else baseline | learner.evaluate(model, test)
            )
        except learner.farm_errors as error:
            return baseline | {"message": format_error(error)}


def _read_farm(batch: pa.RecordBatch) -> _FarmShard:
    arrays = FarmDataset.of(batch)[:4]
    is_test = column(batch, "is_test")
    metadata_columns = {"asset_id", "part", "providers"}.intersection(
        batch.schema.names
    )
    metadata = {name: batch[name][0].as_py() for name in metadata_columns}
    splits = (
        FarmDataset(*(array[mask] for array in arrays), metadata.get("providers", ()))
        for mask in (~is_test, is_test)
    )
    shard_key = {
        "asset_id": metadata["asset_id"],
        "part": None if metadata["part"] == _WHOLE_FARM_PART else metadata["part"],
    }
    return _FarmShard(
        shard_key,
        *splits,
        [
            batch[name][0].as_py()
            for name in batch.schema.names
            if name.startswith("role_")
        ],
    )


def _batch_farms(farms: Iterable[_FarmShard]) -> Iterator[list[_FarmShard]]:
    """Group consecutive farms into batches of about ``BATCH_POINTS`` training rows."""
    batch, n_rows = [], 0
    for farm in farms:
        batch.append(farm)
        n_rows += len(farm.fitting.target)
        if n_rows >= BATCH_POINTS:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch
