"""Test that distributed training of large farms produces the same trees as single-task training."""

from __future__ import annotations

import random
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark import TaskContext

from fleetblend.jobs.predict import predict
from fleetblend.jobs.train import train
from fleetblend.models import fleet, large_farms, scoring
from fleetblend.models.gangs import gang_slots
from fleetblend.models.learners import BoostedTrees, RandomForest
from fleetblend.models.plugins import EqualBlend, PluginLearner, SkillBlend
from fleetblend.models.storage import with_nodes, with_trees
from fleetblend.models.tasks import fit_fleet
from fleetblend.models.trees import LEAF, LINK, Trees
from fleetblend.operators.relational import union_all
from fleetblend.plans.scenario import DEFAULT
from fleetblend.settings import BOOSTED, FOREST, Settings
from fleetblend.sources import addresses
from fleetblend.sources.scratch import materialize
from tests import odd_fleet
from tests.compare import assert_same_rows, get_physical_plan, to_records
from tests.measure import measured
from tests.odd_fleet import LARGE, PLAIN, START, at

# TINY_TASKS is small enough that even the largest farm's test split exceeds the per-task row limit.
TINY_TASKS, HUGE_TASKS = 110, 10**9


def to_nested_tuples(tree: list[dict], parts: dict, node_index: int = 0):
    """Convert a stored tree to nested tuples, resolving all subtree links."""
    node = tree[node_index]
    if node["feature"] == LINK:
        return to_nested_tuples(parts[node["left_child"]][node["right_child"]], parts)
    if node["feature"] == LEAF:
        return node["leaf_value"]
    children = (
        to_nested_tuples(tree, parts, node[child])
        for child in ("left_child", "right_child")
    )
    return node["feature"], node["threshold"], *children


def depth(tree) -> int:
    return 1 + max(map(depth, tree[2:])) if isinstance(tree, tuple) else 0


def unpack_trees(part: dict) -> list[list[dict]]:
    return Trees.unpack(part["nodes"]).to_arrow().to_pylist()


def train_and_predict(
    spark,
    input_dir: str,
    output_dir: Path,
    model_type: str,
    params: dict,
    task_rows: int,
):
    settings = Settings(task_rows=task_rows).with_params(model_type, **params)
    scenario = replace(
        DEFAULT, settings=settings, output=str(output_dir / str(task_rows))
    )
    client = scenario.client(spark, input_dir, copy_models=True)
    outcomes = train(client, model_type, as_of=START)
    registry, parts = client.registry(model_type), {}
    for row in to_records(registry.parts) if registry.parts is not None else ():
        parts.setdefault(row["run_id"], {})[row["part"]] = unpack_trees(row)
    versions_df = registry.versions.filter("run_name IS NOT NULL")
    trees = {
        row["asset_id"]: (
            row["intercept"],
            [to_nested_tuples(tree, parts.get(row["run_id"])) for tree in row["trees"]],
        )
        for row in to_records(versions_df)
    }
    tables = (
        outcomes,
        versions_df.select("asset_id", "importances"),
        predict(client, model_type, start=START).predictions,
    )
    return trees, parts, tables


def assert_invariant_to_task_size(
    spark, input_dir: str, output_dir: Path, model_type: str, params: dict
) -> None:
    runs = (
        train_and_predict(spark, input_dir, output_dir, model_type, params, size)
        for size in (TINY_TASKS, HUGE_TASKS)
    )
    (distributed_trees, parts, tables), (
        single_task_trees,
        single_task_parts,
        expected_tables,
    ) = runs
    assert (
        distributed_trees == single_task_trees
        and depth(single_task_trees[LARGE][1][0]) >= 3
    )
    assert not single_task_parts and bool(parts) == (model_type == FOREST)
    assert all(
        sum(map(len, trees)) < 2 * TINY_TASKS
        for run_parts in parts.values()
        for trees in run_parts.values()
    )
    for actual, expected in zip(tables, expected_tables):
        assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def dominant_farm(spark, tmp_path_factory):
    """Return a factory for a 14,000-row, single-farm training set with a given per-task row limit."""
    rng = random.Random(0)
    forecasts = []
    readings = []
    for step in range(14_000):
        time, power = at(minutes=-15 * step), rng.uniform(0, 5_000)
        readings.append((1, time, power))
        forecasts += [
            (1, time, time, provider, power + rng.gauss(0, 300)) for provider in (1, 2)
        ]
    tables = {
        "asset": [(1, 1)],
        "asset_type": [(1, "Wind farm")],
        "farm_data_power_real": readings,
    }
    input_dir = odd_fleet.write_tables(
        tmp_path_factory.mktemp("dominant"), power_forecast_data=forecasts, **tables
    )
    training = DEFAULT.training_set(spark, input_dir)
    return lambda task_rows: replace(training, settings=Settings(task_rows=task_rows))


@pytest.mark.parametrize(
    ("model_type", "params"),
    [
        (FOREST, {"n_estimators": 5}),
        (
            FOREST,
            {
                "n_estimators": 2,
                "max_depth": 3,
                "min_samples_leaf": 9,
                "bootstrap": False,
            },
        ),
        (BOOSTED, {"n_estimators": 3, "max_depth": 5}),
    ],
)
def test_trees_and_predictions_are_invariant_to_task_size(
    spark, odd_dir, tmp_path, model_type, params
):
    assert_invariant_to_task_size(spark, odd_dir, tmp_path, model_type, params)


@pytest.mark.parametrize(
    ("model_type", "params"),
    [
        (FOREST, {"n_estimators": 3, "max_features": 0.5, "max_bin": 16}),
        (
            BOOSTED,
            {
                "n_estimators": 4,
                "max_depth": None,
                "subsample": 0.7,
                "colsample_bytree": 0.5,
                "max_bin": 16,
            },
        ),
    ],
)
def test_sampled_trees_are_invariant_to_task_size_with_oversized_blocks_and_parts(
    spark, odd_dir, tmp_path, monkeypatch, model_type, params
):
    monkeypatch.setattr(large_farms, "HELD_PER_SORTED", 1)
    monkeypatch.setattr(
        large_farms, "gang_slots", lambda session: min(gang_slots(session), 4)
    )
    monkeypatch.setattr(scoring, "SECTION_PARTS", 4)
    assert_invariant_to_task_size(spark, odd_dir, tmp_path, model_type, params)


def test_trees_are_invariant_to_task_size_with_spark_only_storage(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(addresses, "tasks_can_open", lambda *_: False)
    assert_invariant_to_task_size(spark, odd_dir, tmp_path, FOREST, {"n_estimators": 2})


def test_large_farm_forest_is_deep_and_trained_across_tasks(dominant_farm):
    errors, models, parts = fit_fleet(
        dominant_farm(40_000), RandomForest(n_estimators=8), keep_models=True
    )
    (model,) = to_records(with_trees(models, "asset_id"))
    trees_by_part = {
        row["part"]: unpack_trees(row)
        for row in to_records(with_nodes(parts, "asset_id"))
    }
    assert sorted(map(len, trees_by_part.values())) == [2, 3, 3]
    assert parts.select("stored_file").distinct().count() == 3
    assert (
        min(depth(to_nested_tuples(tree, trees_by_part)) for tree in model["trees"])
        > 10
    )
    assert errors.first().rmse < 300


@pytest.mark.parametrize("task_rows", [12_000, 3_000])
def test_shuffle_size_is_independent_of_tree_count_and_scoring_does_not_shuffle_trees(
    spark, dominant_farm, task_rows
):
    training = dominant_farm(task_rows)
    shuffle_bytes = []
    for n_trees in (2, 24):
        with measured(spark) as metrics:
            errors, models, parts = fit_fleet(
                training, forest := RandomForest(n_trees), keep_models=True
            )
            errors.collect()
        shuffle_bytes.append(metrics["shuffle_bytes"])
    assert 0 < shuffle_bytes[1] < 1.1 * shuffle_bytes[0]

    features_df = materialize(training.rows.select("asset_id", "features").limit(100))
    with measured(spark) as metrics:
        scored_df = scoring.apply_models(
            features_df, models, parts, "asset_id", lambda _: forest, task_rows
        )
        assert len(scored_df.collect()) == 100
    stored_bytes = (
        with_nodes(parts, "asset_id").selectExpr("sum(length(nodes))").first()[0]
    )
    assert metrics[
        "shuffle_bytes"
    ] < stored_bytes / 100 and "nodes" not in get_physical_plan(scored_df)


def test_large_farm_boosting_job_count_is_independent_of_tree_count_and_depth(
    spark, dominant_farm
):
    job_counts = []
    for learner in (BoostedTrees(1, max_depth=1), BoostedTrees(100, max_depth=6)):
        with measured(spark) as metrics:
            rmse = (
                fit_fleet(dominant_farm(3_000), learner, keep_models=True)
                .errors.first()
                .rmse
            )
        job_counts.append(metrics["jobs"])
    assert job_counts[1] <= job_counts[0] + 2 < 40 and rmse < 300


def test_barrier_stage_retries_after_task_failure_and_produces_same_trees(
    dominant_farm, tmp_path
):
    failure_marker = tmp_path / "lost"

    @dataclass(frozen=True)
    class FailOnceBoostedTrees(BoostedTrees):
        def draws(self, points, tree_indices):
            if (
                tree_indices == [3]
                and TaskContext.get().partitionId() == 1
                and not failure_marker.exists()
            ):
                failure_marker.touch()
                raise ConnectionError("a failure that is made up for the test")
            return super().draws(points, tree_indices)

    retried_models = fit_fleet(
        dominant_farm(3_000), FailOnceBoostedTrees(6), keep_models=True
    ).models
    single_task_models = fit_fleet(
        dominant_farm(HUGE_TASKS), BoostedTrees(6), keep_models=True
    ).models
    (actual,), (expected,) = (
        to_records(with_trees(models, "asset_id"))
        for models in (retried_models, single_task_models)
    )
    assert failure_marker.exists() and actual["intercept"] == expected["intercept"]
    assert [to_nested_tuples(tree, {}) for tree in actual["trees"]] == [
        to_nested_tuples(tree, {}) for tree in expected["trees"]
    ]


def test_sharded_fit_of_mergeable_regressor_matches_single_task_fit(
    spark, odd_dir, tmp_path
):
    class ShardRecordingBlend(EqualBlend):
        def fit(self, features, target):
            (
                tmp_path / f"shard-{TaskContext.get().taskAttemptId()}-{target.sum()}"
            ).write_text(str(len(set(target))))
            return super().fit(features, target)

    def run(regressor, task_rows: int):
        settings = Settings(task_rows=task_rows).with_regressor(
            "equal_blend", regressor
        )
        scenario = replace(
            DEFAULT, settings=settings, output=str(tmp_path / str(task_rows))
        )
        client = scenario.client(spark, odd_dir, copy_models=True)
        outcomes = train(client, "equal_blend", [LARGE], START).drop("run_id")
        return outcomes, predict(client, "equal_blend", [LARGE], START).predictions

    for actual, expected in zip(
        run(ShardRecordingBlend, TINY_TASKS), run(EqualBlend, HUGE_TASKS)
    ):
        assert_same_rows(actual, expected)
    shard_files = list(tmp_path.glob("shard-*"))
    assert len({path.name.split("-")[1] for path in shard_files}) > 1
    assert max(int(path.read_text()) for path in shard_files) < 1.5 * TINY_TASKS


def test_merge_failure_is_isolated_to_affected_farm(
    spark, odd_dir, odd_farms, scenario
):
    class FailingMergeBlend(EqualBlend):
        def merge(self, other):
            raise ArithmeticError("no way")

    settings = Settings(task_rows=len(odd_farms[PLAIN].target)).with_regressor(
        "equal_blend", FailingMergeBlend
    )
    client = replace(scenario, settings=settings).client(
        spark, odd_dir, copy_models=True
    )
    outcomes = train(client, "equal_blend", [PLAIN, LARGE], START).select(
        "asset_id", "accepted", "message"
    )
    assert sorted(map(tuple, outcomes.collect())) == [
        (PLAIN, True, None),
        (LARGE, False, "ArithmeticError: no way"),
    ]


def test_regressor_with_custom_metrics_is_fitted_and_evaluated_in_shards(dominant_farm):
    class ShardSizeCheckingBlend(SkillBlend):
        def fit(self, features, target):
            assert len(target) < 1_200
            return super().fit(features, target)

        def predict(self, features):
            assert len(features) < 1_200
            return super().predict(features)

    sharded = fit_fleet(
        dominant_farm(1_000),
        PluginLearner(ShardSizeCheckingBlend, {}),
        keep_models=True,
    )
    unsharded = fit_fleet(
        dominant_farm(HUGE_TASKS), PluginLearner(SkillBlend, {}), keep_models=True
    )
    assert unsharded.errors.first().metrics["r2"] > 0.9
    assert_same_rows(sharded.errors, unsharded.errors)
    assert sharded.models.first().importances == pytest.approx(
        unsharded.models.first().importances, rel=1e-12, abs=0
    )


def test_metric_aggregation_failure_is_reported_in_farm_message(dominant_farm):
    class FailingMetricsBlend(SkillBlend):
        def tally(self, features, target):
            raise ArithmeticError("no way")

    (row,) = to_records(
        fit_fleet(
            dominant_farm(1_000),
            PluginLearner(FailingMetricsBlend, {}),
            keep_models=True,
        ).errors
    )
    assert (row["metrics"], row["message"]) == (None, "ArithmeticError: no way")


def test_multiple_learners_share_one_shuffle(spark, dominant_farm):
    learners = {
        "boosted": BoostedTrees(2),
        "forest": RandomForest(2),
        "stumps": BoostedTrees(2, 1),
    }
    shuffle_bytes = []
    for subset in ({"boosted": learners["boosted"]}, learners):
        with measured(spark) as metrics:
            errors = fleet.fit_and_test_learners(
                dominant_farm(HUGE_TASKS), subset, keep_models=False
            ).errors
            assert len(errors.collect()) == len(subset)
        shuffle_bytes.append(metrics["shuffle_bytes"])
    assert 0 < shuffle_bytes[1] < 1.2 * shuffle_bytes[0]


def test_batched_learners_that_shard_different_farms_match_standalone_errors(
    spark, odd_dir
):
    training = DEFAULT.training_set(spark, odd_dir)
    learners = {
        "a": RandomForest(1),
        "b": RandomForest(4, 2),
        "c": BoostedTrees(2),
        "d": BoostedTrees(3, 2),
    }
    batched = fleet.fit_and_test_learners(
        replace(training, settings=Settings(task_rows=TINY_TASKS)), learners, False
    )
    standalone_errors = (
        fleet.fit_and_test_learners(training, {label: learners[label]}, False).errors
        for label in learners
    )
    columns = [
        "asset_id",
        "label",
        "mae",
        "rmse",
        "baseline_rmse",
        "n_trees",
        "tree_features",
    ]
    assert_same_rows(
        batched.errors.select(*columns), union_all(standalone_errors).select(*columns)
    )


@pytest.mark.parametrize("task_rows", [20_000, 3_000])
def test_large_farm_importances_are_computed_without_writing_trees(
    spark, dominant_farm, task_rows
):
    training = dominant_farm(task_rows)
    forest = RandomForest(24)
    with measured(spark) as importance_metrics:
        importances_df = fleet.importances(training, forest)
    with measured(spark) as fit_metrics:
        models_df = fit_fleet(training.unsplit(), forest, keep_models=True).models
    assert_same_rows(importances_df, models_df.select(*importances_df.columns))
    assert 0 < importance_metrics["bytes_written"] < fit_metrics["bytes_written"] / 3


def test_loss_curve_adds_no_shuffle_and_is_invariant_to_sharding(spark, dominant_farm):
    with measured(spark) as fit_metrics:
        fit_fleet(
            dominant_farm(HUGE_TASKS), learner := BoostedTrees(5), keep_models=False
        )
    with measured(spark) as curve_metrics:
        curve_df = materialize(fleet.loss_curves(dominant_farm(HUGE_TASKS), learner))
    assert (
        0 < curve_metrics["shuffle_bytes"] < 1.1 * fit_metrics["shuffle_bytes"]
        and curve_df.count() == 6
    )
    assert_same_rows(fleet.loss_curves(dominant_farm(3_000), learner), curve_df)
