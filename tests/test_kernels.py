"""Test the numerical kernels that run inside tasks against brute-force references. No Spark session is needed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetblend.models import crowns
from fleetblend.models.bins import SAMPLE_PER_BIN, Bins
from fleetblend.models.bootstrap import binomial_draws, poisson_draws
from fleetblend.models.gangs import BarrierGroup
from fleetblend.models.learners import (
    BoostedTrees,
    FarmDataset,
    RandomForest,
    fit_forests,
)
from fleetblend.models.least_squares import LeastSquaresSummary
from fleetblend.models.storage import to_record_batches
from fleetblend.models.trees import Trees, best_splits
from fleetblend.operators.split import select_test_day_indices
from tests import brute_force
from tests.brute_force import rms

seeds = st.integers(0, 2**32 - 1)
hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def make_noisy_farm(seed: int, n_rows: int = 40, width: int = 3) -> FarmDataset:
    rng = np.random.default_rng(seed)
    target = rng.uniform(0, 1000, n_rows)
    features = (target[:, None] + rng.normal(0, 200, (n_rows, width))).round(-1)
    return FarmDataset(features, target, rng.integers(1, 4, n_rows), np.arange(n_rows))


def solve(features, target):
    features = np.array(features, float)
    return LeastSquaresSummary.of(
        np.arange(features.shape[1]),
        features,
        np.array(target, float),
        np.ones(len(target)),
    ).solve()


def test_holdout_days_match_known_values():
    assert select_test_day_indices(10, 0.2, 42) == {8, 1}
    assert select_test_day_indices(30, 0.2, 42) == {27, 15, 23, 17, 8, 9}


def test_holdout_days_match_reference_for_all_day_counts():
    for n_days in range(2, 400):
        assert select_test_day_indices(n_days, 0.2, 42) == set(
            brute_force.held_out(n_days)
        )


def test_negative_coefficient_triggers_refit_instead_of_clipping():
    fit = solve([(0, 0), (1, 0), (0, 1), (1, 1)], [5, 7, 2, 4])
    assert (fit.intercept, *fit.coefficients, fit.fit_rmse) == pytest.approx(
        (3.5, 2, 0, 1.5)
    )


def test_constant_feature_has_zero_coefficient():
    fit = solve([(0.1, x) for x in range(7)], [1, 3, 2, 5, 4, 7, 6])
    assert fit.coefficients[0] == 0


def test_least_squares_raises_on_overflow():
    with pytest.raises(ArithmeticError):
        solve([(1.7e308,), (-1.7e308,), (1.7e308,)], [1, 2, 3])


@hypothesis_settings
@given(
    seeds,
    st.integers(1, 40),
    st.sampled_from(["plain", "mean", "copy", "opposed", "outlier", "exact"]),
)
def test_least_squares_matches_best_subset_fit(seed, n_rows, case):
    features, target, *_ = make_noisy_farm(seed, n_rows, width=5)
    if case == "outlier":
        features[0, :3] *= 1000
    features[:, 4] = {
        "mean": features[:, :4].mean(axis=1),
        "copy": features[:, 0],
        "opposed": 1000 - features[:, 4],
        "exact": target / 2 - 5,
    }.get(case, features[:, 4])
    fit, (intercept, weights) = solve(features, target), brute_force.fit_best_blend(
        features, target
    )
    assert fit.coefficients.min() >= 0
    assert fit.fit_rmse == pytest.approx(
        rms(target - intercept - features @ weights), abs=1e-6
    )
    assert fit.fit_rmse == pytest.approx(
        rms(target - fit.intercept - features @ fit.coefficients), abs=1e-6
    )


@hypothesis_settings
@given(seeds)
def test_merged_summaries_with_different_providers_match_full_fit(seed):
    features, target, weight, *_ = make_noisy_farm(seed, 60, width=4)
    summaries = []
    for rows, providers in zip(
        np.split(np.arange(60), [2, 30]), ([1], [0, 1, 3], [1, 2])
    ):
        summaries.append(
            LeastSquaresSummary.of(
                np.array(providers),
                features[np.ix_(rows, providers)],
                target[rows],
                weight[rows],
            )
        )
        features[np.ix_(rows, np.setdiff1d(range(4), providers))] = np.nan
    merged = reduce(LeastSquaresSummary.merge, summaries).solve()
    intercept, weights = brute_force.fit_best_blend(
        brute_force.impute_missing(features).repeat(weight, axis=0),
        target.repeat(weight),
    )
    assert (merged.intercept, *merged.coefficients) == pytest.approx(
        (intercept, *weights), abs=1e-7
    )


@pytest.mark.parametrize(
    ("learner", "expected"),
    [
        (RandomForest(n_estimators=1, bootstrap=False), [0, 0, 10, 10]),
        (BoostedTrees(n_estimators=1), [4, 4, 6, 6]),
    ],
)
def test_single_tree_fits_step_function(learner, expected):
    step = np.array([0.0, 0.0, 1.0, 1.0])
    farm = FarmDataset(step[:, None], 10 * step, np.ones(4, int), np.arange(4))
    (model,) = learner.fit([farm])
    assert learner.predict(model, farm.features) == pytest.approx(expected)


@hypothesis_settings
@given(seeds, st.integers(1, 6), st.integers(1, 4))
def test_weighted_tree_matches_greedy_tree_on_repeated_rows(seed, depth, min_leaf):
    farm = make_noisy_farm(seed)
    learner = RandomForest(1, depth, min_leaf, bootstrap=False)
    features = farm.features.repeat(farm.weight, axis=0)
    target = farm.target.repeat(farm.weight)
    (model,) = learner.fit([farm])
    expected = brute_force.fit_predict_tree(features, target, depth, min_leaf=min_leaf)
    assert learner.predict(model, features) == pytest.approx(expected)


@hypothesis_settings
@given(seeds)
def test_boosting_matches_greedy_trees_on_residuals(seed):
    farm = make_noisy_farm(seed)
    learner = BoostedTrees(n_estimators=4, max_depth=3)
    features = farm.features.repeat(farm.weight, axis=0)
    target = farm.target.repeat(farm.weight)
    (model,) = learner.fit([farm])
    expected = np.full(len(target), target.mean())
    for stage in learner.stages(model, features):
        assert stage == pytest.approx(expected)
        expected = expected + 0.3 * brute_force.fit_predict_tree(
            features, target - expected, 3, l2=1.0
        )


@pytest.mark.parametrize(
    "learner", [RandomForest(n_estimators=20), BoostedTrees(n_estimators=20)]
)
def test_model_is_bit_identical_when_batched_with_other_farms(learner):
    farm = make_noisy_farm(1)
    other_farm = make_noisy_farm(2, 90)
    (standalone,) = learner.fit([farm])
    _, batched, _ = learner.fit(
        [
            other_farm._replace(target=other_farm.target * 1e3),
            farm,
            make_noisy_farm(3, 1),
        ]
    )
    assert standalone["trees"].to_arrow() == batched["trees"].to_arrow()
    assert list(standalone["importances"]) == list(batched["importances"])


@pytest.mark.parametrize("learner", [RandomForest(), BoostedTrees()])
def test_importances_favor_informative_features(learner):
    farm = make_noisy_farm(4, 200)
    farm.features[:, 0], farm.features[:, 1] = 7.0, farm.features[::-1, 1]
    informative, constant = learner.fit([farm, farm._replace(target=np.full(200, 0.1))])
    assert informative["importances"][0] == 0 and informative["importances"][2] > 0.6
    assert informative["importances"].sum() == pytest.approx(1)
    assert list(constant["importances"]) == [0, 0, 0]


def test_forest_splits_importance_between_identical_providers():
    farm = make_noisy_farm(5, 200, width=1)
    (model,) = RandomForest().fit([farm._replace(features=np.tile(farm.features, 2))])
    assert model["importances"] == pytest.approx([0.5, 0.5], abs=0.15)


def test_forest_predictions_stay_within_target_range():
    farm, learner = make_noisy_farm(6), RandomForest()
    farm.features[0] = 1e300
    (model,) = learner.fit([farm])
    predicted = learner.predict(
        model, np.vstack([farm.features, -farm.features, farm.features * 2])
    )
    assert farm.target.min() <= predicted.min() and predicted.max() <= farm.target.max()


@pytest.mark.parametrize("learner", [RandomForest(), BoostedTrees()])
def test_predictions_are_invariant_to_batch_size(learner):
    farm = make_noisy_farm(8)
    (model,) = learner.fit([farm])
    expected = np.tile(learner.predict(model, farm.features), 77)
    assert learner.predict(model, np.tile(farm.features, (77, 1))) == pytest.approx(
        expected
    )


def test_tree_serialization_round_trip():
    farm = make_noisy_farm(7)
    learner = RandomForest(n_estimators=5)
    (model,) = learner.fit([farm])
    serialized = model["trees"].to_arrow()
    expected = learner.predict(model, farm.features)
    assert list(
        learner.predict({"trees": Trees.from_arrow(serialized)}, farm.features)
    ) == list(expected)
    assert Trees.unpack(model["trees"].pack()).to_arrow() == serialized
    reference = brute_force.predict_with_stored_model(
        {"model_type": "random_forest", "trees": serialized.to_pylist()}, farm.features
    )
    assert reference == pytest.approx(expected)


def test_packed_forest_uses_under_three_bytes_per_node():
    (model,) = RandomForest().fit([make_noisy_farm(7, 200)])
    packed = model["trees"].pack()
    assert (
        len(packed) < 3 * model["trees"].sizes.sum()
        and Trees.unpack(packed).to_arrow() == model["trees"].to_arrow()
    )


def test_unpack_reads_legacy_uncompressed_trees():
    serialized = (
        np.array([0.5, 1, 2], "<f8").tobytes()
        + np.array([0, -1, -1, 1, -1, -1, 2, -1, -1, 3, 3], "<i4").tobytes()
    )
    assert Trees.unpack(serialized).outputs(np.array([[0.0], [1.0]])).tolist() == [
        [1, 2]
    ]


def test_splitting_on_bin_indices_matches_splitting_on_raw_values():
    values = np.sort(
        np.append(np.arange(-3_000, 3_000) / 2, [-1e300, -1e-9, -0.0, 1e-9, 1e300])
    )[:, None]
    bins = Bins.of(values, np.random.default_rng(0).permutation(len(values)), 64)
    (bin_indices,), (bin_edges,) = bins.numbers(values), bins.cuts
    assert ((values <= bin_edges) == (bin_indices[:, None] <= np.arange(64))).all()
    assert np.bincount(bin_indices).max() < 2 * len(values) / 64


def test_bins_from_shuffled_shard_samples_match_full_dataset():
    rng = np.random.default_rng(1)
    features = rng.exponential(size=(5_000, 2)).round(2)
    keys = rng.integers(-(2**63), 2**63, 5_000)
    shard_samples = [
        shard[keys[shard].argsort()[: 8 * SAMPLE_PER_BIN]]
        for shard in np.split(rng.permutation(5_000), 5)
    ]
    merged = rng.permutation(np.concatenate(shard_samples))
    assert (
        Bins.of(features[merged], keys[merged], 8).cuts
        == Bins.of(features, keys, 8).cuts
    ).all()


@pytest.mark.parametrize(
    "learner", [RandomForest(n_estimators=10), BoostedTrees(n_estimators=30)]
)
def test_recovers_step_function_in_narrow_range_of_large_values(learner):
    rng = np.random.default_rng(2)
    values = rng.uniform(100_000, 100_100, (6_000, 1))
    (model,) = learner.fit(
        [
            FarmDataset(
                values,
                500.0 * (values[:, 0] > 100_040),
                np.ones(6_000, int),
                np.arange(6_000),
            )
        ]
    )
    assert learner.predict(
        model, np.array([[100_039.0], [100_041.0]])
    ) == pytest.approx([0, 500], abs=1)


@pytest.mark.parametrize("cells_at_once", [1, 1 << 19])
@pytest.mark.parametrize("seed", range(8))
def test_histogram_tree_with_sibling_subtraction_matches_sort_based_tree(
    monkeypatch, seed, cells_at_once
):
    monkeypatch.setattr(crowns, "_CELLS_AT_ONCE", cells_at_once)
    farm = make_noisy_farm(seed, 150, 4)
    forest = RandomForest(1, bootstrap=False, max_features=seed % 4 + 1, max_bin=32)
    bins, scale = farm.frame(forest.max_bin)
    points = farm.binned(bins, scale)
    shards = map(points.take, np.split(np.arange(150), [0, 60]))
    samples = [
        crowns.Sample(
            shard.columns,
            shard.weight * [shard.units, 1 + 0 * shard.units],
            0 * shard.keys,
        )
        for shard in shards
    ]
    histogram_fit = crowns.grow_crown(
        lambda: samples,
        lambda sums: sums,
        bins.cuts.shape,
        forest.rules(4),
        forest.salts([0]),
    )
    (tree, (gain,)), test_points = forest.grow_trees(
        points, range(1)
    ), np.random.default_rng(0).integers(0, 32, (5_000, 4))
    assert (
        histogram_fit.tree.outputs(test_points) == tree.outputs(test_points)
    ).all() and histogram_fit.gain == pytest.approx(gain)


def test_large_barrier_group_allreduces_and_retains_only_last_messages(tmp_path):
    def run_worker(rank: int) -> list:
        group = BarrierGroup(tmp_path.as_uri(), rank, 20)
        return [group.add_up(np.array([[rank], [step]])).tolist() for step in range(4)]

    with ThreadPoolExecutor(20) as pool:
        assert (
            list(pool.map(run_worker, range(20)))
            == [[[[190], [20 * step]] for step in range(4)]] * 20
        )
    assert len(list(tmp_path.iterdir())) == 20


def get_features_by_tree(model) -> list[set]:
    return [
        {node["feature"] for node in tree} - {-1}
        for tree in model["trees"].to_arrow().to_pylist()
    ]


def test_features_are_sampled_per_boosted_tree_and_per_forest_split():
    farm = make_noisy_farm(9, 200, width=5)
    farm.features[:, 0] = farm.target
    (boosted,) = BoostedTrees(40, colsample_bytree=0.5).fit([farm])
    (forest,) = RandomForest(400, max_features=2).fit([farm])
    assert (
        max(map(len, get_features_by_tree(boosted))) == 2
        and len(set().union(*get_features_by_tree(boosted))) == 5
    )
    root_features = forest["trees"].feature[
        forest["trees"].sizes.cumsum() - forest["trees"].sizes
    ]
    assert (
        np.mean(root_features == 0) == pytest.approx(2 / 5, abs=0.07)
        and min(map(len, get_features_by_tree(forest))) == 5
    )


@pytest.mark.parametrize(
    ("wanted", "count"),
    [(None, 9), (1.0, 9), (1, 1), (0.5, 4), (0.01, 1), ("sqrt", 3), ("log2", 3)],
)
def test_max_features_rounds_down_with_minimum_of_one(wanted, count):
    assert RandomForest(max_features=wanted).rules(9).n_features == count


@hypothesis_settings
@given(seeds)
def test_subsampled_tree_matches_greedy_tree_on_sampled_rows(seed):
    farm = make_noisy_farm(seed)
    learner = BoostedTrees(
        n_estimators=3, max_depth=3, subsample=0.6, random_state=seed
    )
    (model,) = learner.fit([farm])
    stages = learner.stages(model, farm.features)
    for tree_index, counts in enumerate(
        binomial_draws(farm.keys, farm.weight, range(3), seed, 0.6)
    ):
        residual = (farm.target - stages[tree_index]).repeat(counts)
        expected = 0.3 * brute_force.fit_predict_tree(
            farm.features.repeat(counts, axis=0), residual, 3, l2=1.0
        )
        assert (stages[tree_index + 1] - stages[tree_index]).repeat(
            counts
        ) == pytest.approx(expected, abs=1e-6)


def test_empty_subsample_leaves_predictions_unchanged():
    farm = make_noisy_farm(1, 3)
    learner = BoostedTrees(n_estimators=5, subsample=1e-9, reg_lambda=0)
    (model,) = learner.fit([farm])
    assert learner.predict(model, farm.features) == pytest.approx(
        [np.average(farm.target, weights=farm.weight)] * 3
    )


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(5, bootstrap=False, max_features=1),
        BoostedTrees(5, subsample=0.8),
        BoostedTrees(5, colsample_bytree=0.4),
    ],
)
def test_random_state_controls_sampling(learner):
    first, same_seed, other_seed = (
        next(replace(learner, random_state=seed).fit([make_noisy_farm(0)]))
        for seed in (7, 7, 8)
    )
    assert (
        first["trees"].pack() == same_seed["trees"].pack() != other_seed["trees"].pack()
    )


@pytest.mark.parametrize(
    ("learner", "params"),
    [
        (RandomForest, {"max_features": 1.5}),
        (RandomForest, {"max_features": "all"}),
        (BoostedTrees, {"subsample": 0}),
    ],
)
def test_rejects_invalid_hyperparameters(learner, params):
    with pytest.raises(ValueError, match=next(iter(params))):
        learner(**params)


@pytest.mark.parametrize("weight", [1, 3, 10**9])
def test_duplicate_rows_are_subsampled_independently(weight):
    draws = binomial_draws(
        np.arange(20_000), np.full(20_000, weight), range(3), 42, 0.8
    )
    assert (draws.mean(), draws.var()) == pytest.approx(
        (0.8 * weight, 0.16 * weight), rel=0.03
    )
    assert draws.max() <= weight


@pytest.mark.parametrize("weight", [1, 3, 10**9])
def test_bootstrap_draws_are_poisson_and_independent(weight):
    keys = np.arange(20_000)
    draws = poisson_draws(keys, np.full(len(keys), weight), range(3), seed=42)
    assert (draws.mean(), draws.var()) == pytest.approx((weight, weight), rel=0.03)
    assert np.abs(np.corrcoef(draws) - np.eye(3)).max() < 0.03
    assert (
        poisson_draws(keys[5:9], np.full(4, weight), [2], seed=42) == draws[2, 5:9]
    ).all()


@pytest.fixture
def searched(monkeypatch):
    """Record the number of features and sorted points in each split search."""
    shapes = []

    def spy_best_splits(sizes, node_ids, values, *args):
        shapes.append(values.shape)
        return best_splits(sizes, node_ids, values, *args)

    monkeypatch.setattr("fleetblend.models.trees.best_splits", spy_best_splits)
    return shapes


def test_boosted_tree_searches_only_sampled_features(searched):
    (model,) = BoostedTrees(20, colsample_bytree=0.5).fit([make_noisy_farm(1, width=6)])
    assert {n_features for n_features, _ in searched} == {3} and (
        model["importances"] > 0
    ).all()


@pytest.mark.parametrize(
    "learner",
    [RandomForest(2, max_bin=64), RandomForest(2, 6, 3, max_features=0.5, max_bin=64)],
)
def test_large_fit_avoids_full_sort_and_produces_same_trees(
    learner, searched, monkeypatch
):
    farm = make_noisy_farm(3, 20_000, 8)
    (staged,) = learner.fit([farm])
    assert max(n_points for _, n_points in searched) < 7_000
    monkeypatch.setattr("fleetblend.models.learners.SORTED_POINTS", 20_000)
    (fully_sorted,) = learner.fit([farm])
    assert list(staged["trees"].sizes) == list(fully_sorted["trees"].sizes)
    assert (
        staged["trees"].outputs(farm.features + 3)
        == fully_sorted["trees"].outputs(farm.features + 3)
    ).all()
    assert staged["importances"] == pytest.approx(
        fully_sorted["importances"], abs=1e-12
    )


def test_small_models_share_a_batch_and_large_ones_do_not():
    payloads = [bytes(2 * 1024**2)] * 2 + [b"%d" % i for i in range(300)]
    batches = list(
        to_record_batches(
            ({"payload": payload} for payload in payloads),
            pa.schema({"payload": pa.binary()}),
        )
    )
    assert list(map(len, batches)) == [1, 1, 256, 44]
    assert pa.concat_batches(batches)["payload"].to_pylist() == payloads


@pytest.mark.parametrize(
    "params",
    [{}, {"min_child_weight": 3, "reg_lambda": 0.1}, {"colsample_bytree": 0.7}],
)
def test_boosting_with_few_duplicates_skips_weight_sums_and_produces_same_trees(
    monkeypatch, params
):
    farms = [
        make_noisy_farm(seed, 100)._replace(weight=1 + (np.arange(100) % 9 == 0))
        for seed in (1, 2)
    ]
    learner = BoostedTrees(10, **params)
    is_weighted = []

    def spy_best_splits(
        sizes, node_ids, values, order, weighted_targets, weights, *args
    ):
        is_weighted.append(weights is not None)
        return best_splits(
            sizes, node_ids, values, order, weighted_targets, weights, *args
        )

    monkeypatch.setattr("fleetblend.models.trees.best_splits", spy_best_splits)
    unweighted_trees = [model["trees"].pack() for model in learner.fit(farms)]
    assert set(is_weighted) == {False}
    monkeypatch.setattr("fleetblend.models.learners._FEW_COPIES", 0)
    assert [
        model["trees"].pack() for model in learner.fit(farms)
    ] == unweighted_trees and is_weighted[-1]


def test_trees_reject_input_with_missing_feature():
    (model,) = RandomForest(3).fit([farm := make_noisy_farm(1)])
    with pytest.raises(IndexError, match="not there"):
        model["trees"].outputs(farm.features[:, :2])


@pytest.mark.parametrize(
    "forests",
    [
        [RandomForest(10), RandomForest(15, 3), RandomForest(4, 5), RandomForest(10)],
        [RandomForest(6, 2, max_features=2), RandomForest(3, max_features=2)],
        [RandomForest(3, max_features=1), RandomForest(3, max_features=1.0)],
        [RandomForest(3), RandomForest(3, random_state=1)],
    ],
)
def test_batched_forests_are_bit_identical_to_standalone_fits(forests):
    farm = make_noisy_farm(2, 200)
    for forest, batched in zip(forests, fit_forests(forests, farm), strict=True):
        (standalone,) = forest.fit([farm])
        assert batched["trees"].pack() == standalone["trees"].pack()
        assert list(batched["importances"]) == list(standalone["importances"])


def test_batching_shallow_forest_with_deep_forest_adds_no_split_searches(searched):
    fit_forests([RandomForest(10)], make_noisy_farm(2, 200))
    baseline_searches = list(searched)
    fit_forests([RandomForest(10), RandomForest(10, 4)], make_noisy_farm(2, 200))
    assert searched == 2 * baseline_searches
