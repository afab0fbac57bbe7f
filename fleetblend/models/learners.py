"""Learners that are fitted inside Spark tasks.

Trees are trained the same way for every farm, so that statistics sum exactly across any
partitioning of its rows: features are quantile-binned, targets are quantized to integer multiples
of a small unit, and all random sampling is hash-based.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa

from fleetblend.models.arrow import column, column_to_matrix
from fleetblend.models.bins import MAX_BINS, BinnedPoints, Bins, TargetScale
from fleetblend.models.bootstrap import binomial_draws, poisson_draws, tree_salts
from fleetblend.models.crowns import grow_large_tree
from fleetblend.models.trees import (
    GrowthResult,
    Points,
    SplitRules,
    Trees,
    grow,
    grow_to_depths,
)

# Approximate batch sizes for training (points) and prediction (tree outputs),
# chosen to keep the arrays in the CPU cache.
BATCH_POINTS = 8_000
_BLOCK_OUTPUTS = 100_000

# Above this point count, the upper levels of a forest's trees are grown from histograms.
SORTED_POINTS = 16_000

# Up to this ratio of rows to points, expanding duplicate rows is faster than summing weights.
_FEW_COPIES = 1.2

_NAMED_COUNTS = {"sqrt": math.sqrt, "log2": math.log2, None: float}

# A fitted model keyed by model store column name, or only a ``message`` explaining why there is no model.
Model = dict[str, Any]


class FarmDataset(NamedTuple):
    """One farm's rows as *points*: deduplicated rows, each with an occurrence count (weight) and a hash key."""

    features: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    keys: np.ndarray
    providers: Sequence[int] = ()

    COLUMNS = ("features", "power_real", "weight", "key")

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> FarmDataset:
        """Build a dataset from the ``COLUMNS`` of a record batch."""
        return cls(
            column_to_matrix(batch, "features"),
            *(column(batch, name) for name in cls.COLUMNS[1:]),
        )

    def frame(self, max_bin: int) -> tuple[Bins, TargetScale]:
        """Compute the feature bins and target scale. The dataset must contain all of the farm's training rows."""
        scale = TargetScale(
            self.target.min(), self.target.max(), int(self.weight.sum())
        )
        return Bins.of(self.features, self.keys, max_bin), scale

    def binned(self, bins: Bins, scale: TargetScale) -> BinnedPoints:
        """Bin the features and quantize the target for tree training."""
        return BinnedPoints(
            self.keys,
            self.weight,
            scale.in_units(self.target),
            bins.numbers(self.features),
        )


class Learner(ABC):
    """Base class that defines how a model type is fitted, applied and stored."""

    # Exceptions from ``predict`` that fail only the affected farm. Any other exception fails the task, which Spark retries.
    farm_errors: ClassVar[tuple[type[Exception], ...]] = ()

    @abstractmethod
    def fit(self, farms: Sequence[FarmDataset]) -> Iterator[Model]:
        """Fit one model per farm. All farms must have the same number of features."""

    @abstractmethod
    def predict(self, model: Model, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""

    def evaluate(self, model: Model, test_data: FarmDataset) -> dict:
        """Return the unrounded ``mae`` and ``rmse`` on a farm's full test set, or model-specific ``metrics``."""
        errors = np.abs(self.predict(model, test_data.features) - test_data.target)
        mae, mse = (
            np.average(errors**exponent, weights=test_data.weight)
            for exponent in (1, 2)
        )
        return {"mae": mae, "rmse": mse**0.5}


class TreeLearner(Learner):
    """Base class for random forests and boosted trees. ``max_bin`` is the maximum number of bins per feature."""

    n_estimators: int
    max_depth: int | None
    random_state: int
    max_bin: int

    def __post_init__(self) -> None:
        if self.n_estimators < 1 or (self.max_depth is not None and self.max_depth < 1):
            raise ValueError("n_estimators and max_depth must be at least 1")
        if not 2 <= self.max_bin <= MAX_BINS or not isinstance(self.random_state, int):
            raise ValueError(
                f"max_bin must lie from 2 to {MAX_BINS}, and random_state must be a whole number"
            )

    @abstractmethod
    def rules(self, n_features: int) -> SplitRules:
        """Return the split rules for a dataset with ``n_features`` features."""

    @abstractmethod
    def draws(self, points: BinnedPoints, tree_ids: Sequence[int]) -> np.ndarray:
        """Return each point's sample count for the given trees, with one row per tree."""

    def salts(self, tree_ids: Sequence[int]) -> np.ndarray:
        """Return the hash salts that seed feature sampling for the given trees."""
        return tree_salts(tree_ids, self.random_state)


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    """Random forest that averages trees grown on bootstrap samples (Breiman, 2001).

    ``max_features`` sets how many features are sampled per split: a count, a fraction, ``"sqrt"``, ``"log2"``,
    or ``None`` for all.
    """

    n_estimators: int = 100
    max_depth: int | None = None
    min_samples_leaf: int = 1
    bootstrap: bool = True
    random_state: int = 0
    max_features: int | float | str | None = None
    max_bin: int = 1024

    def __post_init__(self) -> None:
        super().__post_init__()
        max_features = self.max_features
        if not (
            max_features >= 1
            if isinstance(max_features, int)
            else max_features in _NAMED_COUNTS or _is_fraction(max_features)
        ):
            raise ValueError(
                "max_features must be a positive count, a share up to 1.0, 'sqrt', 'log2' or None"
            )

    def rules(self, n_features: int) -> SplitRules:
        if self.max_features in _NAMED_COUNTS:
            n_sampled = _NAMED_COUNTS[self.max_features](n_features)
        else:
            n_sampled = (
                self.max_features
                if isinstance(self.max_features, int)
                else self.max_features * n_features
            )
        return SplitRules(
            self.max_depth or math.inf,
            self.min_samples_leaf,
            0.0,
            max(int(n_sampled), 1),
            per_split=True,
        )

    def fit(self, farms: Sequence[FarmDataset]) -> Iterator[Model]:
        for farm in farms:
            bins_and_scale = farm.frame(self.max_bin)
            trees, gains = self.grow_trees(
                farm.binned(*bins_and_scale), range(self.n_estimators)
            )
            yield self.as_model(self.in_power(trees, *bins_and_scale), gains)

    def predict(self, model: Model, features: np.ndarray) -> np.ndarray:
        block_outputs = map(
            model["trees"].outputs, split_into_blocks(features, model["trees"])
        )
        return np.concatenate(
            [
                np.clip(outputs.mean(axis=0), outputs.min(axis=0), outputs.max(axis=0))
                for outputs in block_outputs
            ]
        )

    def draws(self, points: BinnedPoints, tree_ids: Sequence[int]) -> np.ndarray:
        if not self.bootstrap:
            return np.tile(points.weight, (len(tree_ids), 1))
        return poisson_draws(points.keys, points.weight, tree_ids, self.random_state)

    def grow_trees(
        self, farm: BinnedPoints, tree_ids: range, depth: int = 0
    ) -> tuple[Trees, np.ndarray]:
        """Grow the given trees and return them with their per-feature gains.

        If ``farm`` holds the points of a single node at ``depth``, grow the subtrees rooted at that node.
        """
        if len(farm.keys) > SORTED_POINTS:
            trees, gains = zip(
                *(self._large_tree(farm, tree_id, depth) for tree_id in tree_ids)
            )
            return Trees.concat(trees), np.array(gains)
        return _concat_growth_results(
            [
                result
                for (result,) in self._batches(
                    farm, tree_ids, [self.max_depth or math.inf], depth
                )
            ]
        )

    def _batches(
        self,
        farm: BinnedPoints,
        tree_ids: range,
        max_depths: list[float],
        depth: int = 0,
    ) -> Iterator[list[GrowthResult]]:
        """Grow the given trees in batches, yielding each batch's results at every depth in ``max_depths`` (ascending)."""
        # Each batch has a fixed overhead per tree level, so size the batches evenly to avoid a small remainder.
        n_batches = math.ceil(len(tree_ids) * len(farm.keys) / (3 * BATCH_POINTS))
        order = farm.columns.argsort(kind="stable")
        batch_size = math.ceil(len(tree_ids) / n_batches)
        for batch_tree_ids in (
            tree_ids[start : start + batch_size]
            for start in range(0, len(tree_ids), batch_size)
        ):
            draws = self.draws(farm, batch_tree_ids)
            draws[~draws.any(axis=1)] = farm.weight
            is_sampled = draws > 0
            point_idx, sample_idx = (
                np.nonzero(is_sampled)[1],
                is_sampled.cumsum().reshape(is_sampled.shape) - 1,
            )
            sample_order = np.array(
                [
                    sample_idx.take(sort_idx, 1).compress(
                        is_sampled.take(sort_idx, 1).ravel()
                    )
                    for sort_idx in order
                ]
            )
            columns = farm.columns.take(point_idx, axis=1)
            points = Points(
                is_sampled.sum(axis=1),
                columns,
                sample_order,
                draws[is_sampled],
                self.salts(batch_tree_ids),
            )
            yield list(
                grow_to_depths(
                    points,
                    farm.units[point_idx],
                    self.rules(len(order)),
                    max_depths,
                    depth,
                )
            )

    def _large_tree(
        self, farm: BinnedPoints, tree_id: int, depth: int
    ) -> tuple[Trees, np.ndarray]:
        (draws,), rules = self.draws(farm, [tree_id]), self.rules(len(farm.columns))
        sample = (
            farm._replace(weight=draws).take(np.flatnonzero(draws))
            if draws.any()
            else farm
        )
        subtree_rules = rules._replace(max_depth=rules.max_depth - depth)
        return grow_large_tree(
            sample.columns,
            sample.units,
            sample.weight,
            subtree_rules,
            self.salts([tree_id]),
        )

    def in_power(self, trees: Trees, bins: Bins, scale: TargetScale) -> Trees:
        """Convert trees from bin indices and quantized units to power values, clipping leaves to the target range."""
        leaf_value = np.clip(trees.leaf_value * scale.unit, scale.lowest, scale.highest)
        return bins.in_values(trees._replace(leaf_value=leaf_value))

    def as_model(self, trees: Trees, gains: np.ndarray) -> Model:
        """Build a model from trees already converted to power values and their per-feature gains."""
        importances = _normalize_to_fractions(
            _normalize_to_fractions(gains).sum(axis=0)
        )
        return {
            "intercept": 0.0,
            "trees": trees,
            "importances": importances,
            **_tree_shape_stats(gains > 0),
        }


@dataclass(frozen=True)
class BoostedTrees(TreeLearner):
    """Gradient boosting on squared error with an L2 penalty on leaves (Chen and Guestrin, 2016).

    Each tree samples rows with probability ``subsample`` and uses a ``colsample_bytree`` fraction of the features.
    """

    n_estimators: int = 100
    max_depth: int | None = 6
    learning_rate: float = 0.3
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    random_state: int = 0
    max_bin: int = 256

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 < self.learning_rate <= 2 or self.reg_lambda < 0:
            raise ValueError(
                "learning_rate must be positive and at most 2, and reg_lambda must not be negative"
            )
        if not (_is_fraction(self.subsample) and _is_fraction(self.colsample_bytree)):
            raise ValueError(
                "subsample and colsample_bytree must be positive and at most 1"
            )

    def rules(self, n_features: int) -> SplitRules:
        n_sampled = max(int(self.colsample_bytree * n_features), 1)
        return SplitRules(
            self.max_depth or math.inf,
            self.min_child_weight,
            self.reg_lambda,
            n_sampled,
            per_split=False,
        )

    def fit(self, farms: Sequence[FarmDataset]) -> Iterator[Model]:
        """Fit one model per farm. Boosting rounds are sequential, so each round is vectorized across farms."""
        encodings = [farm.frame(self.max_bin) for farm in farms]
        binned = [farm.binned(*encoding) for farm, encoding in zip(farms, encodings)]
        n_rows = sum(scale.n_rows for _, scale in encodings)
        n_points = sum(len(farm.keys) for farm in farms)
        if self.subsample == 1 and n_rows <= _FEW_COPIES * n_points:
            binned = [farm_points.row_by_row() for farm_points in binned]
        all_points = BinnedPoints.concat(binned)
        sizes = np.array([len(farm_points.keys) for farm_points in binned])
        order = np.hstack(
            [farm_points.columns.argsort(kind="stable") for farm_points in binned]
        )
        order += (sizes.cumsum() - sizes).repeat(sizes)
        means = [
            round(int(farm_points.weight @ farm_points.units) / scale.n_rows)
            for farm_points, (_, scale) in zip(binned, encodings)
        ]
        residual = all_points.units - np.repeat(means, sizes)
        stages, gain, n_splits = [], 0.0, 0.0
        for tree_id, salt in enumerate(self.salts(range(self.n_estimators))):
            points = Points(
                sizes,
                all_points.columns,
                order,
                self.draws(all_points, [tree_id])[0],
                salt.repeat(len(farms)),
            )
            result = (grow if self.subsample == 1 else _grow_on_sampled_points)(
                points, residual, self.rules(len(order))
            )
            residual -= self.steps(result.fitted)
            stages.append(result.trees)
            gain = gain + result.gain
            n_splits = n_splits + result.n_splits
        trees = Trees.concat(stages)
        for farm_idx, (mean, encoding) in enumerate(zip(means, encodings)):
            farm_trees = trees.take(np.arange(farm_idx, len(trees.sizes), len(farms)))
            yield self.as_model(
                mean, farm_trees, *encoding, gain[farm_idx], n_splits[farm_idx]
            )

    def predict(self, model: Model, features: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                self.stages(model, block)[-1].copy()
                for block in split_into_blocks(features, model["trees"])
            ]
        )

    def stages(self, model: Model, features: np.ndarray) -> np.ndarray:
        """Return staged predictions, where row ``i`` uses the first ``i`` trees, starting from 0."""
        baseline = np.full((1, len(features)), model["intercept"])
        return np.vstack([baseline, model["trees"].outputs(features)]).cumsum(axis=0)

    def draws(self, points: BinnedPoints, tree_ids: Sequence[int]) -> np.ndarray:
        if self.subsample == 1:
            return np.tile(points.weight, (len(tree_ids), 1))
        return binomial_draws(
            points.keys, points.weight, tree_ids, self.random_state, self.subsample
        )

    def steps(self, leaf_values: np.ndarray) -> np.ndarray:
        """Return prediction updates: leaf values scaled by the learning rate and rounded to integer units."""
        return np.rint(self.learning_rate * leaf_values).astype(np.int64)

    def as_model(
        self,
        mean: int,
        trees: Trees,
        bins: Bins,
        scale: TargetScale,
        gain: np.ndarray,
        n_splits: np.ndarray,
    ) -> Model:
        """Build a model from the quantized mean, the binned trees, and the total gain and split count per feature."""
        decoded_trees = bins.in_values(
            trees._replace(leaf_value=self.steps(trees.leaf_value) * scale.unit)
        )
        is_used = np.zeros((len(trees.sizes), len(gain)), bool)
        is_split = trees.feature >= 0
        is_used[
            np.arange(len(is_used)).repeat(trees.sizes)[is_split],
            trees.feature[is_split],
        ] = True
        importances = _normalize_to_fractions(gain / n_splits.clip(1))
        return {
            "intercept": mean * scale.unit,
            "trees": decoded_trees,
            "importances": importances,
            **_tree_shape_stats(is_used),
        }


def fit_forests(forests: Sequence[RandomForest], farm: FarmDataset) -> list[Model]:
    """Fit each forest on one farm. If the forests differ only in tree count and depth, each tree is grown once and reused."""
    base_forests = {
        replace(forest, n_estimators=1, max_depth=None) for forest in forests
    }
    feature_counts = {
        forest.rules(farm.features.shape[1]).n_features for forest in forests
    }
    if (
        len(forests) < 2
        or len(base_forests) > 1
        or len(feature_counts) > 1
        or len(farm.keys) > SORTED_POINTS
    ):
        return [model for forest in forests for model in forest.fit([farm])]
    (base_forest,), results_by_forest = base_forests, [[] for _ in forests]
    points = farm.binned(*(bins_and_scale := farm.frame(base_forest.max_bin)))
    for start, end in pairwise(
        sorted({0, *(forest.n_estimators for forest in forests)})
    ):
        active = [
            (results, forest.max_depth or math.inf)
            for results, forest in zip(results_by_forest, forests)
            if forest.n_estimators >= end
        ]
        depths = sorted({depth for _, depth in active})
        for results_by_depth in base_forest._batches(points, range(start, end), depths):
            for results, depth in active:
                results.append(results_by_depth[depths.index(depth)])
    return [
        base_forest.as_model(base_forest.in_power(trees, *bins_and_scale), gains)
        for trees, gains in map(_concat_growth_results, results_by_forest)
    ]


def format_error(error: Exception) -> str:
    """Format an exception as the ``message`` of a failed farm."""
    return f"{type(error).__name__}: {error}"


def split_into_blocks(rows: np.ndarray | pa.RecordBatch, trees: Trees) -> list:
    """Split rows into blocks small enough to score with all trees at once."""
    block_size = max(_BLOCK_OUTPUTS // len(trees.sizes), 1)
    return [
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    ]


def _grow_on_sampled_points(
    points: Points, target: np.ndarray, rules: SplitRules
) -> GrowthResult:
    """Like ``grow``, but zero-weight points are excluded from training and still receive a fitted value."""
    offsets = points.sizes.cumsum() - points.sizes
    is_sampled = points.weight > 0
    # Keep one zero-weight point for a tree with an empty sample, which yields a single leaf with value 0.
    is_sampled[offsets] |= ~np.logical_or.reduceat(is_sampled, offsets)
    order = (
        (is_sampled.cumsum() - 1)
        .take(points.order[is_sampled.take(points.order)])
        .reshape(len(points.order), -1)
    )
    sizes = np.add.reduceat(is_sampled, offsets, dtype=np.intp)
    columns = points.columns.compress(is_sampled, axis=1)
    result = grow(
        Points(sizes, columns, order, points.weight[is_sampled], points.salts),
        target[is_sampled],
        rules,
    )
    trees = result.trees
    unsampled_idx = np.flatnonzero(~is_sampled)
    fitted = np.empty(len(is_sampled))
    roots = (trees.sizes.cumsum() - trees.sizes).repeat(points.sizes - sizes)
    fitted[is_sampled] = result.fitted
    fitted[unsampled_idx] = trees.leaf_value.take(
        trees.descend(roots, points.columns.take(unsampled_idx, axis=1))
    )
    return result._replace(fitted=fitted)


def _concat_growth_results(results: Sequence[GrowthResult]) -> tuple[Trees, np.ndarray]:
    return Trees.concat([result.trees for result in results]), np.vstack(
        [result.gain for result in results]
    )


def _tree_shape_stats(is_used: np.ndarray) -> dict:
    """Return the tree count and the maximum number of features per tree, given a tree-by-feature usage mask."""
    return {"n_trees": len(is_used), "tree_features": int(is_used.sum(axis=1).max())}


def _is_fraction(value: Any) -> bool:
    return isinstance(value, int | float) and 0 < value <= 1


def _normalize_to_fractions(values: np.ndarray) -> np.ndarray:
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)
