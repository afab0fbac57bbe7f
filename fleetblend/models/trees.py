"""Array-based regression trees: the NumPy kernel that each Spark task runs on its training samples.

Many trees are grown together, level by level, so each level takes only a few vectorised operations
regardless of how small the individual trees are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetblend.models.bootstrap import sample_feature_mask, mix64

# Sentinel values for ``feature``: a leaf, or a link to tree ``right_child`` in model part ``left_child``.
LEAF, LINK = -1, -2

# A split's gain must exceed this fraction of its node's score; anything less is rounding noise.
_MIN_GAIN = 1e-13

# Avoids division by zero on the empty side of a split, and is too small to affect any other weight.
_EPSILON = 1e-30

# Features are searched in batches of about this many values, so the arrays stay in the CPU cache.
_VALUES_IN_CACHE = 30_000

# Above this average node size, per-node operations are faster than per-element ones.
_LONG_RUN = 12

# Footer size of serialised trees: the lengths of the seven arrays, followed by a zero.
_TAIL_BYTES = 32

_SIDES = np.array([[0], [1]], np.int8)


class Trees(NamedTuple):
    """The nodes of several trees, stored contiguously by tree. Child indices are local to each tree."""

    sizes: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def concat(cls, parts: Sequence[Trees]) -> Trees:
        """Concatenate the trees of all parts."""
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def from_arrow(cls, trees: pa.ListArray) -> Trees:
        """Load one model's ``trees`` from an Arrow array."""
        nodes = trees.flatten()
        fields = (
            nodes.field(name).to_numpy(zero_copy_only=False) for name in cls._fields[1:]
        )
        feature, threshold, left, right, value = fields
        left, right = (
            np.where(feature == LEAF, LEAF, child).astype(np.int32)
            for child in (left, right)
        )
        return cls(
            trees.value_lengths().to_numpy(), feature, threshold, left, right, value
        )

    @classmethod
    def links_to(cls, part: int, n_trees: int) -> Trees:
        """Create single-node trees that each link to the tree with the same index in ``part``."""
        ones = np.ones(n_trees, np.int32)
        unused = np.zeros(n_trees)
        return cls(
            ones,
            LINK * ones,
            unused,
            part * ones,
            np.arange(n_trees, dtype=np.int32),
            unused,
        )

    @classmethod
    def unpack(cls, packed: bytes) -> Trees:
        """Deserialise ``pack`` output, or the legacy uncompressed format, which ends with its node count."""
        *lengths, n_uncompressed = np.frombuffer(packed[-_TAIL_BYTES:], "<i4").tolist()
        if n_uncompressed:
            return cls._unpack_uncompressed(packed, n_uncompressed)
        byte_planes = np.frombuffer(
            pa.decompress(packed[:-_TAIL_BYTES], 4 * sum(lengths), "zstd"), np.uint8
        )
        ints = np.column_stack(byte_planes.reshape(4, -1)).view("<i4").ravel()
        sizes, feature, *deltas, codes, low, high = np.split(
            ints, np.cumsum(lengths[:-1])
        )
        values = np.column_stack([low, high]).view("<f8").take(codes)
        children = np.full((2, len(feature)), LEAF, np.int32)
        children[:, feature != LEAF] = np.cumsum(deltas, axis=1, dtype=np.int32)
        return cls(sizes, feature, values, *children, values)

    @classmethod
    def _unpack_uncompressed(cls, packed: bytes, n_nodes: int) -> Trees:
        values = np.frombuffer(packed, "<f8", n_nodes)
        ints = np.frombuffer(packed, "<i4", offset=8 * n_nodes)
        feature, left, right, sizes = np.split(
            ints[:-1], [n_nodes, 2 * n_nodes, 3 * n_nodes]
        )
        return cls(sizes, feature, values, left, right, values)

    def pack(self) -> bytes:
        """Serialise losslessly to byte-shuffled, compressed int32 arrays, followed by their lengths and a zero.

        Thresholds and leaf values are dictionary-encoded, because a farm's trees share most of them.
        Child indices are delta-encoded, because they are mostly consecutive.
        """
        is_leaf = self.feature == LEAF
        values = np.where(is_leaf, self.leaf_value, self.threshold).astype("<f8")
        distinct, codes = np.unique(values.view("<i8"), return_inverse=True)
        deltas = (
            np.diff(child[~is_leaf], prepend=0)
            for child in (self.left_child, self.right_child)
        )
        arrays = [
            self.sizes,
            self.feature,
            *deltas,
            codes,
            *distinct.view("<i4").reshape(-1, 2).T,
        ]
        byte_planes = np.ascontiguousarray(
            np.concatenate(arrays, dtype="<i4").view(np.uint8).reshape(-1, 4).T
        )
        return (
            pa.compress(byte_planes.ravel(), "zstd", asbytes=True)
            + np.array([*map(len, arrays), 0], "<i4").tobytes()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the trees to the model store's Arrow format."""
        null_masks = {"threshold": self.feature < 0, "leaf_value": self.feature != LEAF}
        fields = [
            pa.array(getattr(self, name), mask=null_masks.get(name))
            for name in self._fields[1:]
        ]
        nodes = pa.StructArray.from_arrays(fields, self._fields[1:])
        return pa.ListArray.from_arrays(
            np.append(0, self.sizes.cumsum()).astype(np.int32), nodes
        )

    def take(self, indices: np.ndarray) -> Trees:
        """Return the trees at the given indices."""
        sizes = self.sizes[indices]
        nodes = np.arange(sizes.sum()) + np.repeat(
            _start_offsets(self.sizes)[indices] - _start_offsets(sizes), sizes
        )
        return Trees(sizes, *(field[nodes] for field in self[1:]))

    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's prediction for each sample, with shape ``(n_trees, n_samples)``."""
        return gather(self.leaf_value, self.leaves(features))

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the terminal node (leaf or link) that each sample reaches, with shape ``(n_trees, n_samples)``."""
        roots = _start_offsets(self.sizes)
        n_samples = len(features)
        terminal_nodes = self._follow(
            roots.repeat(n_samples),
            np.tile(np.arange(n_samples), len(roots)),
            features.T,
        )
        return terminal_nodes.reshape(len(roots), n_samples)

    def descend(self, nodes: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Advance each sample's entry in ``nodes`` to a leaf or link, in place. ``columns`` has one row per feature."""
        return self._follow(nodes, np.arange(len(nodes)), columns)

    def _follow(
        self, nodes: np.ndarray, samples: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Traverse the trees. Terminal nodes point to themselves, so finished samples can be dropped in batches."""
        offset = np.repeat(_start_offsets(self.sizes), self.sizes)
        values = columns.ravel()
        is_split = self.feature >= 0
        children = (
            np.where(is_split, c + offset, np.arange(len(is_split)))
            for c in (self.right_child, self.left_child)
        )
        successor = np.column_stack([*children]).ravel()
        row_start = self.feature.astype(np.intp) * is_split * columns.shape[1]
        if self.feature.max(initial=LEAF) >= len(columns) or successor.max(
            initial=LEAF
        ) >= len(is_split):
            raise IndexError("the trees refer to a feature or a node that is not there")
        pending, current = np.arange(len(nodes)), nodes
        while n_active := np.count_nonzero(is_active := gather(is_split, current)):
            if 3 * n_active < 2 * len(current):
                nodes[pending], active = current, np.flatnonzero(is_active)
                pending, current, samples = (
                    gather(array, active) for array in (pending, current, samples)
                )
            goes_left = gather(values, gather(row_start, current) + samples) <= gather(
                self.threshold, current
            )
            current = gather(successor, 2 * current + goes_left)
        nodes[pending] = current
        return nodes


class Points(NamedTuple):
    """Weighted training samples for several trees, stored contiguously by tree, with the counts in ``sizes``.

    ``columns`` has one row per feature. The matching row of ``order`` holds each tree's sample indices
    in ascending order of that feature. ``salts`` seed each tree's feature sampling.
    """

    sizes: np.ndarray
    columns: np.ndarray
    order: np.ndarray
    weight: np.ndarray
    salts: np.ndarray


class GrowthResult(NamedTuple):
    """Fitted trees, each sample's leaf value, and the total gain and split count per tree and feature."""

    trees: Trees
    fitted: np.ndarray
    gain: np.ndarray
    n_splits: np.ndarray


class SplitRules(NamedTuple):
    """Tree hyperparameters. A leaf predicts ``sum(weight * target) / (sum(weight) + l2)``.

    ``min_leaf`` is the minimum total weight of a leaf. Each split considers ``n_features`` features,
    sampled for every split if ``per_split`` is set, and otherwise once per tree.
    """

    max_depth: float
    min_leaf: float
    l2: float
    n_features: int
    per_split: bool


def grow(
    points: Points, target: np.ndarray, rules: SplitRules, depth: int = 0
) -> GrowthResult:
    """Grow one greedy squared-error tree on each set of samples, starting from a root at ``depth``.

    Targets are integers. Their sums are exact, so a tree does not depend on the other trees in its batch.
    """
    return next(grow_to_depths(points, target, rules, [rules.max_depth], depth))


def grow_to_depths(
    points: Points,
    target: np.ndarray,
    rules: SplitRules,
    max_depths: Sequence[float],
    depth: int = 0,
) -> Iterator[GrowthResult]:
    """Yield the result of ``grow`` for each of the ascending ``max_depths``. Deeper trees extend shallower ones."""
    feature_mask = np.ones(len(points.columns), bool)
    if not rules.per_split and rules.n_features < len(feature_mask):
        feature_mask = sample_feature_mask(
            points.salts, len(feature_mask), rules.n_features
        ).any(axis=1)
        points = points._replace(order=points.order[feature_mask])
    weighted_targets = points.weight * target
    builder = _NodeBuilder(points, feature_mask)
    columns = points.columns[feature_mask]
    weights = None if (points.weight == 1).all() else points.weight
    for max_depth in max_depths:
        while len(builder.open) and depth < max_depth:
            sizes, _, order, _, salts = builder.points
            values = np.empty(order.shape, columns.dtype)
            for column, order_row, values_row in zip(columns, order, values):
                gather(column, order_row, values_row)
            salts = gather(salts, gather(builder.tree, builder.open))
            depth += 1
            splits = best_splits(
                sizes,
                builder.owner,
                values,
                order,
                weighted_targets,
                weights,
                rules,
                salts,
                feature_mask,
            )
            builder.split(*splits, values, is_last=depth >= max_depths[-1])
        leaf_sums = np.zeros(builder.count, np.int64)
        np.add.at(leaf_sums, builder.node_of, weighted_targets)
        leaf_value = leaf_sums / (
            np.bincount(builder.node_of, weights, builder.count).clip(1) + rules.l2
        )
        yield GrowthResult(
            builder.as_trees(leaf_value),
            gather(leaf_value, builder.node_of),
            *builder.totals_by_feature(),
        )


class _NodeBuilder:
    """The nodes of all trees under construction, indexed in creation order.

    ``open`` holds the nodes that may still split. ``points`` lists their samples grouped by node, and
    ``owner`` maps each position in that list to an index into ``open``. ``points.order`` has rows only
    for features sampled by at least one tree; ``line`` maps each such feature to its row.
    """

    def __init__(self, points: Points, feature_mask: np.ndarray):
        self.line = (feature_mask.cumsum() - 1).clip(0)
        self.points = points
        self.n_trees = len(points.sizes)
        self.count = len(points.sizes)
        self.open = np.arange(self.n_trees)
        self.owner = np.repeat(self.open, points.sizes)
        self.node_of = self.owner.copy()
        capacity = 2 * len(self.node_of)
        self.tree, self.feature, self.left, self.right = np.full(
            (4, capacity), LEAF, np.int32
        )
        self.threshold, self.gain = np.zeros((2, capacity))
        self.tree[self.open] = self.open

    def split(
        self,
        feature: np.ndarray,
        split_pos: np.ndarray,
        gain: np.ndarray,
        values: np.ndarray,
        is_last: bool,
    ) -> None:
        """Split each open node with a positive gain after ``split_pos`` in its feature's row of sorted ``values``."""
        sizes, _, order, *_ = self.points
        (to_split,), row_start = (gain > 0).nonzero(), gather(
            self.line * len(self.owner), feature
        )
        parents = gather(self.open, to_split)
        last_left = gather(row_start + split_pos, to_split)
        children = np.arange(self.count, self.count + 2 * len(to_split)).reshape(2, -1)
        self.tree[self.count :][: children.size].reshape(2, -1)[:] = gather(
            self.tree, parents
        )
        self.count += children.size
        self.threshold[parents] = (
            gather(values, last_left).astype(float) + gather(values, last_left + 1)
        ) / 2
        self.feature[parents], self.gain[parents] = gather(feature, to_split), gather(
            gain, to_split
        )
        self.left[parents], self.right[parents] = children

        # Each node's samples now form two contiguous runs; the second is empty if the node was not split.
        successor = self.open.repeat(2)
        run_lengths = np.empty(2 * len(sizes), np.intp)
        successor[::2][to_split], successor[1::2][to_split] = children
        run_lengths[1::2] = sizes.cumsum() - 1 - split_pos
        run_lengths[::2] = sizes - run_lengths[1::2]
        samples = gather(
            order,
            _expand_node_values(row_start, sizes, self.owner)
            + np.arange(len(self.owner)),
        )
        self.node_of[samples] = successor.repeat(run_lengths)
        if not is_last:
            self._open(children, gather(run_lengths, 2 * to_split + _SIDES))

    def _open(self, children: np.ndarray, sizes: np.ndarray) -> None:
        # Children with more than one sample stay open: all left children first, then all right children.
        # This stable partition keeps every row of ``order`` sorted within its nodes without re-sorting.
        side = np.full(self.count, LEAF, np.int8)
        is_open = sizes > 1
        old_order = self.points.order
        side[self.count - children.size :] = (is_open * (_SIDES + 1) - 1).ravel()
        (open_indices,), side = is_open.ravel().nonzero(), gather(side, self.node_of)
        self.open, sizes = gather(children, open_indices), gather(sizes, open_indices)
        self.owner = np.arange(len(open_indices)).repeat(sizes)
        order = np.empty((len(old_order), len(self.owner)), np.intp)
        for old_row, new_row in zip(old_order, order):
            # The indices span the row twice, once per side, and ``wrap`` maps them back into range.
            old_row.take(
                (gather(side, old_row) == _SIDES).ravel().nonzero()[0],
                out=new_row,
                mode="wrap",
            )
        self.points = self.points._replace(sizes=sizes, order=order)

    def totals_by_feature(self) -> list[np.ndarray]:
        """Return the total gain and split count per tree and feature."""
        n_columns = len(self.points.columns)
        feature = self.feature[: self.count]
        flat_index = self.tree[: self.count] * n_columns + feature.clip(0)
        stats = (self.gain[: self.count], feature != LEAF)
        return [
            np.bincount(flat_index, stat, self.n_trees * n_columns).reshape(
                -1, n_columns
            )
            for stat in stats
        ]

    def as_trees(self, leaf_value: np.ndarray) -> Trees:
        """Group the nodes by tree and reindex them within each tree."""
        tree = self.tree[: self.count].astype(np.min_scalar_type(self.n_trees))
        by_tree = np.argsort(tree, kind="stable")
        sizes = np.bincount(tree)
        local_index = np.full(self.count + 1, LEAF, np.int32)
        local_index[by_tree] = np.arange(self.count) - np.repeat(
            _start_offsets(sizes), sizes
        )
        feature, threshold, left, right, leaf_value = (
            gather(field, by_tree)
            for field in (
                self.feature,
                self.threshold,
                self.left,
                self.right,
                leaf_value,
            )
        )
        return Trees(
            sizes, feature, threshold, local_index[left], local_index[right], leaf_value
        )


def gather(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Take values at indices known to be valid, skipping NumPy's bounds check, which costs more than the lookup."""
    return values.take(indices, None, out, "wrap")


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes


def _expand_node_values(
    node_values: np.ndarray, sizes: np.ndarray, node_index: np.ndarray
) -> np.ndarray:
    """Repeat each node's value for every position in that node."""
    return (
        node_values.repeat(sizes)
        if len(node_index) > _LONG_RUN * len(sizes)
        else gather(node_values, node_index)
    )


def _max_score_per_node(
    scores: np.ndarray, sizes: np.ndarray, node_index: np.ndarray
) -> np.ndarray:
    """Return each node's maximum score. Scores are non-negative, so their bits compare as int64, which is faster."""
    if len(node_index) > _LONG_RUN * len(sizes):
        return np.maximum.reduceat(scores.view(np.int64), _start_offsets(sizes)).view(
            float
        )
    max_scores = np.zeros(len(sizes))
    np.maximum.at(max_scores.view(np.int64), node_index, scores.view(np.int64))
    return max_scores


class _SplitSums:
    """Left and right sums for a split after each position. The per-node ``total`` is the same for every feature."""

    def __init__(self, amounts: np.ndarray, sizes: np.ndarray, node_index: np.ndarray):
        self._amounts = amounts
        self._nodes = (sizes, node_index)
        self.total = None

    def along(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = gather(self._amounts, order)
        np.add.accumulate(prefix_sums, axis=1, out=prefix_sums)
        if self.total is None:
            node_end_sums = gather(prefix_sums, self._nodes[0].cumsum() - 1)
            self.total = node_end_sums.copy()
            self.total[1:] -= node_end_sums[:-1]
            self._before = _expand_node_values(node_end_sums - self.total, *self._nodes)
            self._whole = _expand_node_values(self.total.astype(float), *self._nodes)
        prefix_sums -= self._before
        left = prefix_sums.astype(float)
        return left, self._whole - left


def best_splits(
    sizes: np.ndarray,
    node_index: np.ndarray,
    values: np.ndarray,
    order: np.ndarray,
    weighted_targets: np.ndarray,
    weights: np.ndarray | None,
    rules: SplitRules,
    salts: np.ndarray,
    feature_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature, the last position that goes left, and the gain (0 if no split helps).

    ``values`` has one row per feature, sorted in ascending order within each node. ``order`` holds the matching
    indices into ``weighted_targets`` and ``weights``; the latter is None if all weights are 1. A position may
    represent either a single sample or all samples with the same value.
    Features that no node has sampled may be omitted, provided ``feature_mask`` marks the ones that are present.
    """
    feature_mask = np.ones(len(values), bool) if feature_mask is None else feature_mask
    ends = sizes.cumsum() - 1
    n_columns = len(feature_mask)
    min_leaf = max(rules.min_leaf, 1)
    l2 = rules.l2 or _EPSILON
    target_sums = _SplitSums(weighted_targets, sizes, node_index)
    weight_sums = _SplitSums(weights, sizes, node_index)

    def compute_divisors(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        meets_min_leaf = (left >= min_leaf) & (right >= min_leaf)
        return np.add(left, l2, out=left), np.add(right, l2, out=right), meets_min_leaf

    if weights is None:
        n_right = _expand_node_values(
            ends.astype(float), sizes, node_index
        ) - np.arange(len(node_index), dtype=float)
        count_divisors = compute_divisors(
            _expand_node_values(sizes.astype(float), sizes, node_index) - n_right,
            n_right,
        )
    score = np.empty(order.shape)
    is_candidate = np.ones(order.shape, bool)
    batch_size = max(_VALUES_IN_CACHE // len(node_index), 1)
    np.not_equal(values[:, :-1], values[:, 1:], out=is_candidate[:, :-1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(order), batch_size)
    ):
        left_weight, right_weight, meets_min_leaf = (
            count_divisors
            if weights is None
            else compute_divisors(*weight_sums.along(order[batch]))
        )
        left, right = target_sums.along(order[batch])
        for side_score, side_weight in ((left, left_weight), (right, right_weight)):
            np.square(side_score, out=side_score)
            side_score /= side_weight
        left += right
        np.multiply(left, is_candidate[batch] & meets_min_leaf, out=score[batch])
    node_sum = target_sums.total
    node_weight = sizes if weights is None else weight_sums.total
    if rules.n_features < len(values):
        # Seed by the node's sums, which, unlike its index, are the same wherever it is grown.
        salts = (
            salts + mix64(mix64(node_sum) + node_weight.view(np.uint64))
            if rules.per_split
            else salts
        )
        score *= sample_feature_mask(salts, n_columns, rules.n_features)[
            feature_mask
        ].take(node_index, axis=1, mode="wrap")

    best_score = _max_score_per_node(
        best_per_position := score.max(axis=0), sizes, node_index
    )
    gain = best_score - node_sum.astype(float) ** 2 / (node_weight + l2)
    has_gain = gain > _MIN_GAIN * best_score
    (best_positions,) = (
        best_per_position
        == _expand_node_values(np.where(has_gain, best_score, -1), sizes, node_index)
    ).nonzero()
    # Several features often tie on small nodes. Rotating their priority by the node's target sum
    # keeps the tie-break from biasing feature importance towards the first provider.
    features = feature_mask.nonzero()[0][:, None]
    nodes = gather(node_index, best_positions)
    best_key = np.zeros(len(sizes), np.int64)
    priority = features + n_columns * (
        features <= gather(_fast_mod(_fast_mod(node_sum, 8191), n_columns), nodes)
    )
    priority *= score.take(best_positions, axis=1, mode="wrap") == gather(
        best_score, nodes
    )
    np.maximum.at(
        best_key,
        nodes,
        priority.max(axis=0) << 32 | gather(ends, nodes) - best_positions,
    )
    return (
        _fast_mod(best_key >> 32, n_columns),
        ends - (best_key & 0xFFFFFFFF),
        gain * has_gain,
    )


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which NumPy vectorises, unlike ``%``."""
    return values - values // divisor * divisor
