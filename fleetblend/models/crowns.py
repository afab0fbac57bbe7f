"""Histogram-based tree growing for data that is too large to sort or is distributed across tasks.

Points are aggregated by node, feature and bin. The sums match those in ``trees.grow``, so the tree is identical.
Only the smaller of two siblings is aggregated; the other's histogram is derived by subtraction from the parent.
A *crown* is the top of a tree, grown from histograms. It may stop at nodes small enough for sort-based splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from fleetblend.models.trees import (
    LEAF,
    Points,
    SplitRules,
    Trees,
    best_splits,
    gather,
    grow,
)

# Approximate number of histogram cells built in one pass over the points.
_CELLS_AT_ONCE = 1 << 19

# Subtrees are grown in batches of about this many values, so their arrays fit in the CPU cache.
_VALUES_PER_BATCH = 50_000

# Histograms outperform sorting while a node's point count exceeds both this and the number of bins per feature.
_MIN_SMALL_POINTS = 256


class Sample(NamedTuple):
    """A batch of one tree's training points, with the current ``node`` of each.

    The rows of ``amounts`` are the weighted targets, the weights and, if growth stops at small nodes, ones for counting.
    """

    columns: np.ndarray
    amounts: np.ndarray
    node: np.ndarray


class Crown(NamedTuple):
    """A tree over quantized data, its ``small`` nodes with their depths, and its gain and split count per feature."""

    tree: Trees
    small: list[tuple[int, int]]
    gain: np.ndarray
    n_splits: np.ndarray


def grow_crown(
    get_samples: Callable[[], Iterable[Sample]],
    all_reduce: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
    rules: SplitRules,
    salt: np.ndarray,
    small_points: int = 0,
) -> Crown:
    """Grow a tree from histograms of ``shape`` (features, bins), stopping at nodes of at most ``small_points`` points.

    ``all_reduce`` sums an array across all tasks that hold points, so every task grows the same crown.
    """
    (n_features, n_bins), tree = shape, _make_leaves(np.zeros(1))
    small_nodes, (gain, n_splits) = [], np.zeros((2, n_features))
    nodes_per_pass = max(_CELLS_AT_ONCE // (n_features * n_bins), 1)

    def build_histograms(nodes: np.ndarray) -> np.ndarray:
        node_offsets = np.full(len(tree.feature), -1)
        node_offsets[nodes] = np.arange(len(nodes)) * n_bins
        sums = np.zeros(
            (3 if small_points else 2, n_features, len(nodes) * n_bins), np.int64
        )
        for columns, stats, node in get_samples():
            tree.descend(node, columns)
            offsets = gather(node_offsets, node)
            active = np.flatnonzero(offsets >= 0)
            offsets, stats = gather(offsets, active), [
                gather(stat, active) for stat in stats
            ]
            for feature, bins in enumerate(columns):
                cells = offsets + gather(bins, active)
                for histogram, stat in zip(sums[:, feature], stats):
                    np.add.at(histogram, cells, stat)
        return all_reduce(sums).reshape(len(sums), n_features, len(nodes), n_bins)

    root = np.zeros(1, np.intp)
    pending = [(root, build_histograms(root), 0)]
    tree.leaf_value[:] = _leaf_values(pending[0][1][:, 0].sum(axis=-1), rules)
    while pending:
        nodes, sums, depth = pending.pop()
        split_indices, feature, threshold, split_gain, child_sums = _find_best_splits(
            sums, rules, salt
        )
        parents, children = nodes[split_indices], len(tree.feature) + np.arange(
            2 * len(split_indices)
        ).reshape(2, -1)
        tree = _append_leaves(tree, _leaf_values(child_sums, rules).ravel())
        tree.feature[parents], tree.threshold[parents] = feature, threshold
        tree.left_child[parents], tree.right_child[parents] = children
        gain += np.bincount(feature, split_gain, n_features)
        n_splits += np.bincount(feature, minlength=n_features)

        can_split = (child_sums[-1] > 1) & (depth + 1 < rules.max_depth)
        should_expand = can_split & (child_sums[-1] > small_points)
        small_nodes += [
            (node, depth + 1) for node in children[can_split & ~should_expand].tolist()
        ]
        if len(pairs := np.flatnonzero(should_expand.any(axis=0))):
            smaller_child = child_sums[-1][:, pairs].argmin(axis=0)
            smaller_sums = build_histograms(children[smaller_child, pairs])
            sums = np.concatenate(
                [smaller_sums, sums[:, :, split_indices[pairs]] - smaller_sums], axis=2
            )
            siblings = np.append(smaller_child, 1 - smaller_child), np.tile(pairs, 2)
            to_expand = np.flatnonzero(should_expand[siblings])
            for batch in np.split(
                to_expand, range(nodes_per_pass, len(to_expand), nodes_per_pass)
            ):
                pending.append(
                    (children[siblings][batch], sums[:, :, batch], depth + 1)
                )
    return Crown(tree, small_nodes, gain, n_splits)


def grow_large_tree(
    columns: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    rules: SplitRules,
    salt: np.ndarray,
) -> tuple[Trees, np.ndarray]:
    """Grow a crown, then its subtrees in batches. Return the same tree as ``trees.grow`` and its gain per feature."""
    sample = Sample(
        columns,
        np.array([weight * target, weight, np.ones_like(weight)]),
        np.zeros(len(weight), np.intp),
    )
    shape = len(columns), int(columns.max()) + 1
    crown = grow_crown(
        lambda: [sample],
        lambda sums: sums,
        shape,
        rules,
        salt,
        max(shape[1], _MIN_SMALL_POINTS),
    )
    n_nodes = len(crown.tree.feature)
    leaf_ids = crown.tree.descend(sample.node, columns).astype(
        np.min_scalar_type(n_nodes)
    )
    sizes = np.bincount(leaf_ids, minlength=n_nodes)
    points_by_node = np.split(leaf_ids.argsort(kind="stable"), sizes.cumsum()[:-1])
    roots, subtrees, gain = [], [], crown.gain
    for depth, level in groupby(sorted(crown.small, key=itemgetter(1)), itemgetter(1)):
        nodes = np.array([node for node, _ in level])
        batch_ids = sizes[nodes].cumsum() * len(columns) // _VALUES_PER_BATCH
        for batch in np.split(nodes, np.flatnonzero(np.diff(batch_ids)) + 1):
            indices, starts = (
                np.concatenate([points_by_node[node] for node in batch]),
                sizes[batch].cumsum() - sizes[batch],
            )
            batch_columns = columns.take(indices, axis=1)
            order = np.hstack(
                [
                    part.argsort(kind="stable")
                    for part in np.hsplit(batch_columns, starts[1:])
                ]
            )
            order += starts.repeat(sizes[batch])
            points = Points(
                sizes[batch],
                batch_columns,
                order,
                weight[indices],
                salt.repeat(len(batch)),
            )
            result = grow(points, target[indices], rules, depth)
            roots += batch.tolist()
            subtrees.append(result.trees)
            gain = gain + result.gain.sum(axis=0)
    return _attach_subtrees(crown.tree, roots, subtrees), gain


def _attach_subtrees(crown: Trees, leaves: list[int], subtrees: list[Trees]) -> Trees:
    """Return a single tree with the given leaves of ``crown`` replaced by ``subtrees``."""
    combined = Trees.concat([crown, *subtrees])
    starts = combined.sizes.cumsum() - combined.sizes
    keep_mask = np.ones(len(combined.feature), bool)
    keep_mask[leaves] = False
    new_ids = keep_mask.cumsum(dtype=np.int32) - 1
    offset = starts.repeat(combined.sizes)
    new_ids[leaves] = new_ids[starts[1:]]
    for child in (combined.left_child, combined.right_child):
        np.copyto(child, new_ids.take(child + offset), where=combined.feature != LEAF)
    return Trees(
        np.array([keep_mask.sum()]), *(field[keep_mask] for field in combined[1:])
    )


def _find_best_splits(sums: np.ndarray, rules: SplitRules, salt: np.ndarray) -> tuple:
    """Return the indices of the nodes to split, with each split's feature, threshold, gain and child sums."""
    _, n_features, n_nodes, n_bins = sums.shape
    node_ids, bin_ids = np.divmod(np.arange(n_nodes * n_bins), n_bins)
    cells = np.arange(n_features * len(bin_ids)).reshape(n_features, -1)
    sizes = np.full(n_nodes, n_bins)
    values = np.broadcast_to(bin_ids, cells.shape)
    salts = salt.repeat(n_nodes)
    feature, cut, gain = best_splits(
        sizes, node_ids, values, cells, *sums[:2].reshape(2, -1), rules, salts
    )
    split_indices = np.flatnonzero(gain)
    histograms = sums[:, feature[split_indices], split_indices]
    last_left = bin_ids[cut[split_indices]]
    goes_left = np.arange(n_bins) <= last_left[:, None]
    first_right = ((histograms[1] > 0) & ~goes_left).argmax(axis=1)
    child_sums = np.stack(
        [histograms.sum(axis=2, where=mask) for mask in (goes_left, ~goes_left)], axis=1
    )
    return (
        split_indices,
        feature[split_indices],
        (last_left + first_right) / 2,
        gain[split_indices],
        child_sums,
    )


def _leaf_values(sums: np.ndarray, rules: SplitRules) -> np.ndarray:
    return sums[0] / (sums[1].clip(1) + rules.l2)


def _make_leaves(values: np.ndarray) -> Trees:
    feature, left, right = np.full((3, len(values)), LEAF, np.int32)
    return Trees(
        np.array([len(values)]), feature, np.zeros(len(values)), left, right, values
    )


def _append_leaves(tree: Trees, values: np.ndarray) -> Trees:
    return Trees.concat([tree, _make_leaves(values)])._replace(
        sizes=tree.sizes + len(values)
    )
