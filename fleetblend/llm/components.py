"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node picks a leader: the node with the lowest random rank among those known to be
connected to it. The graph is then contracted to the leaders. This removes a constant fraction of the nodes,
so the iteration count is logarithmic even for long chains. Tasks first contract each batch of edges locally,
which reduces high-degree nodes to one row per batch and usually cuts the iterations to two or three.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from fleetblend.models.arrow import column
from fleetblend.models.bootstrap import mix64
from fleetblend.sources.scratch import materialize

# Local contraction is ineffective with few edges per task, so later iterations coalesce them into full batches.
_MIN_EDGES_PER_TASK = 10_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for each endpoint of the edges ``(a, b)``, with one leader per component."""
    edges_df = materialize(edges_df.select("a", "b"))
    leader_dfs = []
    while n_edges := edges_df.count():
        contract = partial(_contract_components, seed=len(leader_dfs) + 1)
        coalesced_df = edges_df.coalesce(n_edges // _MIN_EDGES_PER_TASK + 1)
        stars_df = materialize(
            coalesced_df.mapInArrow(contract, "node long, centre long, rank long")
        )
        leaders_df = materialize(
            stars_df.groupBy("node").agg(min_by("centre", "rank").alias("leader"))
        )
        leader_dfs.append(leaders_df)
        # Use sort-merge joins: a broadcast of the leaders would take many times their stored size in memory.
        contracted_df = (
            stars_df.join(leaders_df.hint("merge"), "node")
            .selectExpr("centre AS node", "leader AS other")
            .join(leaders_df.hint("merge"), "node")
            .filter("leader != other")
            .selectExpr("least(leader, other) AS a", "greatest(leader, other) AS b")
        )
        edges_df = materialize(contracted_df.distinct())
    return (
        reduce(_follow, reversed(leader_dfs))
        if leader_dfs
        else edges_df.toDF("node", "leader")
    )


def _follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined_df = earlier.join(
        later.toDF("leader", "final").hint("merge"), "leader", "left"
    )
    return joined_df.selectExpr("node", "coalesce(final, leader) AS leader")


def _contract_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Convert each component within a batch of edges to a star graph centred on its lowest-ranked node."""
    for batch in batches:
        endpoints = np.concatenate([column(batch, "a"), column(batch, "b")])
        ranks, first_idx, inverse = np.unique(
            _random_ranks(endpoints, seed), return_index=True, return_inverse=True
        )
        root, (a, b) = np.arange(len(ranks)), inverse.reshape(2, -1)
        while (a != b).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
        yield pa.record_batch(
            {
                "node": endpoints[first_idx],
                "centre": endpoints[first_idx[root]],
                "rank": ranks[root],
            }
        )


def _random_ranks(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Rank nodes with a pseudo-random permutation of the 64-bit integers, so distinct nodes never tie."""
    return mix64(mix64(nodes) + np.uint64(seed)).view(np.int64)
