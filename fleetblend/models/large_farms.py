"""Distributed tree training for farms that are too large for a single task.

Each farm's points are binned and materialized once as compact blocks. Tasks receive only block addresses and
tree indices, and produce the same trees as single-task training:

- Random forest trees are independent, so each task reads the farm's blocks and grows a subset of the trees. Above
  ``task_rows`` points, it grows each tree's crown (upper levels) from histograms, then its subtrees one at a time.
- Boosted trees are sequential, so the blocks are partitioned across a barrier group instead. Each task caches its
  blocks and residuals across all boosting rounds and exchanges only histograms, all within a single stage.
- If a farm's blocks do not fit in one task, forest crowns are also grown by a barrier group. Only this case
  reshuffles points, sending each to the subtrees that sampled it. The shuffle is smaller than the resulting subtrees.

Tasks are allocated in proportion to point count, so one dominant farm gets the whole cluster, while many large
farms get one task each. A task that cannot cache all its blocks rereads the uncached ones on every pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fleetblend.models.arrow import (
    column,
    retain_freed_memory,
    column_to_matrix,
    combine_batches,
    iter_single_rows,
    iter_sorted_groups,
)
from fleetblend.models.bins import SAMPLE_PER_BIN, BinnedPoints, Bins, TargetScale
from fleetblend.models.crowns import Crown, Sample, grow_crown
from fleetblend.models.gangs import BarrierGroup, gang_slots, get_rendezvous_dir
from fleetblend.models.learners import FarmDataset, Model, RandomForest, TreeLearner
from fleetblend.models.storage import FITS_SCHEMA, to_record_batch
from fleetblend.models.trees import LINK, Trees
from fleetblend.operators.relational import shard_count, union_all
from fleetblend.sources.addresses import RowReader, with_row_address, reader_count
from fleetblend.sources.schemas import BIGINT, BINARY, DOUBLE, DOUBLE_MATRIX, struct
from fleetblend.sources.scratch import materialize, new_scratch_uri

# Ratio of the points a task can cache as blocks to the points it can sort.
HELD_PER_SORTED = 32

_BLOCKS_PER_SORTED = 8

_SCALE_SCHEMA = struct(fit_lowest=DOUBLE, fit_highest=DOUBLE, n_fit=BIGINT)
_CONTENT_SCHEMA = struct(points=BINARY, cuts=DOUBLE_MATRIX)
_BLOCKS_SCHEMA = struct(
    struct(asset_id=BIGINT, block=BIGINT, n_fit_pairs=BIGINT),
    _SCALE_SCHEMA,
    _CONTENT_SCHEMA,
)

# Besides finished rows, a barrier group emits each subtree's points and one row of the metadata needed to grow it.
_GROWN_SCHEMA = struct(FITS_SCHEMA, _SCALE_SCHEMA, _CONTENT_SCHEMA, depth=BIGINT)


def trees_per_part(task_rows: int) -> Column:
    """Return the number of trees per part, sized to cover ``task_rows`` points in total. This also bounds its node count."""
    return expr(f"greatest({task_rows:d} div greatest(n_fit_pairs, 1), 1)")


def fit_large_farms(
    points: DataFrame,
    farms: DataFrame,
    learner: TreeLearner,
    task_rows: int,
    keep_parts: bool = True,
) -> DataFrame:
    """Fit the profiled farms on their training points and return ``FITS_SCHEMA`` rows.

    Forest output must still be passed to ``assemble_forests``. If ``keep_parts`` is false, forest parts are
    still grown, but only their gains are returned.
    """
    blocks = with_row_address(
        materialize(_blocks(points, learner, task_rows), large_rows=True),
        _CONTENT_SCHEMA.names,
    )
    worker = _Worker(learner, task_rows, HELD_PER_SORTED * task_rows, keep_parts)
    results = []
    is_tree_parallel = lit(isinstance(learner, RandomForest)) & (
        col("n_fit_pairs") <= worker.held_points
    )
    n_parts = F.sum(
        when(is_tree_parallel, ceil(learner.n_estimators / trees_per_part(task_rows)))
    )
    n_parts, n_data_parallel_points = farms.agg(
        n_parts, F.sum(when(~is_tree_parallel, col("n_fit_pairs")))
    ).first()
    if n_parts:
        tree_offsets = sequence(
            lit(0), lit(learner.n_estimators - 1), trees_per_part(task_rows)
        )
        assignments = blocks.where(is_tree_parallel).select(
            "*", posexplode(tree_offsets).alias("turn", "first_tree")
        )
        assignments = assignments.withColumn("n_trees", trees_per_part(task_rows))
        results.append(
            worker.run(assignments, min(n_parts, 4 * reader_count(points.sparkSession)))
        )
    if n_data_parallel_points:
        for grown_df in _run_in_barrier_groups(
            blocks.where(~is_tree_parallel),
            farms.where(~is_tree_parallel),
            n_data_parallel_points,
            worker,
        ):
            # Spark retries a barrier stage after a task failure only if the stage ends in a shuffle.
            partitioned = grown_df.fillna(-1, "part").repartition(
                reader_count(points.sparkSession), "asset_id", "part"
            )
            partitioned = partitioned.sortWithinPartitions(
                "asset_id", "part", isnull("cuts")
            )
            results.append(partitioned.mapInArrow(worker.grow_subtrees, _GROWN_SCHEMA))
    return union_all(results).select(*FITS_SCHEMA.names)


def assemble_forests(fits: DataFrame, forest: RandomForest) -> DataFrame:
    """Return one ``FITS_SCHEMA`` row per forest grown in parts. Its trees are the crowns, which link to the parts."""
    schema = to_arrow_schema(FITS_SCHEMA)

    def assemble(group):
        rows = group.sort_by(
            [("first_tree", "ascending"), ("part", "ascending")]
        ).to_pylist()
        gains = np.zeros((forest.n_estimators, len(rows[0]["gains"][0])))
        for row in rows:
            gains[row["first_tree"] :][: len(row["gains"])] += row["gains"]
        crowns = Trees.concat(
            [Trees.unpack(row["crowns"]) for row in rows if row["crowns"]]
        )
        return pa.table(
            to_record_batch(
                {"asset_id": rows[0]["asset_id"], **forest.as_model(crowns, gains)},
                schema,
            )
        )

    parts = fits.where("first_tree IS NOT NULL").select(
        "asset_id", "first_tree", "part", "crowns", "gains"
    )
    return parts.groupBy("asset_id").applyInArrow(assemble, FITS_SCHEMA)


def _block_count(task_rows: int) -> Column:
    return shard_count("n_fit_pairs", task_rows // _BLOCKS_PER_SORTED)


def _blocks(points: DataFrame, learner: TreeLearner, task_rows: int) -> DataFrame:
    """Bin each farm's points and pack them into blocks.

    Bins are computed from the points with the lowest hash keys. A prefilter keeps about twice as many as needed.
    """
    schema = to_arrow_schema(_BLOCKS_SCHEMA)
    sample_size = 2 * SAMPLE_PER_BIN * learner.max_bin + 64

    def compute_cuts(sample):
        rows = combine_batches(sample.to_batches())
        bins = Bins.of(
            column_to_matrix(rows, "features"), column(rows, "key"), learner.max_bin
        )
        return pa.Table.from_pylist(
            [{**rows[:1].to_pylist()[0], "cuts": list(bins.cuts)}], schema
        )

    def pack_block(block, block_points):
        (row,) = block.to_pylist()
        binned = (
            FarmDataset.of(combine_batches(block_points.to_batches()))
            .binned(*_read_bins_and_scale(row))
            .pack()
            if len(block_points)
            else b""
        )
        return pa.Table.from_pylist([{**row, "points": binned}], schema)

    points = points.select(
        "asset_id", *FarmDataset.COLUMNS, "n_fit_pairs", *_SCALE_SCHEMA.names
    )
    sample = points.where(
        col("key") / 2.0**64 + 0.5 <= sample_size / col("n_fit_pairs")
    )
    block_ids = explode(sequence(lit(0), _block_count(task_rows) - 1))
    empty_blocks = (
        sample.groupBy("asset_id")
        .applyInArrow(compute_cuts, _BLOCKS_SCHEMA)
        .withColumn("block", block_ids)
    )
    assigned_points = points.withColumn("block", pmod("key", _block_count(task_rows)))
    return (
        empty_blocks.groupBy("asset_id", "block")
        .cogroup(assigned_points.groupBy("asset_id", "block"))
        .applyInArrow(pack_block, _BLOCKS_SCHEMA)
    )


def _run_in_barrier_groups(
    blocks: DataFrame, farms: DataFrame, n_points: int, worker: _Worker
) -> Iterator[DataFrame]:
    """Allocate tasks by each farm's share of ``n_points``. Yield results for single-task farms, then multi-task farms."""
    spark = blocks.sparkSession
    assignments = blocks.selectExpr(
        "*",
        "0 AS turn",
        "0 AS first_tree",
        f"{worker.learner.n_estimators:d} AS n_trees",
    )
    # Tasks that cannot read the stored blocks cannot synchronize through shared storage either.
    slots = 1 if "points" in blocks.columns else gang_slots(spark)
    group_size = least(
        expr(f"n_fit_pairs * {slots:d} div {n_points:d}"),
        _block_count(worker.task_rows),
    )
    # Safe to collect: the group sizes sum to at most the number of slots.
    group_sizes = dict(
        farms.where(group_size > 1).select("asset_id", group_size).collect()
    )
    yield worker.run(
        assignments.where(~col("asset_id").isin(*group_sizes)), reader_count(spark)
    )
    if group_sizes:
        task_offsets = [0, *accumulate(group_sizes.values())]
        scratch_uri = new_scratch_uri(spark)
        groups = pa.table(
            {
                "asset_id": list(group_sizes),
                "size": list(group_sizes.values()),
                "first_task": task_offsets[:-1],
            }
        )
        yield (
            assignments.join(broadcast(spark.createDataFrame(groups)), "asset_id")
            .withColumn("member", expr("block % size"))
            .repartitionById(task_offsets[-1], expr("int(first_task + member)"))
            .mapInArrow(
                lambda batches: worker.work_in_gang(batches, scratch_uri),
                _GROWN_SCHEMA,
                barrier=True,
            )
        )


def _read_bins_and_scale(row: dict) -> tuple[Bins, TargetScale]:
    return Bins(np.array(row["cuts"])), TargetScale(*map(row.get, _SCALE_SCHEMA.names))


class _TaskBlocks:
    """A task's blocks for one farm. Blocks are cached until ``max_points`` is reached; ``others`` reads the rest on demand."""

    def __init__(
        self,
        rows: Sequence[pa.RecordBatch],
        max_points: int,
        all_reduce: Callable = lambda sums: sums,
    ):
        self._reader = RowReader(_CONTENT_SCHEMA.names)
        self.add_up = all_reduce
        (self.orders,) = rows[0].to_pylist()
        self.speaks_for_all = not self.orders.get("member")
        self.bins, self.scale = _read_bins_and_scale(
            {**self.orders, "cuts": self._reader.read(rows[0])["cuts"][0].as_py()}
        )
        self.held: list[BinnedPoints] = []
        while len(self.held) < len(rows) and max_points > 0:
            self.held.append(self._read(rows[len(self.held)]))
            max_points -= len(self.held[-1].keys)
        self._unheld = rows[len(self.held) :]

    def others(self) -> Iterator[BinnedPoints]:
        return map(self._read, self._unheld)

    def _read(self, row: pa.RecordBatch) -> BinnedPoints:
        return BinnedPoints.unpack(
            self._reader.read(row)["points"][0].as_py(), len(self.bins.cuts)
        )


@dataclass(frozen=True)
class _Worker:
    learner: TreeLearner
    task_rows: int
    held_points: int
    keep_parts: bool

    def run(self, assignments: DataFrame, n_tasks: int) -> DataFrame:
        """Process each ``(asset_id, turn)`` group in one task, assigning a farm's groups to partitions round-robin."""
        partitioned = assignments.repartitionById(
            n_tasks, expr(f"pmod(hash(asset_id), {n_tasks:d}) + turn")
        )
        return partitioned.sortWithinPartitions("asset_id", "turn", "block").mapInArrow(
            self.work_alone, _GROWN_SCHEMA
        )

    def work_alone(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_batches in iter_sorted_groups(batches, ["asset_id", "turn"]):
            yield from self._grow(
                _TaskBlocks(list(iter_single_rows(group_batches)), self.held_points)
            )

    def work_in_gang(
        self, batches: Iterator[pa.RecordBatch], scratch_uri: str
    ) -> Iterator[pa.RecordBatch]:
        rows = list(iter_single_rows(batches))
        (metadata,) = rows[0].to_pylist()
        group = BarrierGroup(
            f"{get_rendezvous_dir(scratch_uri)}/{metadata['asset_id']}",
            metadata["member"],
            metadata["size"],
        )
        return self._grow(_TaskBlocks(rows, self.held_points, group.add_up))

    def grow_subtrees(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Grow each part's subtree from the points emitted by barrier groups. Finished rows pass through."""
        schema = to_arrow_schema(_GROWN_SCHEMA)
        for key, group_batches in iter_sorted_groups(batches, ["asset_id", "part"]):
            rows = (row for batch in group_batches for row in batch.to_pylist())
            if key["part"] < 0:
                yield from (
                    to_record_batch({**row, "part": None}, schema) for row in rows
                )
            else:
                metadata = next(rows)
                points = BinnedPoints.concat(
                    [
                        BinnedPoints.unpack(row["points"], len(metadata["cuts"]))
                        for row in rows
                    ]
                )
                tree_ids = range(metadata["first_tree"], metadata["first_tree"] + 1)
                yield to_record_batch(
                    key
                    | self._part(
                        points,
                        *_read_bins_and_scale(metadata),
                        tree_ids,
                        metadata["depth"],
                    ),
                    schema,
                )

    def _grow(self, share: _TaskBlocks) -> Iterator[pa.RecordBatch]:
        metadata = share.orders
        schema = to_arrow_schema(_GROWN_SCHEMA)
        tree_ids = range(self.learner.n_estimators)[metadata["first_tree"] :][
            : metadata["n_trees"]
        ]
        if not isinstance(self.learner, RandomForest):
            model = self._boost(share)
            rows = [model] if share.speaks_for_all else []
        elif metadata["n_fit_pairs"] <= self.task_rows:
            rows = self._whole_trees(share, tree_ids)
        else:
            rows = chain.from_iterable(
                self._divided_tree(share, tree_id) for tree_id in tree_ids
            )
        return (
            to_record_batch({"asset_id": metadata["asset_id"], **row}, schema)
            for row in rows
        )

    def _boost(self, share: _TaskBlocks) -> Model:
        local_sum = sum(
            int(points.weight @ points.units)
            for points in chain(share.held, share.others())
        )
        mean = round(int(share.add_up(np.array([local_sum]))[0]) / share.scale.n_rows)
        crowns = []

        def compute_residuals(
            stages: Iterable[Crown], points: BinnedPoints, offset: int = 0
        ) -> BinnedPoints:
            steps = (
                self.learner.steps(crown.tree.leaf_value).take(
                    _find_leaf_nodes(crown, points)
                )
                for crown in stages
            )
            return points._replace(units=points.units - sum(steps, offset))

        share.held = [compute_residuals([], points, mean) for points in share.held]
        for tree_id in range(self.learner.n_estimators):
            crowns.append(
                self._crown(
                    share,
                    tree_id,
                    lambda points: compute_residuals(crowns, points, mean),
                )
            )
            share.held = [
                compute_residuals(crowns[-1:], points) for points in share.held
            ]
        trees, _, gains, n_splits = zip(*crowns)
        return self.learner.as_model(
            mean,
            Trees.concat(trees),
            share.bins,
            share.scale,
            sum(gains),
            sum(n_splits),
        )

    def _whole_trees(self, share: _TaskBlocks, tree_ids: range) -> list[dict]:
        part = self._first_part(tree_ids[0])
        part_row = self._part(
            BinnedPoints.concat(share.held), share.bins, share.scale, tree_ids, 0
        )
        return [
            {
                **part_row,
                "part": part,
                "crowns": Trees.links_to(part, len(tree_ids)).pack(),
            }
        ]

    def _divided_tree(self, share: _TaskBlocks, tree_id: int) -> Iterator[dict]:
        crown = self._crown(share, tree_id, small_points=self.task_rows)
        first_part = self._first_part(tree_id)
        for part, (node, _) in enumerate(crown.small, first_part):
            (
                crown.tree.feature[node],
                crown.tree.left_child[node],
                crown.tree.right_child[node],
            ) = (LINK, part, 0)
        blocks = chain(share.held, share.others())
        chunks = (
            chunk
            for points in blocks
            for chunk in self._by_part(crown, points, tree_id)
        )
        if share.speaks_for_all:
            tree = self.learner.in_power(crown.tree, share.bins, share.scale)
            yield {"first_tree": tree_id, "crowns": tree.pack(), "gains": [crown.gain]}

        if share.orders["n_fit_pairs"] <= self.held_points:
            chunks_by_part = [[] for _ in crown.small]
            for part, points in chunks:
                chunks_by_part[part - first_part].append(points)
            for part, (part_chunks, (_, depth)) in enumerate(
                zip(chunks_by_part, crown.small), first_part
            ):
                tree_ids = range(tree_id, tree_id + 1)
                yield {
                    "part": part,
                    **self._part(
                        BinnedPoints.concat(part_chunks),
                        share.bins,
                        share.scale,
                        tree_ids,
                        depth,
                    ),
                }
        else:
            yield from (
                {"part": part, "points": points.pack()} for part, points in chunks
            )
            bins_and_scale = {
                "cuts": list(share.bins.cuts),
                **dict(zip(_SCALE_SCHEMA.names, share.scale)),
            }
            for part, (_, depth) in enumerate(
                crown.small if share.speaks_for_all else (), first_part
            ):
                yield {
                    "part": part,
                    "first_tree": tree_id,
                    "depth": depth,
                    **bins_and_scale,
                }

    def _crown(
        self,
        share: _TaskBlocks,
        tree_id: int,
        update_targets: Callable = lambda x: x,
        small_points: int = 0,
    ) -> Crown:
        """Grow one tree's crown from histograms. ``update_targets`` is applied to each uncached block when it is reread."""

        def sample_block(points: BinnedPoints) -> Sample:
            (draws,) = self.learner.draws(points, [tree_id])
            sampled = slice(None) if draws.all() else np.flatnonzero(draws)
            weight = draws[sampled]
            stats = [weight * points.units[sampled], weight, np.ones_like(weight)][
                : 3 if small_points else 2
            ]
            return Sample(
                np.ascontiguousarray(points.columns[:, sampled]),
                np.array(stats),
                np.zeros_like(weight),
            )

        def iter_samples() -> Iterator[Sample]:
            return chain(
                cached_samples,
                (sample_block(update_targets(points)) for points in share.others()),
            )

        cached_samples = list(map(sample_block, share.held))
        shape = share.bins.cuts.shape
        rules = self.learner.rules(shape[0])
        salt = self.learner.salts([tree_id])
        return grow_crown(iter_samples, share.add_up, shape, rules, salt, small_points)

    def _by_part(
        self, crown: Crown, points: BinnedPoints, tree_id: int
    ) -> Iterator[tuple[int, BinnedPoints]]:
        """Group the points sampled for a tree by the part that its crown routes them to."""
        leaf_nodes = _find_leaf_nodes(crown, points)
        routed = np.flatnonzero(
            (self.learner.draws(points, [tree_id])[0] > 0)
            & (crown.tree.feature[leaf_nodes] == LINK)
        )
        part = crown.tree.left_child[leaf_nodes[routed]]
        order = part.argsort()
        parts, starts = np.unique(part[order], return_index=True)
        return zip(
            parts.tolist(), map(points.take, np.split(routed[order], starts[1:]))
        )

    def _part(
        self,
        points: BinnedPoints,
        bins: Bins,
        scale: TargetScale,
        tree_ids: range,
        depth: int,
    ) -> dict:
        retain_freed_memory()
        trees, gains = self.learner.grow_trees(points, tree_ids, depth)
        output_trees = (
            self.learner.in_power(trees, bins, scale) if self.keep_parts else None
        )
        return {"first_tree": tree_ids[0], "trees": output_trees, "gains": list(gains)}

    def _first_part(self, tree_id: int) -> int:
        """Return the start of a tree's own range of part IDs. The odd stride spreads IDs evenly modulo any power of two."""
        return tree_id * (2**31 // self.learner.n_estimators - 2 | 1)


def _find_leaf_nodes(crown: Crown, points: BinnedPoints) -> np.ndarray:
    return crown.tree.descend(np.zeros(len(points.keys), np.intp), points.columns)
