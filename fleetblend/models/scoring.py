"""Batch scoring with stored models.

Linear models are evaluated as a column expression. Other models are not shuffled: rows are co-partitioned with
the model's row address, and the task reads the model, and any forest parts it links to, directly from storage.
Only forests with very many parts are split into *sections*; a second pass routes each row to the others it reaches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnull, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetblend.functions.features import all_finite, linear_blend, stored_model_inputs
from fleetblend.functions.times import build_day_range_filter
from fleetblend.models.arrow import (
    column_to_matrix,
    combine_batches,
    iter_sorted_groups,
)
from fleetblend.models.catalog import get_learners
from fleetblend.models.learners import Learner, Model, format_error, split_into_blocks
from fleetblend.models.storage import LARGE_MODEL_COLUMNS, load_model
from fleetblend.models.trees import LEAF, LINK, Trees
from fleetblend.operators.registry import RegistrySnapshot
from fleetblend.operators.relational import shard_count, assign_shard, union_all
from fleetblend.settings import FOREST, LINEAR, Settings
from fleetblend.sources.addresses import (
    ADDRESS_COLUMNS,
    RowReader,
    with_row_address,
    locality_key,
    reader_count,
)
from fleetblend.sources.schemas import BIGINT, BIGINTS, DOUBLE, STRING, struct
from fleetblend.sources.scratch import materialize, materialize_and_count

# Lightweight columns of a stored model version. Scoring an offer requires these and ``issued_at``.
_MODEL_TERM_COLUMNS = ["providers", "feature_names", "intercept", "coefficients"]
MODEL_HEADER_COLUMNS = [
    "run_id",
    "model_type",
    "model_version",
    "trained_at",
    *_MODEL_TERM_COLUMNS,
]

# Approximate maximum number of forest parts that a task reads for one shard of rows.
SECTION_PARTS = 256

_RESULT_SCHEMA = struct(forecast_value=DOUBLE, message=STRING)

# Partial aggregates of the leaves a row has reached, and the sections that contain its remaining leaves.
_LEAF_STATS_SCHEMA = struct(
    leaf_sum=DOUBLE, leaf_min=DOUBLE, leaf_max=DOUBLE, n_leaves=BIGINT, sections=BIGINTS
)

# Sentinel ``part`` values that sort a shard's rows first, then the model, then its parts (which have IDs >= 0).
_ROWS, _MODEL = -2, -1


def score(
    df: DataFrame,
    registry: RegistrySnapshot,
    model_types: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Add a ``forecast_value`` to each row using the model version given by its ``run_id``. Rows must be distinct.

    Rows without a model get null. If a custom feature is undefined or not finite, or a user-defined regressor
    raises an exception, the affected rows get an error ``message`` instead. The scoring input columns are dropped.
    """
    has_invalid_features = col("feature_names").isNotNull() & ~all_finite(
        col("features")
    )
    df = (
        df.withColumn("features", stored_model_inputs(settings.features))
        .withColumn(
            "message",
            when(
                has_invalid_features,
                "a feature of the model is undefined or not finite",
            ),
        )
        .withColumn(
            "forecast_value",
            when((col("model_type") == LINEAR) & isnull("message"), linear_blend()),
        )
        .drop("forecasts", *_MODEL_TERM_COLUMNS)
    )
    learners = get_learners(model_types, settings)
    if not learners:
        return df.drop("features")

    needs_udf = (
        col("model_type").isin(*learners)
        & col("run_id").isNotNull()
        & isnull("message")
    )
    df = materialize(df.withColumn("features", when(needs_udf, col("features"))))
    unscored_df = df.where(needs_udf).drop(*_RESULT_SCHEMA.names)
    # The store retains the trees of every training run, so filter by training date to avoid scanning them all.
    date_filter = build_day_range_filter(unscored_df, "trained_at")
    has_parts = registry.parts is not None and FOREST in learners
    scored_df = apply_models(
        unscored_df,
        with_row_address(registry.versions.where(date_filter), LARGE_MODEL_COLUMNS),
        (
            with_row_address(registry.parts.where(date_filter), LARGE_MODEL_COLUMNS)
            if has_parts
            else None
        ),
        "run_id",
        lambda shard: learners[shard["model_type"][0].as_py()],
        settings.task_rows,
    )
    return scored_df.unionByName(df.where(~needs_udf).drop("features"))


def apply_models(
    df: DataFrame,
    models: DataFrame,
    parts: DataFrame | None,
    key: str,
    get_learner: Callable[[pa.RecordBatch], Learner],
    task_rows: int,
) -> DataFrame:
    """Score each row with the model that matches on ``key``, replacing ``features`` with the result columns.

    ``df`` must be distinct and materialized. ``models`` and ``parts`` must come from ``with_row_address``.
    """
    id_schema = df.drop("features").schema
    section_key = [key, "section"]

    def score_sections(
        df: DataFrame, models: DataFrame, parts: DataFrame | None, schema: StructType
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def score_shard(
            shard: pa.RecordBatch, artifacts: Iterator[Model]
        ) -> pa.RecordBatch:
            available = dict(zip(shard.schema.names, shard.columns)) | _apply_model(
                get_learner(shard), shard, artifacts
            )
            columns = {
                field.name: available.get(field.name, pa.nulls(len(shard), field.type))
                for field in arrow_schema
            }
            return pa.record_batch(columns).cast(arrow_schema)

        return apply_to_shards(
            df, models, parts, section_key, score_shard, schema, task_rows
        )

    n_sectioned = 0
    if parts is not None:
        n_sections_expr = (
            f"shiftleft(1L, int(ceil(log2(count / {SECTION_PARTS})))) AS n_sections"
        )
        large_forests = parts.groupBy(key).count().where(col("count") > SECTION_PARTS)
        section_counts, n_sectioned = materialize_and_count(
            large_forests.selectExpr(key, n_sections_expr)
        )
    if not n_sectioned:
        single_section_dfs = (
            frame and frame.withColumn("section", lit(0))
            for frame in (df, models, parts)
        )
        return score_sections(*single_section_dfs, struct(id_schema, _RESULT_SCHEMA))

    models, parts = (
        frame.join(section_counts, key, "left").fillna(1, "n_sections")
        for frame in (models, parts)
    )
    models = models.withColumn("section", expr("explode(sequence(0L, n_sections - 1))"))
    parts = parts.withColumn("section", expr("part % n_sections"))
    first_input = df.withColumn("section", lit(0).cast("long"))
    first_pass = materialize(
        score_sections(
            first_input,
            models,
            parts,
            struct(df.schema, _RESULT_SCHEMA, _LEAF_STATS_SCHEMA),
        )
    )
    second_input = first_pass.select(*df.columns, explode("sections").alias("section"))
    second_pass = score_sections(
        second_input, models, parts, struct(id_schema, _LEAF_STATS_SCHEMA)
    )
    clipped_mean = expr(
        "greatest(min(leaf_min), least(max(leaf_max), sum(leaf_sum) / sum(n_leaves))) AS forecast_value"
    )
    aggregated_df = (
        union_all([first_pass.where("sections IS NOT NULL"), second_pass])
        .groupBy(*id_schema.names)
        .agg(clipped_mean)
    )
    return union_all(
        [
            first_pass.where("sections IS NULL").select(
                *id_schema.names, *_RESULT_SCHEMA.names
            ),
            aggregated_df,
        ]
    )


def apply_to_shards(
    df: DataFrame,
    models: DataFrame,
    parts: DataFrame | None,
    key: Sequence[str],
    func: Callable[[pa.RecordBatch, Iterator[Model]], pa.RecordBatch],
    schema: StructType,
    task_rows: int,
) -> DataFrame:
    """Split each key's rows, which must be distinct, into shards of about ``task_rows`` and call ``func`` on each.

    ``func`` also receives an iterator over the key's model followed by its parts, loaded lazily by row address.
    Models stored next to each other go to the same task in storage order, so each file is read roughly once.
    """
    key, required_columns = list(key), {
        *key,
        *ADDRESS_COLUMNS,
        *LARGE_MODEL_COLUMNS,
        "part",
        "intercept",
        "n_sections",
    }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model_reader = RowReader(LARGE_MODEL_COLUMNS)
        part_reader = RowReader(LARGE_MODEL_COLUMNS)

        def load_artifact(
            group_key: dict, group_batches: Iterator[pa.RecordBatch]
        ) -> Model:
            row = next(group_batches)
            reader = model_reader if group_key["part"] == _MODEL else part_reader
            metadata = {
                name: row[name][0].as_py()
                for name in ("intercept", "n_sections")
                if name in row.schema.names
            }
            return group_key | metadata | load_model(reader.read(row))

        groups = iter_sorted_groups(batches, [*key, "shard", "part"])
        for _, shard_groups in groupby(groups, lambda group: group[0] | {"part": None}):
            group_key, group_batches = next(shard_groups)
            if group_key["part"] == _ROWS:
                yield func(
                    combine_batches(group_batches),
                    (load_artifact(*group) for group in shard_groups),
                )

    locations = models.select(
        *key, locality_key(*key), xxhash64("stored_file"), "stored_row"
    )
    shard_counts = (
        df.groupBy(*key)
        .count()
        .select(*key, shard_count("count", task_rows).alias("n_shards"))
    )
    shard_plan = materialize(
        shard_counts.join(locations.toDF(*key, "nearby", "file", "place"), key)
    )
    artifacts = union_all(
        [models.withColumn("part", lit(_MODEL)), *([] if parts is None else [parts])]
    )
    artifacts = artifacts.select(
        *(name for name in artifacts.columns if name in required_columns)
    )
    replicated_artifacts = artifacts.join(shard_plan, key).withColumn(
        "shard", expr("explode(sequence(0L, n_shards - 1))")
    )
    sharded_df = df.join(shard_plan, key).withColumn(
        "shard", assign_shard(df.columns, col("n_shards"))
    )
    return (
        union_all([sharded_df.withColumn("part", lit(_ROWS)), replicated_artifacts])
        .repartition(reader_count(df.sparkSession), "nearby", *key[1:], "shard")
        .sortWithinPartitions("file", "place", *key, "shard", "part")
        .mapInArrow(process_partition, schema)
    )


def _apply_model(
    learner: Learner, shard: pa.RecordBatch, artifacts: Iterator[Model]
) -> dict:
    model = next(artifacts)
    features = column_to_matrix(shard, "features")
    if model["trees"] is not None and (model["trees"].feature == LINK).any():
        return _traverse_forest_section(
            model["trees"],
            artifacts,
            features,
            model["section"],
            model.get("n_sections", 1),
        )
    try:
        return {"forecast_value": learner.predict(model, features)}
    except learner.farm_errors as error:
        return {"message": [format_error(error)] * len(shard)}


def _traverse_forest_section(
    crowns: Trees,
    parts: Iterator[Model],
    features: np.ndarray,
    section: int,
    n_sections: int,
) -> dict:
    """Aggregate the leaf values that each row reaches in one section of a forest.

    Leaves in ``crowns``, the top levels of the trees, belong to section 0.
    """
    leaf_sum = np.zeros(len(features))
    n_leaves = np.zeros(len(features), np.int64)
    leaf_min = np.full(len(features), np.inf)
    leaf_max = np.full(len(features), -np.inf)

    def accumulate_leaves(row_indices: np.ndarray, trees: Trees) -> None:
        for block in split_into_blocks(row_indices, trees):
            nodes = trees.leaves(features[block])
            values = trees.leaf_value[nodes]
            is_leaf = trees.feature[nodes] == LEAF
            leaf_sum[block] += values.sum(axis=0, where=is_leaf)
            n_leaves[block] += is_leaf.sum(axis=0)
            leaf_min[block] = np.minimum(
                leaf_min[block], values.min(axis=0, where=is_leaf, initial=np.inf)
            )
            leaf_max[block] = np.maximum(
                leaf_max[block], values.max(axis=0, where=is_leaf, initial=-np.inf)
            )

    @lru_cache(maxsize=1)
    def route_to_parts(tree_index: int) -> np.ndarray:
        crown = crowns.take([tree_index])
        (nodes,) = crown.leaves(features)
        return np.where(crown.feature[nodes] == LINK, crown.left_child[nodes], -1)

    # A row routed to a part traverses all of that part's trees, so only the link to the first one is needed.
    entry_nodes = np.flatnonzero((crowns.feature == LINK) & (crowns.right_child == 0))
    tree_by_part = dict(
        zip(
            crowns.left_child[entry_nodes].tolist(),
            np.searchsorted(crowns.sizes.cumsum(), entry_nodes, "right"),
        )
    )
    missing_parts = {
        part_id for part_id in tree_by_part if part_id % n_sections == section
    }
    for part in parts:
        missing_parts.remove(part["part"])
        accumulate_leaves(
            np.flatnonzero(route_to_parts(tree_by_part[part["part"]]) == part["part"]),
            part["trees"],
        )
    if missing_parts:
        raise ValueError("a forest links to parts that its model store does not have")
    if section == 0:
        accumulate_leaves(np.arange(len(features)), crowns)
    if n_sections == 1:
        return {"forecast_value": np.clip(leaf_sum / n_leaves, leaf_min, leaf_max)}

    leaf_stats = dict(
        zip(_LEAF_STATS_SCHEMA.names, (leaf_sum, leaf_min, leaf_max, n_leaves))
    )
    if section == 0:
        row_sections = np.sort(
            np.column_stack(
                [
                    route_to_parts(tree_index).clip(0) % n_sections
                    for tree_index in set(tree_by_part.values())
                ]
            )
        )
        is_new = np.diff(row_sections, prepend=np.int32(0)) > 0
        leaf_stats["sections"] = pa.ListArray.from_arrays(
            np.append(0, is_new.sum(axis=1).cumsum()), row_sections[is_new]
        )
    return leaf_stats
