"""Serialization of fitted models between Spark tasks and tables.

A task writes a model's trees once, packed into the binary ``nodes`` column. Later joins and shuffles carry only
the model's row address, until the model is loaded for scoring or written to the model store.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from fleetblend.models.learners import Model
from fleetblend.models.trees import Trees
from fleetblend.sources import schemas
from fleetblend.sources.addresses import fetch_by_address, chunk_by_size
from fleetblend.sources.schemas import (
    BIGINT,
    BINARY,
    DOUBLE,
    DOUBLES,
    FITTED_MODEL,
    STRING,
    struct,
)

# Columns of a model or forest part that can hold large values.
LARGE_MODEL_COLUMNS = ("trees", "nodes", "payload")

# ``baseline_rmse`` is the test RMSE of always predicting the training mean.
ERRORS_SCHEMA = struct(
    mae=DOUBLE,
    rmse=DOUBLE,
    metrics=schemas.METRICS,
    baseline_rmse=DOUBLE,
    message=STRING,
)

# A model's tree count, and the maximum number of distinct split features in any one tree.
TREE_SHAPE_SCHEMA = struct(n_trees=schemas.INT, tree_features=schemas.INT)

# Output schema of the training tasks. A row with ``first_tree`` set holds a forest part or the top levels
# (``crowns``) of some of the forest's trees, plus one row of the ``gains`` matrix per tree. Any other row with
# ``part`` set holds a regressor fitted on a single shard.
FITS_SCHEMA = struct(
    struct(
        asset_id=BIGINT,
        intercept=DOUBLE,
        importances=DOUBLES,
        nodes=BINARY,
        payload=BINARY,
    ),
    ERRORS_SCHEMA,
    TREE_SHAPE_SCHEMA,
    part=BIGINT,
    first_tree=BIGINT,
    crowns=BINARY,
    gains=schemas.DOUBLE_MATRIX,
)

_STORED_ARTIFACTS_SCHEMA = struct(trees=FITTED_MODEL["trees"].dataType, payload=BINARY)


def to_record_batch(row: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Convert one row to a record batch, packing any ``trees`` into ``nodes``."""
    return next(to_record_batches([row], schema))


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Like ``to_record_batch``, for many rows. Small models share a batch to reduce Spark's per-batch overhead."""

    def pack_trees(row: dict) -> dict:
        packed_fields = (
            {}
            if row.get("trees") is None
            else {"nodes": row["trees"].pack(), "trees": None}
        )
        return {"importances": [], **row, **packed_fields}

    for chunk in chunk_by_size(
        map(pack_trees, rows),
        lambda row: sum(len(row.get(name) or b"") for name in LARGE_MODEL_COLUMNS),
    ):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def load_model(row: pa.RecordBatch) -> Model:
    """Load ``trees`` and ``payload`` from whichever ``LARGE_MODEL_COLUMNS`` are set in a single-row batch."""
    fields = {
        name: values[0]
        for name, values in zip(row.schema.names, row.columns)
        if values[0].is_valid
    }
    if "nodes" in fields:
        trees = Trees.unpack(fields["nodes"].as_py())
    else:
        trees = (
            Trees.from_arrow(fields["trees"].values)
            if len(fields.get("trees", ()))
            else None
        )
    return {
        "trees": trees,
        "payload": fields["payload"].as_py() if "payload" in fields else None,
    }


def with_trees(models: DataFrame, key: str = "run_id") -> DataFrame:
    """Replace each model's row address, if present, with its ``trees`` and ``payload`` in model store format."""
    empty_trees = pa.array(
        [[]], to_arrow_type(_STORED_ARTIFACTS_SCHEMA["trees"].dataType)
    )

    def to_store_columns(row: pa.RecordBatch) -> list:
        trees, payload = load_model(row).values()
        trees_array = (
            empty_trees
            if trees is None
            else pa.ListArray.from_arrays([0, len(trees.sizes)], trees.to_arrow())
        )
        return [trees_array, pa.array([payload], pa.binary())]

    return (
        fetch_by_address(
            models, key, LARGE_MODEL_COLUMNS, to_store_columns, _STORED_ARTIFACTS_SCHEMA
        )
        if "stored_file" in models.columns
        else models
    )


def with_nodes(parts: DataFrame, key: str = "run_id") -> DataFrame:
    """Replace each forest part's row address with its ``nodes``."""
    return fetch_by_address(
        parts,
        key,
        LARGE_MODEL_COLUMNS,
        lambda row: [row["nodes"]],
        struct(nodes=BINARY),
    )
