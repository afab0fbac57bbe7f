"""Declared schemas of the tables that the service reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
BIGINTS = ArrayType(BIGINT)
DOUBLES = ArrayType(DOUBLE)
DOUBLE_MATRIX = ArrayType(DOUBLES)
FORECAST_MAP = MapType(BIGINT, DOUBLE)
METRICS = MapType(STRING, DOUBLE)


def struct(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by the named ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


MODEL_KEY = ["client_name", "model_type", "asset_id"]
PREDICTION_KEY = ["asset_id", "model_type_id", "available_date", "prediction_date"]

ASSETS = struct(id=BIGINT, asset_type_id=BIGINT)
NAMES = struct(id=BIGINT, name=STRING)
READINGS = struct(farm_id=BIGINT, read_at=TIMESTAMP, power_real=DOUBLE)

# ``available_date`` is the forecast's issue time and ``prediction_date`` is its target time.
FORECASTS = struct(
    asset_id=BIGINT,
    available_date=TIMESTAMP,
    prediction_date=TIMESTAMP,
    provider_id=BIGINT,
    forecast_value=DOUBLE,
)
FORECAST_TEXT = struct(**dict.fromkeys(FORECASTS.names, STRING))
DELIVERIES = struct(struct(delivery_id=BIGINT), FORECAST_TEXT)

# For predictions, ``available_date`` is the start time of the run that produced them.
PREDICTIONS = struct(
    asset_id=BIGINT,
    model_type_id=BIGINT,
    available_date=TIMESTAMP,
    prediction_date=TIMESTAMP,
    forecast_value=DOUBLE,
    lower_limit=DOUBLE,
    upper_limit=DOUBLE,
)
PREDICTION_WRITES = struct(struct(write_id=BIGINT), PREDICTIONS)

# A tree is an array of nodes with the root at index 0. Leaves have ``feature`` -1. Split nodes route to
# ``left_child`` if the value at index ``feature`` is at most ``threshold``, otherwise to ``right_child``.
TREE_NODE = struct(
    feature=INT, threshold=DOUBLE, left_child=INT, right_child=INT, leaf_value=DOUBLE
)
FITTED_MODEL = struct(
    intercept=DOUBLE,
    coefficients=DOUBLES,
    importances=DOUBLES,
    trees=ArrayType(ArrayType(TREE_NODE)),
)
PARAMS = ArrayType(struct(param_name=STRING, param_value=STRING))

_RUN_FIELDS = struct(
    run_id=STRING, client_name=STRING, model_type=STRING, asset_id=BIGINT
)
_TRAINING_FIELDS = struct(
    trained_at=TIMESTAMP, params=PARAMS, mae=DOUBLE, rmse=DOUBLE, providers=BIGINTS
)
MODEL_CANDIDATES = struct(_RUN_FIELDS, _TRAINING_FIELDS, FITTED_MODEL)
MODEL_VERSIONS = struct(
    _RUN_FIELDS, struct(model_version=INT), _TRAINING_FIELDS, FITTED_MODEL
)
MODEL_ALIASES = struct(
    seq=BIGINT,
    client_name=STRING,
    model_type=STRING,
    asset_id=BIGINT,
    alias_name=STRING,
    model_version=INT,
)

# A model version plus the model store's metadata. ``payload`` holds a fitted user-defined regressor. Models trained
# on a task's custom features list them in ``feature_names``, and ``providers`` then holds only the feature indices.
STORED_VERSIONS = struct(
    MODEL_VERSIONS,
    run_name=STRING,
    input_example=DOUBLES,
    feature_names=ArrayType(STRING),
    metrics=METRICS,
    payload=BINARY,
)

# Large forests are split across multiple rows. A node with ``feature`` -2 is a pointer to the tree at index
# ``right_child`` in part number ``left_child``. Each part's trees are serialized in the ``Trees.pack`` format.
MODEL_PARTS = struct(run_id=STRING, trained_at=TIMESTAMP, part=INT, nodes=BINARY)

RUN_REQUESTS = struct(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    job_kind=STRING,
    model_type=STRING,
    asset_id=BIGINT,
    start_date=TIMESTAMP,
)
RESOLVED_REQUESTS = struct(
    request_id=BIGINT,
    asset_id=BIGINT,
    job_kind=STRING,
    model_type=STRING,
    status=STRING,
    model_type_id=BIGINT,
    start_date=TIMESTAMP,
    end_date=TIMESTAMP,
)

TRAINING_OUTCOMES = struct(
    run_id=STRING,
    trained_at=TIMESTAMP,
    model_type=STRING,
    asset_id=BIGINT,
    status=STRING,
    n_rows=BIGINT,
    mae=DOUBLE,
    rmse=DOUBLE,
    metrics=METRICS,
    baseline_rmse=DOUBLE,
    n_trees=INT,
    tree_features=INT,
    accepted=BOOLEAN,
    failed_metric=STRING,
    reason=STRING,
    model_version=INT,
    message=STRING,
)
PREDICTION_OUTCOMES = struct(
    asset_id=BIGINT,
    model_type=STRING,
    available_date=TIMESTAMP,
    status=STRING,
    n_targets=BIGINT,
    model_version=INT,
    message=STRING,
)

CLIENT_TABLES = {
    "asset": ASSETS,
    "asset_type": NAMES,
    "ml_model_type": NAMES,
    "power_forecast_data": FORECASTS,
    "farm_data_power_real": READINGS,
}
TABLES = {
    **CLIENT_TABLES,
    "forecast_delivery": DELIVERIES,
    "prediction_data": PREDICTIONS,
    "prediction_writes": PREDICTION_WRITES,
    "model_versions": MODEL_VERSIONS,
    "model_aliases": MODEL_ALIASES,
    "model_candidates": MODEL_CANDIDATES,
    "run_requests": RUN_REQUESTS,
}

# Asset ID column of each of the two history tables.
ASSET_COLUMNS = {"power_forecast_data": "asset_id", "farm_data_power_real": "farm_id"}

# Timestamp column used to cluster each large table on disk and to partition it for parallel reads.
TIME_COLUMNS = {
    "power_forecast_data": "prediction_date",
    "farm_data_power_real": "read_at",
    "prediction_data": "prediction_date",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def require_columns(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` unless ``actual_schema`` has every declared column of the table with the expected type.

    ``timestamp_ntz`` is accepted for timestamp columns and is read as UTC.
    """
    dtypes = {
        field.name.lower(): field.dataType.simpleString().removesuffix("_ntz")
        for field in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {dtypes.get(field.name, 'missing')}"
        for field in TABLES[table]
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
