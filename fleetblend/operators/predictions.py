"""Build prediction table rows and deduplicate writes to the table."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, expr, lit

from fleetblend.functions.values import nan_to_null
from fleetblend.operators.relational import latest_per_key
from fleetblend.sources.schemas import PREDICTION_KEY, PREDICTIONS

SERIES_KEY = ["asset_id", "model_type_id", "prediction_date"]

_LIMIT_COLUMNS = ("lower_limit", "upper_limit")


def lookup_model_type_id(type_ids: Mapping[str, int]) -> Column:
    """Map the ``model_type`` column to its id."""
    id_map = create_map(*map(lit, chain.from_iterable(type_ids.items()))).cast(
        "map<string, bigint>"
    )
    return id_map[col("model_type")]


def to_prediction_rows(
    scored: DataFrame, type_ids: Mapping[str, int], *extra_columns: str
) -> DataFrame:
    """Project scored rows to the prediction schema plus ``extra_columns``. Missing limit columns are set to null."""
    missing_limits = {
        limit: lit(None).cast("double")
        for limit in _LIMIT_COLUMNS
        if limit not in scored.columns
    }
    return scored.withColumns(
        {"model_type_id": lookup_model_type_id(type_ids), **missing_limits}
    ).select(*PREDICTIONS.names, *extra_columns)


def deduplicate_writes(writes: DataFrame) -> DataFrame:
    """Keep the write with the highest ``write_id`` per key and convert NaN limits to null."""
    latest_writes = latest_per_key(writes, PREDICTION_KEY, "write_id")
    return latest_writes.withColumns(
        {limit: nan_to_null(limit) for limit in _LIMIT_COLUMNS}
    )


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction and the run count, ``n_runs``, per asset, model type and target time."""
    latest = latest_per_key(
        predictions, SERIES_KEY, "available_date", expr("count(*) AS n_runs")
    )
    return latest.select(*PREDICTIONS.names, "n_runs")
