"""Validate requests to the train and predict entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from fleetblend.functions.times import shift_time, truncate_to_seconds
from fleetblend.settings import Settings

ACCEPTED = "accepted"
TRAIN, PREDICT = "train", "predict"

_FLEET_SLICES = 64


def model_type_ids(model_types: DataFrame, settings: Settings) -> DataFrame:
    """Return ``(model_type, model_type_id)`` for each configured type, using the lowest id with that exact name."""
    configured_types = model_types.filter(col("name").isin(*settings.model_types))
    return configured_types.groupBy(col("name").alias("model_type")).agg(
        expr("min(id) AS model_type_id")
    )


def validate_requests(
    requests: DataFrame, farms: DataFrame, model_types: DataFrame, settings: Settings
) -> DataFrame:
    """Assign each request a ``status``, and add the model type id and horizon to accepted requests.

    The status is ``bad_job``, ``bad_model``, ``not_a_farm`` or ``accepted``, whichever applies
    first. A fleet-wide request remains a single row with a null asset id.
    """
    status_sql = f"""
        CASE WHEN job_kind NOT IN ('{TRAIN}', '{PREDICT}') THEN 'bad_job'
             WHEN model_type_id IS NULL THEN 'bad_model'
             WHEN asset_id IS NOT NULL AND is_farm IS NULL THEN 'not_a_farm'
             ELSE '{ACCEPTED}' END"""
    model_type = coalesce(
        expr("nullif(model_type, '')"), lit(settings.default_model_type)
    )
    validated = (
        requests.withColumn("model_type", model_type)
        .join(model_type_ids(model_types, settings), "model_type", "left")
        .join(farms.selectExpr("asset_id", "true AS is_farm"), "asset_id", "left")
        .withColumn("status", expr(status_sql))
    )
    is_accepted = col("status") == ACCEPTED
    start = when(
        is_accepted & (col("job_kind") == PREDICT),
        coalesce("start_date", truncate_to_seconds("requested_at")),
    )
    return validated.select(
        "request_id",
        "asset_id",
        "job_kind",
        "model_type",
        "status",
        when(is_accepted, col("model_type_id")).alias("model_type_id"),
        start.alias("start_date"),
    ).withColumn("end_date", shift_time("start_date", settings.horizon))


def expand_fleet_requests(validated: DataFrame, farms: DataFrame) -> DataFrame:
    """Expand each accepted request with a null asset id into one row per farm.

    Uses a salted join: farms are hashed into slices and each request is replicated to every slice. The slices
    expand in parallel, neither side has to fit in one task, and the join produces no rows that are later discarded.
    """
    is_fleet_wide = (col("status") == ACCEPTED) & col("asset_id").isNull()
    slice_ids = expr(f"explode(sequence(0, {_FLEET_SLICES - 1}))")
    salted_farms = farms.selectExpr(
        "asset_id", f"pmod(hash(asset_id), {_FLEET_SLICES}) AS slice"
    )
    expanded = (
        validated.filter(is_fleet_wide)
        .drop("asset_id")
        .withColumn("slice", slice_ids)
        .join(salted_farms, "slice")
    )
    return validated.filter(~is_fleet_wide).unionByName(expanded.drop("slice"))
