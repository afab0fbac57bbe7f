"""Data quality and model checks. Failures are returned as rows, so one invalid farm never blocks the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    when,
)

from fleetblend.functions.features import count_present, provider_values
from fleetblend.functions.values import metric_value, nan_to_null
from fleetblend.settings import MetricBounds, Settings

READY = "ready"


def violation_counts(value_col: str, settings: Settings) -> list[Column]:
    """Build the ``n_missing``, ``n_negative`` and ``n_too_large`` aggregates. The column must not contain NaN."""
    return [
        expr(f"count_if({value_col} IS NULL) AS n_missing"),
        expr(f"count_if({value_col} < 0) AS n_negative"),
        count_if(col(value_col) > settings.power_max).alias("n_too_large"),
    ]


def check_values(
    assets: DataFrame, df: DataFrame, value_col: str, minimum: float, maximum: float
) -> DataFrame:
    """Run the ``not_empty``, ``negative``, ``null`` and ``range`` checks on every asset's values.

    Returns ``(asset_id, check_name, violations, passed)``. The range is inclusive, and a
    missing value violates only the ``null`` check.
    """
    value = nan_to_null(value_col)
    violations = {
        "negative": value < 0,
        "null": value.isNull(),
        "range": ~value.between(minimum, maximum),
    }
    counts = df.groupBy("asset_id").agg(
        *(count_if(condition).alias(name) for name, condition in violations.items())
    )
    return (
        assets.select("asset_id")
        .join(counts, "asset_id", "left")
        .withColumn("not_empty", col("range").isNull().cast("bigint"))
        .fillna(0, list(violations))
        .unpivot("asset_id", ["not_empty", *violations], "check_name", "violations")
        .withColumn("passed", expr("violations = 0"))
    )


def training_status_column(settings: Settings) -> Column:
    """Return the first reason a farm cannot be trained, or ``ready``. A single invalid row rejects the farm.

    Requires the per-farm columns ``n_rows``, ``n_days``, ``n_out_of_range``, ``n_missing`` and ``n_infinite``.
    """
    return expr(f"""
        CASE WHEN n_rows = 0 THEN 'no_data'
             WHEN n_out_of_range > 0 THEN 'out_of_range'
             WHEN n_missing > 0 THEN 'missing_target'
             WHEN n_rows < {settings.min_training_rows:d} THEN 'too_few_rows'
             WHEN n_days < 2 THEN 'too_few_days'
             WHEN n_infinite > 0 THEN 'infinite_feature'
             ELSE '{READY}' END""")


def with_run_status(runs: DataFrame, champions: DataFrame) -> DataFrame:
    """Add the champion's ``model_version`` and a ``status`` to rows of ``(asset_id, model_type, n_targets)``."""
    status_expr = f"""
        CASE WHEN n_targets = 0 THEN 'no_data'
             WHEN model_version IS NULL THEN 'no_champion'
             ELSE '{READY}' END"""
    join_keys = ["asset_id", "model_type"]
    joined = runs.fillna(0, "n_targets").join(
        champions.select(*join_keys, "model_version"), join_keys, "left"
    )
    return joined.withColumn("status", expr(status_expr))


def check_provider_coverage(df: DataFrame) -> DataFrame:
    """Check per asset that at least one of its ``providers`` has a non-imputed value in every row."""
    exploded = df.select(
        "asset_id",
        (count_present() == 0).alias("blank"),
        posexplode(provider_values()).alias("slot", "value"),
    )
    provider_counts = exploded.groupBy("asset_id", "slot").agg(
        expr("count(*) AS n_rows"),
        expr("count(value) AS n_own"),
        expr("count_if(blank) AS n_blank"),
    )
    return provider_counts.groupBy("asset_id").agg(
        expr("max(n_rows) AS n_rows"),
        expr("int(count(*)) AS n_providers"),
        expr("int(count_if(n_own = n_rows)) AS n_complete"),
        expr("max(n_blank) AS n_blank_rows"),
        expr("bool_or(n_own = n_rows) AS passed"),
    )


def validate_model_metrics(
    models: DataFrame, metric_bounds: Sequence[MetricBounds]
) -> DataFrame:
    """Check metrics against their bounds, adding ``passed`` and the first ``failed_metric`` with its ``reason``.

    Values are read from the ``metrics`` map column if it exists, and otherwise from columns named after each metric.
    The reason is ``missing`` (null, NaN or absent), ``above_max`` or ``below_min``.
    """
    failures = []
    for bounds in metric_bounds:
        value = metric_value(models, bounds.metric)
        reason = when(value.isNull(), "missing")
        if bounds.maximum is not None:
            reason = reason.when(value > bounds.maximum, "above_max")
        if bounds.minimum is not None:
            reason = reason.when(value < bounds.minimum, "below_min")
        failures.append(when(reason.isNotNull(), array(lit(bounds.metric), reason)))
    failure = coalesce(*failures, lit(None).cast("array<string>"))
    return models.withColumns(
        {"passed": failure.isNull(), "failed_metric": failure[0], "reason": failure[1]}
    )
