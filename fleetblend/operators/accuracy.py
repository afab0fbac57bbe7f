"""Accuracy of the providers' raw forecasts against measured power."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetblend.operators.forecasts import (
    CELL_KEY,
    TARGET_KEY,
    build_offers,
    list_providers,
    read_forecasts,
)
from fleetblend.operators.readings import compute_actuals, read_readings
from fleetblend.settings import Settings
from fleetblend.sources.readers import Period, Source


def join_offers_with_actuals(
    source: Source, settings: Settings, min_target_time: datetime | None = None
) -> DataFrame:
    """Join the offers of every issue to their ``actual``, dropping targets without a measurement."""
    forecasts = read_forecasts(
        source, min_target_time and Period("prediction_date", min_target_time)
    )
    readings = read_readings(
        source, min_target_time and Period("read_at", min_target_time)
    )
    return build_offers(forecasts, list_providers(forecasts)).join(
        compute_actuals(readings, settings), TARGET_KEY
    )


def compute_cell_errors(source: Source, settings: Settings) -> DataFrame:
    """Compute the ``error`` (forecast minus actual) of every cell whose target has a measurement."""
    cells = join_offers_with_actuals(source, settings).selectExpr(
        "*", "explode(forecasts) AS (provider_id, power_forecast)"
    )
    return cells.selectExpr(*CELL_KEY, "power_forecast - actual AS error")


def compute_error_correlations(source: Source, settings: Settings) -> DataFrame:
    """Compute the Pearson ``correlation`` of each provider pair's errors over their ``n_shared`` common offers.

    An offer has few providers, so pairs are generated within its row and only per-pair moments are shuffled.
    The correlation is null if either provider's errors are constant.
    """
    errors_expr = "map_entries(transform_values(forecasts, (provider, value) -> value - actual)) AS errors"
    both_vary = "min(a.value) < max(a.value) AND min(b.value) < max(b.value)"
    correlation_expr = "try_divide(covar_pop(a.value, b.value), stddev_pop(a.value) * stddev_pop(b.value))"
    return (
        join_offers_with_actuals(source, settings)
        .selectExpr(errors_expr)
        .selectExpr("errors", "posexplode(errors) AS (slot, a)")
        .selectExpr("a", "explode(slice(errors, slot + 2, size(errors))) AS b")
        .groupBy(expr("a.key AS provider_a"), expr("b.key AS provider_b"))
        .agg(
            expr("count(*) AS n_shared"),
            expr(f"IF({both_vary}, {correlation_expr}, NULL) AS correlation"),
        )
    )
