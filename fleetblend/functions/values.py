"""Missing values and error metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr, isnull, lit, nanvl, when


def nan_to_null(value_col: str) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it through averages."""
    return expr(f"nanvl({value_col}, NULL)").alias(value_col)


def metric_value(models: DataFrame, metric: str) -> Column:
    """Read a metric from the model's ``metrics`` map if it has one, otherwise from the column of that name."""
    value = col(metric) if metric in models.columns else lit(None).cast("double")
    if "metrics" in models.columns:
        value = when(isnull("metrics"), value).otherwise(col("metrics")[metric])
    return nanvl(value, lit(None))


def round_metric(metric: Column | str, decimals: int = 2) -> Column:
    """Round a metric half-even for reporting and validation.

    Floating-point error depends on summation order, so it is rounded off first to keep ties deterministic.
    """
    return bround(F.round(metric, decimals + 6), decimals)


def _mean_sql(value: str, weight: str | None) -> str:
    return (
        f"avg({value})"
        if weight is None
        else f"sum({weight} * ({value})) / sum({weight})"
    )


def mae(error: str, weight: str | None = None) -> Column:
    """Return the mean absolute error aggregate, optionally weighted by ``weight``."""
    return expr(_mean_sql(f"abs({error})", weight))


def rmse(error: str, weight: str | None = None) -> Column:
    """Return the root mean squared error aggregate, optionally weighted by ``weight``."""
    return expr(f"sqrt({_mean_sql(f'({error}) * ({error})', weight)})")


def rounded_error_metrics(error: str, weight: str | None = None) -> list[Column]:
    """Return the ``mae`` and ``rmse`` aggregates, rounded for reporting."""
    return [
        round_metric(mae(error, weight)).alias("mae"),
        round_metric(rmse(error, weight)).alias("rmse"),
    ]


def unrounded_error_metrics(error: str) -> list[Column]:
    """Return the unrounded ``bias``, ``mae`` and ``rmse`` aggregates."""
    return [
        expr(f"avg({error}) AS bias"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
    ]
