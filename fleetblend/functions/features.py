"""Build model input features from provider forecasts.

Pivoted forecasts are stored as ``forecasts map<bigint, double>``, mapping provider to value.
Each model looks them up using its own ``providers array<bigint>``. This keeps the schema stable
as providers are added or removed, and no farm's features depend on another farm's providers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    isnull,
    lit,
    map_from_arrays,
    map_values,
    transform,
    when,
)


def _sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (total, item) -> total + item)"


def _mean_sql(array_sql: str) -> str:
    return f"try_divide({_sum_sql(array_sql)}, size({array_sql}))"


def _let_sql(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so Spark does not re-evaluate the value inside every lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _provider_values_sql(forecasts_col: str, providers_col: str) -> str:
    return f"transform({providers_col}, provider -> {forecasts_col}[provider])"


def provider_values(
    forecasts_col: str = "forecasts", providers_col: str = "providers"
) -> Column:
    """Return the forecast values in provider list order, with null for missing providers."""
    return expr(_provider_values_sql(forecasts_col, providers_col))


def imputed_features(
    forecasts_col: str = "forecasts", providers_col: str = "providers"
) -> Column:
    """Return the forecast values in provider list order, with missing values imputed.

    A missing value is replaced by the mean of the listed providers that are present, or 0 if all are missing.
    Unlisted providers are ignored.
    """
    fill_sql = _let_sql(
        "mean",
        _mean_sql("array_compact(own)"),
        "transform(own, value -> coalesce(value, mean, 0D))",
    )
    imputed_sql = _let_sql(
        "own", _provider_values_sql(forecasts_col, providers_col), fill_sql
    )
    # Spark interprets lambdas (no codegen), so skip them when the map keys match the provider list exactly.
    return expr(
        f"IF(map_keys({forecasts_col}) = {providers_col}, map_values({forecasts_col}), {imputed_sql})"
    )


def task_features(features: Mapping[str, str]) -> Column:
    """Return a task's custom features (see ``Settings.features``) as an array, in definition order."""
    return array(*_task_columns(features)).cast("array<double>")


def _task_columns(features: Mapping[str, str]) -> list[Column]:
    return [expr(sql).cast("double") for sql in features.values()]


def model_inputs(features: Mapping[str, str]) -> Column:
    """Return the inputs for a new model: the task's custom features if defined, otherwise ``imputed_features``."""
    return task_features(features) if features else imputed_features()


def stored_model_inputs(features: Mapping[str, str]) -> Column:
    """Return the inputs for a stored model, with null for any ``feature_names`` the task no longer defines."""
    by_name = map_from_arrays(
        lit(list(features)).cast("array<string>"), task_features(features)
    )
    feature_values = transform("feature_names", lambda name: by_name[name])
    return when(isnull("feature_names"), imputed_features()).otherwise(feature_values)


def count_present(
    forecasts_col: str = "forecasts", providers_col: str = "providers"
) -> Column:
    """Count the listed providers that have a value before imputation."""
    return expr(f"size(array_intersect({providers_col}, map_keys({forecasts_col})))")


def all_finite(values: Column) -> Column:
    """Check that all array elements, and the mean used for imputation, are non-null and finite."""
    return _is_finite(aggregate(values, lit(0.0), lambda acc, value: acc + value))


def has_finite_inputs(features: Mapping[str, str]) -> Column:
    """Apply the ``all_finite`` check to the task's custom features if defined, otherwise to the forecasts.

    Features are summed directly, since a lambda would force Spark to evaluate all their SQL in interpreted mode.
    """
    return (
        _is_finite(sum(_task_columns(features), lit(0.0)))
        if features
        else all_finite(map_values("forecasts"))
    )


def _is_finite(value: Column) -> Column:
    return (F.abs(value) < float("inf")).eqNullSafe(True)


def array_mean(array_col: str) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return expr(_mean_sql(array_col))


def provider_union(providers_col: str) -> Column:
    """Aggregate provider lists into their sorted union. Only distinct lists are buffered."""
    return expr(f"sort_array(array_distinct(flatten(collect_set({providers_col}))))")


def linear_blend(features_col: str = "features") -> Column:
    """Return ``intercept`` plus the dot product of ``coefficients`` and the features, without clipping."""
    return expr(
        f"intercept + {_sum_sql(f'zip_with(coefficients, {features_col}, (c, x) -> c * x)')}"
    )
