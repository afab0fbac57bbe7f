"""Distributed fitting of the non-negative linear blend for any number of groups of any size.

Each shard of a group is reduced to a small summary, and each group's summaries are then merged
and solved. No task holds more than one Arrow batch of rows at a time, and the fit is exact.

Input rows must have ``providers`` (sorted ascending, constant within a shard), ``features``, ``power_real``,
``weight`` and ``shard``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from fleetblend.functions.features import linear_blend, provider_values
from fleetblend.functions.values import rounded_error_metrics
from fleetblend.models.arrow import column, column_to_matrix, iter_sorted_groups
from fleetblend.models.least_squares import LeastSquaresSummary
from fleetblend.sources.schemas import BIGINT, BIGINTS, DOUBLE, DOUBLES, STRING, struct

FARM_KEY = ("asset_id",)
SUMMARY_SCHEMA = struct(providers=BIGINTS, factor=DOUBLES)
SOLUTION_SCHEMA = struct(
    SUMMARY_SCHEMA,
    intercept=DOUBLE,
    coefficients=DOUBLES,
    fit_rmse=DOUBLE,
    message=STRING,
)

_GROUPS_PER_BATCH = 1024


def summarize_shards(
    df: DataFrame, group_cols: Sequence[str] = FARM_KEY, in_place: bool = False
) -> DataFrame:
    """Compute one ``(providers, factor)`` summary for each shard of each group.

    Set ``in_place`` to skip the shuffle when the input is already partitioned by shard.
    """
    df = df.select(
        *group_cols, "shard", "providers", "features", "power_real", "weight"
    )
    return _reduce_groups(
        df, [*group_cols, "shard"], _summarize_rows, SUMMARY_SCHEMA, in_place
    ).drop("shard")


def summarize_leave_one_out(df: DataFrame) -> DataFrame:
    """For each farm shard and ``provider_id``, summarize the ``forecasts`` of all other providers.

    Missing values are imputed from the remaining providers only. Rows are shuffled once, not once per provider.
    """
    df = df.select(
        *FARM_KEY,
        "shard",
        "providers",
        provider_values().alias("own"),
        "power_real",
        "weight",
    )
    result_schema = struct(
        summaries=ArrayType(struct(SUMMARY_SCHEMA, provider_id=BIGINT))
    )
    shard_summaries = _reduce_groups(
        df, [*FARM_KEY, "shard"], _summarize_rows_leave_one_out, result_schema
    )
    return shard_summaries.selectExpr(*FARM_KEY, "inline(summaries)")


def solve(summaries: DataFrame, group_cols: Sequence[str] = FARM_KEY) -> DataFrame:
    """Merge each group's summaries and fit its model. The output keeps the merged summary for incremental updates.

    A group that cannot be fitted has a ``message`` instead of a model.
    """
    return _reduce_groups(
        summaries.select(*group_cols, *SUMMARY_SCHEMA.names),
        group_cols,
        _merge_and_solve,
        SOLUTION_SCHEMA,
    )


def fit(df: DataFrame, group_cols: Sequence[str] = FARM_KEY) -> DataFrame:
    """Fit one linear blend per group and return its ``intercept``, ``coefficients`` and ``fit_rmse``."""
    return solve(summarize_shards(df, group_cols), group_cols).drop(
        *SUMMARY_SCHEMA.names
    )


def with_residual(df: DataFrame) -> DataFrame:
    """Add a ``residual`` column (measured power minus the blended forecast) to rows already joined to their model."""
    return df.withColumn("residual", col("power_real") - linear_blend())


def fit_on_train_rows(df: DataFrame, group_cols: Sequence[str] = FARM_KEY) -> DataFrame:
    """Run ``fit`` on the rows where ``is_test`` is false."""
    return fit(df.where("NOT is_test"), group_cols)


def compute_test_errors(
    df: DataFrame, models: DataFrame, group_cols: Sequence[str] = FARM_KEY
) -> DataFrame:
    """Compute each group's ``mae`` and ``rmse`` on its ``is_test`` rows, rounded for reporting."""
    residuals = with_residual(df.where("is_test").join(models, list(group_cols)))
    return residuals.groupBy(*group_cols).agg(
        *rounded_error_metrics("residual", "weight")
    )


def _reduce_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    reducer: Callable[[Iterator[pa.RecordBatch]], dict],
    result_schema: StructType,
    in_place: bool = False,
) -> DataFrame:
    schema = struct(df.select(*group_cols).schema, result_schema)
    arrow_schema = to_arrow_schema(schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            key | reducer(group_batches)
            for key, group_batches in iter_sorted_groups(batches, group_cols)
        )
        for chunk in batched(results, _GROUPS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    partitioned = df if in_place else df.repartition(*group_cols)
    return partitioned.sortWithinPartitions(*group_cols).mapInArrow(
        reduce_partition, schema
    )


def _serialize_summary(summary: LeastSquaresSummary) -> dict:
    return {"providers": summary.providers, "factor": summary.factor.ravel()}


def _summarize_rows(batches: Iterator[pa.RecordBatch]) -> dict:
    summaries = (
        LeastSquaresSummary.of(
            column_to_matrix(batch, "providers")[0],
            column_to_matrix(batch, "features"),
            column(batch, "power_real"),
            column(batch, "weight"),
        )
        for batch in batches
    )
    return _serialize_summary(reduce(LeastSquaresSummary.merge, summaries))


def _summarize_rows_leave_one_out(batches: Iterator[pa.RecordBatch]) -> dict:
    summaries: dict[int, LeastSquaresSummary] = {}
    for batch in batches:
        providers = column_to_matrix(batch, "providers")[0]
        target = column(batch, "power_real")
        weight = column(batch, "weight")
        is_present = (
            batch["own"]
            .flatten()
            .is_valid()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        values = np.where(is_present, column_to_matrix(batch, "own"), 0.0)
        for provider in providers.tolist():
            is_other = providers != provider
            other_values = values[:, is_other]
            other_present = is_present[:, is_other]
            row_mean = other_values.sum(axis=1) / other_present.sum(axis=1).clip(1)
            summary = LeastSquaresSummary.of(
                providers[is_other],
                np.where(other_present, other_values, row_mean[:, None]),
                target,
                weight,
            )
            summaries[provider] = (
                summaries[provider].merge(summary) if provider in summaries else summary
            )
    return {
        "summaries": [
            _serialize_summary(summary) | {"provider_id": provider}
            for provider, summary in summaries.items()
        ]
    }


def _merge_and_solve(batches: Iterator[pa.RecordBatch]) -> dict:
    summaries = (
        LeastSquaresSummary(
            np.array(providers), np.reshape(factor, (-1, len(providers) + 2))
        )
        for batch in batches
        for providers, factor in zip(
            batch["providers"].to_pylist(), batch["factor"].to_pylist()
        )
    )
    merged = reduce(LeastSquaresSummary.merge, summaries)
    try:
        return _serialize_summary(merged) | merged.solve()._asdict()
    except (ArithmeticError, np.linalg.LinAlgError) as error:
        return _serialize_summary(merged) | {"message": str(error)}
