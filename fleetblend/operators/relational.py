"""Joins and window calculations that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from fleetblend.functions.times import epoch_day


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    right_keys = {name: f"_other_{name}" for name in on}
    condition = expr(
        " AND ".join(
            f"{name} <=> {right_name}" for name, right_name in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, plus any ``extra_aggs``.

    ``order_by`` must have no ties within a key. Aggregating reduces each partition before the shuffle
    and needs no sort.
    """
    value_aggs = (
        expr(f"max_by({name}, {order_by}) AS {name}")
        for name in df.columns
        if name not in key
    )
    return df.groupBy(*key).agg(*value_aggs, *extra_aggs)


def explode_by_weight(df: DataFrame, block: int = 1_024) -> DataFrame:
    """Repeat each row ``weight`` times and drop that column. High-weight rows are split into blocks across tasks."""
    blocks = expr(f"posexplode(sequence(weight, 1L, -{block:d}L))").alias(
        "_block", "_left"
    )
    skewed = (
        df.filter(col("weight") > block).select("*", blocks).hint("rebalance", "_block")
    )
    parts = [
        df.filter(col("weight") <= block),
        skewed.withColumn("weight", least("_left", lit(block))),
    ]
    exploded = union_all(parts).withColumn(
        "_copy", expr("explode(sequence(1L, weight))")
    )
    return exploded.drop("weight", "_block", "_left", "_copy")


def running_total(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the cumulative sum of ``amount`` per key, including the current row.

    ``bucket`` must be non-decreasing along ``order_by``. Rows are sorted only within each key and bucket,
    then offset by the totals of the preceding buckets, so no task sorts an entire key.
    """
    bucketed = df.withColumn("_bucket", bucket)
    preceding_buckets = (
        Window.partitionBy(*key)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.groupBy(*key, "_bucket")
        .agg(F.sum(amount).alias("_total"))
        .select(
            *key,
            "_bucket",
            coalesce(F.sum("_total").over(preceding_buckets), lit(0)).alias("_carried"),
        )
    )
    bucket_window = (
        Window.partitionBy(*key, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_null_safe(bucketed, bucket_offsets, [*key, "_bucket"])
    return joined.withColumn(
        output_column, col("_carried") + F.sum(amount).over(bucket_window)
    ).drop("_bucket", "_carried")


def max_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    event_time: str,
    value: str,
) -> DataFrame:
    """As-of join each distinct probe row to the maximum ``value`` of its key's events at or before ``probe_time``.

    Probes before the first event are dropped. To avoid a range join, probes and events are unioned and sorted
    within each key and day, and each day is seeded with the maximum from the preceding days.
    """
    event_rows = events.groupBy(key, col(event_time).alias("_time")).agg(
        F.max(value).alias(value)
    )
    probe_rows = probes.withColumns({"_time": col(probe_time), "_is_probe": lit(True)})
    timeline = (
        union_all([probe_rows, event_rows])
        .dropna(subset=[key, "_time"])
        .withColumn("_day", epoch_day("_time"))
    )
    preceding_days = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_start_max = (
        timeline.groupBy(key, "_day")
        .agg(F.max(value).alias(value))
        .withColumn(value, F.max(value).over(preceding_days))
    )
    intraday_window = Window.partitionBy(key, "_day").orderBy(asc_nulls_first("_time"))
    return (
        union_all([timeline, day_start_max])
        .withColumn(value, F.max(value).over(intraday_window))
        .filter(col("_is_probe") & col(value).isNotNull())
        .select(*probes.columns, value)
    )


def shard_count(count_column: str, rows_per_shard: int) -> Column:
    """Compute the number of shards of roughly ``rows_per_shard`` rows for the row count in ``count_column``."""
    return expr(f"greatest(ceil({count_column} / {rows_per_shard:d}), 1)")


def assign_shard(hash_columns: Sequence[str], n_shards: Column) -> Column:
    """Assign a shard by hashing ``hash_columns``, so the result is deterministic across task retries."""
    return pmod(xxhash64(*hash_columns), n_shards)
