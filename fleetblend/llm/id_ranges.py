"""Partition a corpus into contiguous ``doc_id`` ranges with roughly equal amounts of text.

Unlike with ``repartitionByRange``, the boundaries depend only on the data, so downstream results are
deterministic regardless of input partitioning. An id (including null) whose rows would fill several
ranges is *skewed* and is assigned that many ranges.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from fleetblend.llm.batches import sanitize_text
from fleetblend.operators.relational import join_null_safe
from fleetblend.sources.scratch import materialize, scratch_scope

RANGE_BYTES = 2 << 20
MAX_RANGES = 50_000
TASK_BYTES = 128 << 20

_SAMPLES_PER_RANGE = 16
_BYTES_PER_ROW = 16
_COPIES_PER_BATCH = 4_096
_SORT_COLUMNS = ["id_range", "doc_id", "text"]


class RangePlan(NamedTuple):
    """The start id of every range after the first (ascending, nulls first), and the total size in bytes."""

    starts: list[int | None]
    n_bytes: int


def partition_by_id_range(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return ``(id_range, doc_id, text)`` for every row. Each range is in one partition, sorted by these columns."""
    doc_id = col("doc_id").cast("long")
    plan = plan_ranges(docs, range_bytes)
    df = docs.select(range_by_id(doc_id, plan.starts), doc_id, sanitize_text()).toDF(
        *_SORT_COLUMNS
    )
    skewed_ids = [
        (key, n_ranges)
        for key, n_ranges in Counter([None, *plan.starts]).items()
        if n_ranges > 1
    ]
    if not skewed_ids:
        return repartition_round_robin(df, plan).sortWithinPartitions(*_SORT_COLUMNS)

    # Safe to broadcast: there are fewer skewed ids than ranges.
    range_counts = broadcast(
        docs.sparkSession.createDataFrame(skewed_ids, "doc_id long, n_ranges long")
    )
    unskewed_df = join_null_safe(df, range_counts, ["doc_id"], "left_anti").withColumn(
        "copies", lit(1)
    )
    return (
        repartition_round_robin(
            unskewed_df.unionByName(
                _spread_skewed_rows(join_null_safe(df, range_counts, ["doc_id"]))
            ),
            plan,
        )
        .sortWithinPartitions(*_SORT_COLUMNS)
        .withColumn(
            "remaining", expr(f"explode(sequence(copies, 1L, -{_COPIES_PER_BATCH}L))")
        )
        .withColumn(
            "copy",
            expr(f"explode(sequence(1L, least(remaining, {_COPIES_PER_BATCH})))"),
        )
        .select(*_SORT_COLUMNS)
    )


def plan_ranges(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> RangePlan:
    """Compute boundaries for ranges of about ``range_bytes`` each. A skewed id starts several ranges.

    The number of ranges is capped at ``MAX_RANGES``; a larger corpus gets larger ranges instead.
    """
    row_bytes = (
        coalesce(octet_length(col("text").cast("string")), lit(0)).cast("long")
        + _BYTES_PER_ROW
    )
    by_id = docs.groupBy(col("doc_id").cast("long").alias("doc_id"))
    with scratch_scope(docs.sparkSession):
        sizes = materialize(
            by_id.agg(F.sum(row_bytes).alias("size"), count("*").alias("n_rows"))
        )
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        bytes_per_sample = (
            max(range_bytes, 2 * total_bytes // MAX_RANGES) // _SAMPLES_PER_RANGE + 1
        )
        n_samples_sql = f"(size + pmod(xxhash64(doc_id), {bytes_per_sample})) div {bytes_per_sample}"
        sampled = sizes.selectExpr(
            "doc_id", f"least({n_samples_sql}, n_rows * {_SAMPLES_PER_RANGE}) AS n"
        ).filter("n > 0")
        sample_counts = (
            sampled.orderBy("doc_id").limit(MAX_RANGES * _SAMPLES_PER_RANGE).toArrow()
        )
    sampled_ids = [
        key for key, n in zip(*sample_counts.to_pydict().values()) for _ in range(n)
    ]
    return RangePlan(sampled_ids[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE], total_bytes)


def range_by_id(doc_id: Column, starts: Sequence[int | None]) -> Column:
    """Find an id's range index by binary search. A skewed id maps to the last of its ranges."""
    ids = [start for start in starts if start is not None]
    bounds = starts_array(ids)
    steps = array(*(lit(1 << bit) for bit in range(len(ids).bit_length(), -1, -1)))
    index = aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(bounds, acc + step - 1) <= doc_id, step).otherwise(0),
    )
    return index + (len(starts) - len(ids))


def isolate_skewed_ids(docs: DataFrame, plan: RangePlan) -> RangePlan:
    """Start a new range at the id after each skewed id, so every non-empty range has rows with its start id."""
    all_starts = [None, *plan.starts]
    if len(set(all_starts)) == len(all_starts):
        return plan
    ids = docs.select(col("doc_id").cast("long")).withColumn(
        "id_range", range_by_id(col("doc_id"), plan.starts)
    )
    start, prev_start = (
        get(starts_array(all_starts), col("id_range") - offset) for offset in (0, 1)
    )
    next_ids = ids.filter(
        (col("id_range") > 0)
        & start.eqNullSafe(prev_start)
        & ~start.eqNullSafe(col("doc_id"))
    )
    new_starts = [
        key for _, key in next_ids.groupBy("id_range").agg(F.min("doc_id")).collect()
    ]
    return plan._replace(
        starts=sorted(plan.starts + new_starts, key=lambda key: (key is not None, key))
    )


def range_by_checksum(
    doc_id: Column, checksum: Column, starts: Sequence[int | None]
) -> Column:
    """Like ``range_by_id``, but split the 32-bit checksum space evenly, in order, across a skewed id's ranges."""
    last_range, range_counts = range_by_id(doc_id, starts), Counter(
        all_starts := [None, *starts]
    )
    if len(range_counts) == len(all_starts):
        return last_range
    n_ranges = get(starts_array([range_counts[key] for key in all_starts]), last_range)
    return (last_range - shiftright((0xFFFFFFFF - checksum) * n_ranges, 32)).cast("int")


def repartition_round_robin(df: DataFrame, plan: RangePlan) -> DataFrame:
    """Assign ``id_range`` values to partitions round-robin. Hashing would give some several times the average load.

    If the session's partition count would put over ``TASK_BYTES`` in a task, use more partitions, up to one per range.
    """
    spark = df.sparkSession
    n_ranges = len(plan.starts) + 1
    target_partitions = max(n_ranges, spark.sparkContext.defaultParallelism)
    base_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(
        max(base_partitions, min(-(-plan.n_bytes // TASK_BYTES), n_ranges)), "id_range"
    )


def starts_array(starts: Sequence[int]) -> Column:
    """Build an array column from a single literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(list(starts))), "array<long>")


def _spread_skewed_rows(skewed_df: DataFrame) -> DataFrame:
    """Spread each text's copies round-robin over its id's ``n_ranges`` from a hashed offset, as counts to shuffle."""
    text_counts = skewed_df.groupBy(*_SORT_COLUMNS, "n_ranges").agg(
        count("*").alias("n")
    )
    salted = text_counts.withColumn("first", pmod(xxhash64("text"), "n_ranges"))
    return salted.withColumn(
        "turn", expr("explode(sequence(0L, least(n, n_ranges) - 1))")
    ).selectExpr(
        "int(id_range - (first + turn) % n_ranges) AS id_range",
        "doc_id",
        "text",
        "(n - turn - 1) div n_ranges + 1 AS copies",
    )
