"""Exact deduplication that resolves the largest duplicate groups without shuffling them.

Each task builds a fixed-size Misra-Gries sketch of its SHA-256 digests (Misra and Gries, 1982). Candidate
digests from the sketches are counted exactly, and the id to keep for each confirmed heavy hitter is
broadcast, so its duplicates are resolved map-side. Only the remaining digests are shuffled, and none
of those accounts for more than ``2 / counters`` of the rows.

Texts are compared without normalization or truncation, and null equals empty. Among duplicates, the row
with the largest ``doc_id`` is kept; a null id sorts lowest. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    sha2,
    struct,
    unhex,
)

from fleetblend.llm.survivors import filter_to_survivors, row_hash
from fleetblend.sources.scratch import materialize

NUM_COUNTERS = 8_192


def find_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for every row. Other columns are ignored.

    Identical rows each count toward ``group_size`` and all get the same result.
    """
    digests = _materialize_digests(docs)
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent = joined.filter("group_size IS NULL").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    resolved = joined.filter("group_size IS NOT NULL").unionByName(infrequent)
    return resolved.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Keep one row per distinct text, with all its columns. Ties on id and text are broken by row hash."""
    digests = _materialize_digests(docs, row_hash(docs).alias("row_hash"))
    survivors = (
        digests.join(broadcast(find_heavy_hitters(digests, counters)), "digest", "left")
        .filter("group_size IS NULL OR keep_id <=> doc_id")
        .groupBy("digest")
        .agg(F.max(struct("doc_id", "row_hash")).alias("winner"))
    )
    return filter_to_survivors(docs, digests, survivors.select("winner.*"))


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``(digest, keep_id, group_size)`` for duplicated digests in over ``2 / (counters + 1)`` of the rows.

    The merged sketches undercount a digest by at most ``max_error`` rows and never overcount. Every
    heavy hitter is therefore a candidate, and there are at most ``counters`` candidates to broadcast.
    """
    if counters < 1:
        raise ValueError("counters must be positive")
    max_error = digests.count() / (counters + 1)
    sketches = digests.select("digest").mapInArrow(
        partial(misra_gries, counters=counters), "digest binary, n long"
    )
    candidates = (
        sketches.groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > max_error)
    )
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return materialize(exact_counts.filter(col("group_size") > max(2 * max_error, 1)))


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``counters`` digests, each with a count ``n`` that is low by at most ``rows / (counters + 1)``.

    Each batch is merged in full before all counters are decremented together (Agarwal et al., 2012).
    """
    sketch = []
    for batch in batches:
        unit_counts = batch.append_column("n", pa.array(np.ones(len(batch), np.int64)))
        table = pa.Table.from_batches([*sketch, unit_counts])
        merged = table.group_by("digest", use_threads=False).aggregate([("n", "sum")])
        counts = merged["n_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        sketch = (
            pa.table([merged["digest"], counts], schema=unit_counts.schema)
            .filter(counts > 0)
            .to_batches()
        )
    yield from sketch


def _digest() -> Column:
    return unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256))


def _materialize_digests(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return materialize(
        docs.select(
            col("doc_id").cast("long"), _digest().alias("digest"), *extra_columns
        )
    )
