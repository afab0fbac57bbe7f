"""Co-partition forecasts and readings by asset once, for reuse by all downstream steps.

A *lot* is a shard of one asset: all rows of a typical asset, or a subset of a large asset's target times. Once rows
are partitioned by lot, grouping or joining on any key that includes ``LOT_BUCKET_COLUMNS`` needs no further shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, arrays_zip, broadcast, col, expr, inline, when
from pyspark.sql.pandas.types import to_arrow_schema

from fleetblend.operators.relational import shard_count, assign_shard
from fleetblend.session import overriding
from fleetblend.sources.scratch import materialize, materialize_in_buckets

LOT_KEY = ["asset_id", "lot"]
LOT_BUCKET_COLUMNS = ["lot", "bucket"]

_BUCKET_ROWS = 500_000
_CHUNK_ROWS = 500_000
_BLOCK_ROWS = 2_000
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class LotPartitioning:
    """Hash partitioning of the lots of ``assets`` into ``n_buckets``.

    Each asset has one lot unless ``unusual`` overrides its ``n_lots``.
    """

    assets: DataFrame
    unusual: DataFrame
    n_buckets: int

    def gather(self, df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Add ``LOT_BUCKET_COLUMNS`` and repartition by bucket. Rows outside ``assets`` may remain.

        Rows are shuffled in blocks with one array per column. Well-chosen ``sort_columns`` help ids and
        timestamps compress.
        """
        assigned = self._with_count(df).withColumn(
            "lot", assign_shard(["prediction_date"], col("n_lots"))
        )
        columns = [*df.columns, "lot"]
        assigned = self._with_bucket(assigned.select(*columns))
        schema = assigned.select(
            "bucket", *(array(name).alias(name) for name in columns)
        ).schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _coalesce_batches(batches):
                chunk = _sort_chunk(chunk, ["bucket", "lot", *sort_columns])
                bucket_ids = chunk["bucket"].to_numpy()
                offsets = _block_boundaries(bucket_ids)
                arrays = (
                    pa.ListArray.from_arrays(offsets, chunk[name]) for name in columns
                )
                yield pa.record_batch(
                    [bucket_ids[offsets[:-1]], *arrays], schema=arrow_schema
                )

        blocks = assigned.mapInArrow(pack_blocks, schema).repartitionById(
            self.n_buckets, "bucket"
        )
        return blocks.select("bucket", inline(arrays_zip(*columns)))

    def for_each(self, asset_df: DataFrame) -> DataFrame:
        """Replicate each row once per ``lot`` of its asset."""
        lot_ids = expr("explode(sequence(0L, n_lots - 1))")
        return self._with_count(asset_df).withColumn("lot", lot_ids).drop("n_lots")

    def join(
        self, df: DataFrame, asset_df: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        """Join the lot-partitioned ``df`` to a table with a few rows per asset, without reshuffling ``df``."""
        replicated = self._with_bucket(self.for_each(asset_df)).repartitionById(
            self.n_buckets, "bucket"
        )
        return df.join(replicated.hint("shuffle_hash"), [*on, *LOT_BUCKET_COLUMNS], how)

    def of_assets(self, df: DataFrame) -> DataFrame:
        """Filter lot-partitioned rows to those belonging to ``assets``."""
        return self.join(df, self.assets, ["asset_id"], "left_semi")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize lot-partitioned rows in buckets, so joins on ``LOT_KEY`` do not reshuffle them."""
        return materialize_in_buckets(df.drop("bucket"), self.n_buckets, LOT_KEY)

    def _with_count(self, df: DataFrame) -> DataFrame:
        with_counts = df.join(broadcast(self.unusual), "asset_id", "left").fillna(
            1, "n_lots"
        )
        return with_counts.where("asset_id IS NOT NULL AND n_lots > 0")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", expr(f"pmod(hash(bigint(asset_id), lot), {self.n_buckets:d})")
        )


@contextmanager
def lots_of(
    forecasts: DataFrame, assets: DataFrame, rows_per_lot: int, fanout: int = 1
) -> Iterator[LotPartitioning]:
    """Yield a partitioning of the assets into lots of up to roughly ``rows_per_lot`` forecasts.

    Joins executed inside the context do not reshuffle lot-partitioned rows.

    The broadcast stays small: at most one lot count per ``rows_per_lot`` forecasts, plus the ids of excluded
    assets if there are few enough. Buckets are smaller when downstream steps replicate each row ``fanout`` times.
    """
    spark = forecasts.sparkSession
    observation = Observation()
    requested = assets.selectExpr("asset_id", "0 AS n_rows", "true AS is_wanted")
    combined = forecasts.selectExpr(
        "asset_id", "1 AS n_rows", "false AS is_wanted"
    ).union(requested)
    sizes = combined.groupBy("asset_id").agg(
        expr("sum(n_rows) AS n_rows"), expr("max(is_wanted) AS is_wanted")
    )
    sizes = sizes.withColumn(
        "n_lots",
        when(col("is_wanted"), shard_count("n_rows", rows_per_lot)).otherwise(0),
    )
    totals = expr("coalesce(sum(n_rows), 0) AS n_rows"), expr(
        "count_if(n_lots = 0) AS n_others"
    )
    lot_counts = materialize(
        sizes.observe(observation, *totals).select("asset_id", "n_lots")
    )
    overrides = lot_counts.where(
        "n_lots != 1"
        if observation.get["n_others"] <= _MAX_BROADCAST_IDS
        else "n_lots > 1"
    )
    n_buckets = max(
        math.ceil(fanout * observation.get["n_rows"] / _BUCKET_ROWS),
        spark.sparkContext.defaultParallelism,
    )
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with overriding(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        yield LotPartitioning(assets.select("asset_id"), overrides, n_buckets)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _CHUNK_ROWS:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)


def _sort_chunk(chunk: pa.RecordBatch, sort_columns: Sequence[str]) -> pa.RecordBatch:
    keys = [
        chunk[name].cast(pa.int64()).fill_null(0).to_numpy()
        for name in reversed(sort_columns)
    ]
    return chunk.take(np.lexsort(keys))


def _block_boundaries(bucket_ids: np.ndarray) -> list[int]:
    """Return offsets that split bucket-sorted rows into single-bucket blocks of at most ``_BLOCK_ROWS`` rows."""
    offsets = [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids)]
    return [
        *(
            offset
            for start, end in pairwise(offsets)
            for offset in range(start, end, _BLOCK_ROWS)
        ),
        len(bucket_ids),
    ]
