"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from fleetblend.sources.files import (
    COMPACT_WRITE_OPTIONS,
    BucketSpec,
    resolve_hadoop_path,
    write_parquet,
)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetblend-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/fleetblend-{purpose}-{uuid4().hex}"


class ScratchFolder:
    """A randomly named temporary folder that is deleted by ``remove`` or on process exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_scratch_path(spark, "scratch")
        self._fs, self._created = resolve_hadoop_path(spark, self.path)
        self._fs.mkdirs(self._created)
        self._fs.deleteOnExit(self._created)

    def store(self, rows: DataFrame, large_rows: bool = False) -> DataFrame:
        """Write ``rows`` as Parquet and read them back. The result is valid for as long as the folder exists."""
        path = f"{self.path}/{uuid4().hex}"
        write_parquet(rows, path, large_rows=large_rows)
        return self._spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._fs.delete(self._created, True)
        self._fs.cancelDeleteOnExit(self._created)


_current: ContextVar[ScratchFolder | None] = ContextVar("scratch_folder", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that ``materialize`` wrote inside the block.

    Used by jobs that persist their results elsewhere, so a long-running service does not leak scratch files.
    """
    folder = ScratchFolder(spark)
    token = _current.set(folder)
    try:
        yield
    finally:
        _current.reset(token)
        folder.remove()


def new_scratch_uri(spark: SparkSession) -> str:
    """Return a unique, fully qualified URI for tasks to write to. It is cleaned up with ``materialize`` output."""
    fs, path = resolve_hadoop_path(
        spark, f"{(_current.get() or ScratchFolder(spark)).path}/{uuid4().hex}"
    )
    return fs.makeQualified(path).toUri().toString()


def materialize(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame that reads the result from shared storage.

    Unlike a checkpoint, this allows downstream column pruning and gives the planner accurate
    size statistics for broadcast decisions. Set ``large_rows`` if a single row can be several megabytes.
    """
    return (_current.get() or ScratchFolder(rows.sparkSession)).store(rows, large_rows)


def materialize_in_buckets(
    rows: DataFrame, n_buckets: int, key: Sequence[str]
) -> DataFrame:
    """Materialize ``rows`` as a bucketed table so that joins on ``key`` do not shuffle it.

    The input should already be partitioned by ``key`` into ``n_buckets`` partitions. The table is dropped
    from the session catalog as soon as the returned DataFrame has been resolved.
    """
    spark = rows.sparkSession
    buckets = BucketSpec(
        f"spark_catalog.default.fleetblend_{uuid4().hex}", n_buckets, key
    )
    fs, path = resolve_hadoop_path(
        spark, f"{(_current.get() or ScratchFolder(spark)).path}/{uuid4().hex}"
    )
    write_parquet(
        rows,
        fs.makeQualified(path).toString(),
        buckets=buckets,
        **COMPACT_WRITE_OPTIONS,
    )
    try:
        return spark.table(buckets.table)
    finally:
        spark.sql(f"DROP TABLE {buckets.table}")


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and the number of rows matching ``condition``, counted during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, expr(f"count_if({condition}) AS n"))),
        observation.get["n"],
    )
