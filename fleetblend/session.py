"""Spark session setup and the default configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split join partitions skewed by a large farm, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, these timestamps have Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A forecast takes about four bytes on disk, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Fitting and scoring are CPU-intensive per byte, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Python workers reuse freed memory to avoid page faults on every temporary array.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 1024**2),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 * 1024**2),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` for any keys not already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. The change is visible to other threads, so it must not affect results."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        elif previous != value:
            spark.conf.set(key, previous)


def build_session(
    app_name: str = "fleetblend", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(config or {})}
    )
    return configure(builder.getOrCreate())
