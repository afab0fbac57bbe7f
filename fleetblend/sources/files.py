"""File, folder and Parquet helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# One row of a model table can hold an entire forest. Small row groups with per-row size checks keep writer
# and vectorized reader buffers small. Binary values rarely repeat, so dictionary encoding does not help.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}
_LARGE_COLUMNS = {"trees", "nodes", "payload"}

# Thresholds, leaf values and child indexes have low cardinality within a farm's trees, so they dictionary-encode well.
_TREE_OPTIONS = {"parquet.enable.dictionary": "true", "compression": "zstd"}

# Timestamps and power values take about a third less space with these options than with Spark's defaults.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


class BucketSpec(NamedTuple):
    """Hash bucketing by ``key``. Spark stores the bucketing metadata in its catalog under the name ``table``."""

    table: str
    number: int
    key: Sequence[str]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on HDFS, an object store or a local disk."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if it does not exist."""
    fs, folder = resolve_hadoop_path(spark, path)
    fs.mkdirs(folder)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, folder = resolve_hadoop_path(spark, path)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(folder))
        if fs.exists(folder)
        else []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, folder = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(folder).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, file = resolve_hadoop_path(spark, path)
    with closing(fs.open(file)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. Fails if the file already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, file = resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(file, False)) as stream:
        stream.write(text.encode())
    if exists(spark, path):
        raise FileExistsError(f"another writer has made {path}")
    rename(spark, temp_path, path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder within one file system."""
    fs, src_path = resolve_hadoop_path(spark, src)
    if not fs.rename(src_path, resolve_hadoop_path(spark, dst)[1]):
        raise OSError(f"could not rename {src} to {dst}")


def is_finished(spark: SparkSession, path: str) -> bool:
    """Check for the ``_SUCCESS`` marker left by a completed ``write_parquet``."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_finished(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker for a folder built from multiple writes."""
    write_text_atomically(spark, f"{path}/_SUCCESS", "")


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    *,
    large_rows: bool = False,
    buckets: BucketSpec | None = None,
    **options: int | str,
) -> None:
    """Write Parquet to a new folder, creating the ``_SUCCESS`` marker last. Fails if the folder already exists.

    Set ``large_rows`` if a single row can be megabytes in size. This is assumed for all model tables.
    """
    options |= (
        _LARGE_ROW_OPTIONS
        if large_rows or _LARGE_COLUMNS.intersection(rows.columns)
        else {}
    )
    options |= _TREE_OPTIONS if "trees" in rows.columns else {}
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if buckets:
        writer = writer.bucketBy(buckets.number, *buckets.key)
        writer.saveAsTable(
            buckets.table,
            "parquet",
            "errorifexists",
            partition_by,
            path=path,
            **options,
        )
    else:
        writer.options(**options).parquet(
            path, mode="errorifexists", partitionBy=partition_by
        )
