"""Late materialization of large Parquet values, so that joins and shuffles carry only row addresses.

An *address* is a file path and a row index. The task that needs the values reads that row directly from the
file. This requires storage that PyArrow can open on the executors: a mounted folder, HDFS or an object
store. For any other source the values stay inline, and the same code produces the same results.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import accumulate
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetblend.sources.schemas import struct

ADDRESS_COLUMNS = ["stored_file", "stored_row"]

# Hadoop URI schemes mapped to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

# Number of consecutive rows in a file that are assigned to the same task and decoded together.
_LOCALITY_GROUP_ROWS = 16

_CHUNK_ROWS, _CHUNK_BYTES = 256, 1024**2

_can_open: dict[tuple[str, str], bool] = {("file", ""): True}


def with_row_address(df: DataFrame, large_columns: Collection[str]) -> DataFrame:
    """Replace ``large_columns`` with ``ADDRESS_COLUMNS``. If the values must stay inline, add a null address."""
    try:
        if (files := df.inputFiles()) and tasks_can_open(df.sparkSession, files[0]):
            metadata_cols = map(col, ("_metadata.file_path", "_metadata.row_index"))
            return df.withColumns(dict(zip(ADDRESS_COLUMNS, metadata_cols))).drop(
                *large_columns
            )
    except AnalysisException:
        # Row indexes are only available on a direct Parquet scan.
        pass
    return df.withColumns(
        dict(zip(ADDRESS_COLUMNS, (lit(None).cast("string"), lit(None).cast("long"))))
    )


def locality_key(*fallback_cols: str) -> Column:
    """Return a partition key shared by nearby rows in a file, or a hash of ``fallback_cols`` if the address is null."""
    locality_hash = xxhash64(
        "stored_file", expr(f"stored_row div {_LOCALITY_GROUP_ROWS}")
    )
    return when(col("stored_file").isNotNull(), locality_hash).otherwise(
        xxhash64(*fallback_cols)
    )


def reader_count(spark: SparkSession) -> int:
    """Return the partition count for fetching by address. Spark would underestimate the row size and use too few."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def fetch_by_address(
    df: DataFrame,
    key: str,
    large_columns: Collection[str],
    convert: Callable[[pa.RecordBatch], list],
    result_schema: StructType,
) -> DataFrame:
    """Replace the address with the ``result_schema`` columns that ``convert`` derives from each row's ``large_columns``."""
    passthrough_schema = df.drop(
        *ADDRESS_COLUMNS, *large_columns, *result_schema.names
    ).schema
    schema = struct(passthrough_schema, result_schema)
    arrow_schema = to_arrow_schema(schema)
    result_types = to_arrow_schema(result_schema).types

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RowReader(large_columns)
        for batch in batches:
            converted = (
                convert(reader.read(batch.slice(index, 1)))
                for index in range(len(batch))
            )
            offset = 0
            for chunk in chunk_by_size(
                converted, lambda row: sum(value.nbytes for value in row)
            ):
                fetched = [
                    pa.concat_arrays([array.cast(dtype) for array in arrays])
                    for dtype, arrays in zip(result_types, zip(*chunk))
                ]
                columns = (
                    batch.slice(offset, len(chunk))
                    .select(passthrough_schema.names)
                    .columns
                    + fetched
                )
                yield pa.record_batch(columns, schema.names).cast(arrow_schema)
                offset += len(chunk)

    repartitioned = df.repartition(reader_count(df.sparkSession), locality_key(key))
    return repartitioned.sortWithinPartitions(*ADDRESS_COLUMNS).mapInArrow(
        fetch_partition, schema
    )


def chunk_by_size(rows: Iterable, size_fn: Callable) -> Iterator[list]:
    """Group rows into chunks for Arrow batches, ending each chunk once it reaches the row or byte threshold."""
    chunk, n_bytes = [], 0
    for row in rows:
        chunk.append(row)
        n_bytes += size_fn(row)
        if n_bytes >= _CHUNK_BYTES or len(chunk) == _CHUNK_ROWS:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    parts = urlparse(uri)
    return FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(parts.scheme, parts.scheme)}://{parts.netloc}{parts.path}"
    )


def tasks_can_open(spark: SparkSession, uri: str) -> bool:
    """Check whether Python tasks can access an existing path. Probes with one task and caches per file system."""

    def probe_access(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            fs, path = resolve_arrow_path(uri)
            found = fs.get_file_info(path).type != FileType.NotFound
        except (OSError, pa.ArrowException):
            found = False
        yield pa.record_batch({"found": [found]})

    cache_key = urlparse(uri)[:2]
    if cache_key not in _can_open:
        _can_open[cache_key] = (
            spark.range(0, 1, numPartitions=1)
            .mapInArrow(probe_access, "found boolean")
            .first()
            .found
        )
    return _can_open[cache_key]


class RowReader:
    """Reads rows by address within a task. Keeps its position between calls, so reads in ascending order are cheap."""

    def __init__(self, large_columns: Collection[str]):
        self._large, self._uri = large_columns, None

    def read(self, row: pa.RecordBatch) -> pa.RecordBatch:
        """Return the row's large columns that exist in its file, or the row itself if it has no address."""
        uri, row_index = (row[name][0].as_py() for name in ADDRESS_COLUMNS)
        if uri is None:
            return row
        if uri != self._uri:
            self._open(uri)
        row_group = bisect_right(self._group_starts, row_index) - 1
        if row_group != self._group or row_index < self._first:
            columns = [
                name
                for name in self._file.schema_arrow.names
                if name.lower() in self._large
            ]
            self._batches = self._file.iter_batches(
                _LOCALITY_GROUP_ROWS, [row_group], columns, use_threads=False
            )
            self._group, self._first, self._batch = (
                row_group,
                self._group_starts[row_group],
                (),
            )
        while row_index >= self._first + len(self._batch):
            self._first, self._batch = self._first + len(self._batch), next(
                self._batches
            )
        record = self._batch.slice(row_index - self._first, 1)
        return record.rename_columns([name.lower() for name in record.schema.names])

    def _open(self, uri: str) -> None:
        fs, path = resolve_arrow_path(uri)
        self._uri, self._group, self._file = (
            uri,
            None,
            pq.ParquetFile(fs.open_input_file(path)),
        )
        row_groups = map(
            self._file.metadata.row_group, range(self._file.num_row_groups)
        )
        self._group_starts = list(
            accumulate((row_group.num_rows for row_group in row_groups), initial=0)
        )
