"""Utilities for running NumPy kernels over text columns in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 4 << 20

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for kernels: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def apply_kernel(kernel: Kernel, values: Column, result_type: DataType | str) -> Column:
    """Apply ``kernel`` as an Arrow UDF to non-null ``values``, in non-empty slices of about ``SLICE_BYTES``."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, slices(batch))

    return arrow_udf(apply_to_slices, result_type)(values)


def with_kernel_columns(
    docs_df: DataFrame, kernel: Kernel, schema: StructType
) -> DataFrame:
    """Apply ``kernel`` to the ``text`` column and add each field of the resulting struct as a column."""
    result = apply_kernel(kernel, sanitize_text(), schema)
    return docs_df.withColumns({name: result[name] for name in schema.names})


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of an array. A slice may exceed ``max_bytes`` by less than its last value's size."""
    slice_ids = byte_view(values)[1][:-1] // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values[start:stop]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array (the inverse of ``byte_view``). Offsets count elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to boundary offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums
