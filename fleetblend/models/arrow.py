"""Executor-side helpers for converting between Spark's Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa


def retain_freed_memory() -> None:
    """Avoid repeated page faults on temporary arrays in this process, regardless of session configuration.

    glibc returns freed memory to the OS immediately until a large block has been freed.
    """
    np.empty(30 * 1024**2, np.uint8)


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Return a scalar column as a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def column_to_matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per record."""
    return batch[name].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def combine_batches(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate a group's batches. The group must fit in memory."""
    return pa.concat_batches(list(batches))


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row batch."""
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Iterate over the groups of a partition sorted by ``key_cols``, which must not contain nulls.

    Yields each group's key values and an iterator over its batches, so a group need not fit in memory.
    """
    for key, group in groupby(_split_by_key(batches, key_cols), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _split_by_key(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in batches:
        is_group_start = np.arange(len(batch)) == 0
        for values in (column(batch, name) for name in key_cols):
            is_group_start[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(is_group_start)
        keys = batch.select(list(key_cols)).take(starts).to_pylist()
        for values, start, stop in zip(keys, starts, [*starts[1:], len(batch)]):
            yield values, batch[start:stop]
