"""Histogram all-reduce across the tasks of a barrier stage that train on the same farm.

Spark launches all tasks of a barrier stage together and retries them all if one fails. Its built-in ``allGather``
takes a second per call and routes every message through one coordinator, so it is used only to agree on a directory
in shared storage. The tasks run a tree reduction through that directory, and rank 0 publishes the total.
"""

from __future__ import annotations

import time
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import BarrierTaskContext
from pyspark.sql import SparkSession

from fleetblend.sources.addresses import resolve_arrow_path

_FAN_IN = 16
_TIMEOUT_SECONDS = 6 * 3600


def gang_slots(spark: SparkSession) -> int:
    """Return the task limit for a barrier stage, leaving 10% of slots free so it can be retried on fewer executors.

    Spark does not support barrier stages with dynamic allocation, so the limit is 1 when that is enabled.
    """
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 1
    context = spark.sparkContext._jsc.sc()
    slots = context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )
    return slots - slots // 10


def get_rendezvous_dir(parent_dir: str) -> str:
    """Return a shared directory unique to this stage attempt. Every task of the barrier stage must call this."""
    return f"{parent_dir}/{min(BarrierTaskContext.get().allGather(uuid4().hex))}"


class BarrierGroup:
    """One task's handle to a group of ``size`` tasks that share a rendezvous directory. ``rank`` is zero-based."""

    def __init__(self, rendezvous_dir: str, rank: int, size: int):
        self._system, self._folder = resolve_arrow_path(rendezvous_dir)
        self._system.create_dir(self._folder)
        self._member, self._step = rank, 0
        self._children = range(rank * _FAN_IN + 1, min((rank + 1) * _FAN_IN + 1, size))

    def add_up(self, sums: np.ndarray) -> np.ndarray:
        """Sum an array across the group (all-reduce).

        Every task must make the same number of calls, with matching shapes and dtypes.
        """
        self._step += 1
        sums = sum((self._receive(child, sums) for child in self._children), sums)
        output_path = self._file(self._member, self._step)
        with self._system.open_output_stream(f"{output_path}.draft") as stream:
            stream.write(pa.compress(sums.tobytes(), "lz4"))
        self._system.move(f"{output_path}.draft", output_path)
        total = self._receive(0, sums) if self._member else sums
        if self._step > 1:
            # Every task has contributed to this total, so the previous step's file is safe to delete.
            self._system.delete_file(self._file(self._member, self._step - 1))
        return total

    def _receive(self, rank: int, template: np.ndarray) -> np.ndarray:
        path = self._file(rank, self._step)
        start_time = time.monotonic()
        while self._system.get_file_info(path).type == FileType.NotFound:
            elapsed = time.monotonic() - start_time
            if elapsed > _TIMEOUT_SECONDS:
                raise TimeoutError(f"no sums have arrived at {path}")
            time.sleep(min(1e-4 + elapsed / 10, 1))
        with self._system.open_input_stream(path) as stream:
            return np.frombuffer(
                pa.decompress(stream.read(), template.nbytes, "lz4"), template.dtype
            ).reshape(template.shape)

    def _file(self, rank: int, step: int) -> str:
        return f"{self._folder}/{step}-{rank}"
