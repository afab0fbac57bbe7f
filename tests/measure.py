"""Collect Spark job and stage metrics for a block of code from the session's status store."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_METRIC_FIELDS = {
    "shuffle_bytes": "shuffleWriteBytes",
    "rows_read": "inputRecords",
    "rows_written": "outputRecords",
    "bytes_written": "outputBytes",
    "execution_memory": "peakExecutionMemory",
}


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the ``jobs`` count and ``_METRIC_FIELDS`` summed over stages."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    metrics["jobs"] = len(job_ids)
    all_stage_ids = set()
    for job_id in job_ids:
        # Long sessions evict skipped stages first. Those did no work, but every stage that ran must be counted.
        stage_ids = set(
            filter(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )
        n_complete = sum(
            store.lastStageAttempt(stage_id).status().name() == "COMPLETE"
            for stage_id in stage_ids
        )
        assert n_complete >= store.job(job_id).numCompletedStages()
        all_stage_ids |= stage_ids
    for stage in map(store.lastStageAttempt, all_stage_ids):
        metrics.update(
            {name: getattr(stage, field)() for name, field in _METRIC_FIELDS.items()}
        )
