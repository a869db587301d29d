"""Collect task-level input and shuffle metrics from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    read_rows: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    most_rows_received: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Measure the Spark jobs run in a ``with`` block, populating the metrics on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    workload = WorkloadMetrics()
    sc.addJobTag(job_tag)
    try:
        yield workload
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = scala_sc.statusStore().taskList(stage_id, 0, 1 << 20).iterator()
        while tasks.hasNext():
            metrics = tasks.next().taskMetrics().get()
            shuffle_write = metrics.shuffleWriteMetrics()
            shuffle_read = metrics.shuffleReadMetrics()
            workload.read_rows += metrics.inputMetrics().recordsRead()
            workload.shuffled_bytes += shuffle_write.bytesWritten()
            workload.shuffled_rows += shuffle_write.recordsWritten()
            workload.most_rows_received = max(
                workload.most_rows_received, shuffle_read.recordsRead()
            )
