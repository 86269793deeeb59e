"""Collect per-task shuffle metrics from the Spark application's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    """Shuffle bytes written and shuffle records read by one task."""

    bytes_shuffled: int
    rows_fetched: int


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[TaskMetrics]]:
    """Yield a list that is populated on exit with the metrics of every task run inside the ``with`` block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    tasks = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield tasks
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage_tasks = store.taskList(stage_id, 0, 10_000)
        for metrics in (
            stage_tasks.apply(i).taskMetrics().get() for i in range(stage_tasks.size())
        ):
            tasks.append(
                TaskMetrics(
                    metrics.shuffleWriteMetrics().bytesWritten(),
                    metrics.shuffleReadMetrics().recordsRead(),
                )
            )
