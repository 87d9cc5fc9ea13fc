"""Helpers for capturing Spark stage and task metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[Any]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages.extend(
        map(
            status_store.lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )


def max_task_shuffle_read_rows(spark: SparkSession, stages: list[Any]) -> int:
    """Return the maximum number of shuffle records read by a single task in the given stages."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    record_counts = []
    for stage in stages:
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), max(stage.numTasks(), 1)
        )
        for task in map(tasks.apply, range(tasks.size())):
            record_counts.append(
                task.taskMetrics().get().shuffleReadMetrics().recordsRead()
            )
    return max(record_counts)
