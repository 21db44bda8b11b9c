"""Capture executed Spark plans and stage metrics, including those of intermediate results."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plans executed in the block."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)

    plans, prior_executions = [], list_executions()
    last_id = prior_executions[-1].executionId() if prior_executions else -1
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]


def count_rows_read_and_shuffled(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the number of rows it read from files and shuffled."""
    stages = _collect_stages(spark, action)
    rows_read = sum(stage.inputRecords() for stage in stages)
    return rows_read, sum(stage.shuffleWriteRecords() for stage in stages)


def count_rows_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows it wrote to files."""
    return sum(stage.outputRecords() for stage in _collect_stages(spark, action))


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return list(
        map(
            store.lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )
