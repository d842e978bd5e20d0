"""Test helpers for inspecting physical plans, row metrics and partition skew, including for staged tables and writes."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Plans(list):
    """A list of formatted physical plans, one per Spark action."""

    def nodes(self, pattern: str) -> list[str]:
        """Return the description (input, output and arguments) of each operator whose name matches ``pattern``."""
        operators = [
            node
            for plan in self
            for node in re.findall(r"(?ms)^\(\d+\) (.*?)(?:\n\n|\Z)", plan)
        ]
        return [
            node for node in operators if re.search(pattern, node.partition("\n")[0])
        ]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[Plans]:
    """Capture the physical plans of actions run in the block by this thread or threads inheriting its job description."""
    plans, job_description = Plans(), uuid.uuid4().hex
    status_store = spark._jsparkSession.sharedState().statusStore()
    initial_count = status_store.executionsCount()
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = status_store.executionsList(initial_count, 1 << 20).iterator()
    while executions.hasNext():
        if (execution := executions.next()).description() == job_description:
            plans.append(execution.physicalPlanDescription())
    assert plans, "no action was recorded"


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count input records (``read``) and shuffle write records (``shuffled``) for actions run in the block."""
    metrics = Counter()
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )
