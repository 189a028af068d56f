"""Helpers for collecting Spark shuffle metrics."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Shuffle(NamedTuple):
    """A shuffle's first partitioning key (if any), output partition count and rows written."""

    key: str | None
    partitions: int
    rows: int


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute ``df`` and return its shuffles, most downstream first. Reused exchanges count once."""
    df.collect()
    return list(_iter_shuffles(df._jdf.queryExecution().executedPlan().executedPlan()))


def _iter_shuffles(node) -> Iterator[Shuffle]:
    if node.nodeName().endswith("QueryStage"):
        node = node.plan()
    if node.nodeName() == "Exchange":
        partitioning = node.outputPartitioning()
        key_match = re.search(r"\((\w+)", partitioning.toString())
        rows_written = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(
            key_match and key_match[1], partitioning.numPartitions(), rows_written
        )
    for i in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(i))


def rows_shuffled_by_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of shuffle records written by each of its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]
