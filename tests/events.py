"""Helpers for capturing and inspecting Spark event logs in tests."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def capture_spark_events(spark: SparkSession, log_dir: Path) -> Iterator[list[dict]]:
    """Log Spark events to a new directory. The yielded list is populated when the context exits."""
    log_dir.mkdir()
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    events = []
    conf = spark_context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield events
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (log_dir / "test").read_text().splitlines())


def sum_metric_by_stage(events: list[dict], metric: str) -> dict[int, int]:
    """Return the total of a Spark task metric, such as ``input.recordsRead``, for each stage."""
    stages = (
        e["Stage Info"] for e in events if e["Event"] == "SparkListenerStageCompleted"
    )
    return {
        stage["Stage ID"]: int(accumulator["Value"])
        for stage in stages
        for accumulator in stage["Accumulables"]
        if accumulator["Name"] == f"internal.metrics.{metric}"
    }


def sum_metric_by_batch(events: list[dict], metric: str) -> list[int]:
    """Return the total of a Spark task metric for each streaming micro-batch."""
    by_stage = sum_metric_by_stage(events, metric)
    by_batch = {}
    for job in (event for event in events if event["Event"] == "SparkListenerJobStart"):
        if batch_id := job["Properties"].get("streaming.sql.batchId"):
            job_total = sum(by_stage.pop(stage_id, 0) for stage_id in job["Stage IDs"])
            by_batch[batch_id] = by_batch.get(batch_id, 0) + job_total
    return list(by_batch.values())


def get_shuffle_records_by_task(events: list[dict]) -> list[int]:
    """Return the number of shuffle records read by each task."""
    task_metrics = (
        e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"
    )
    return [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    ]


def get_physical_plans(events: list[dict]) -> list[str]:
    """Return the physical plan of each executed query."""
    start_events = (
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    return [event["physicalPlanDescription"] for event in start_events]
