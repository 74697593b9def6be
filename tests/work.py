"""Measure the rows Spark reads and shuffles in a block of code, using a temporary event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    # Maximum number of shuffle records read by a single task.
    largest_task: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Collect metrics for all tasks run inside the block. The yielded metrics are populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = WorkloadMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            uuid.uuid4().hex,
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        (event_log,) = Path(log_dir).glob("[!.]*")
        for line in event_log.read_text().split("\n"):
            if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
                task := json.loads(line).get("Task Metrics")
            ):
                metrics.rows_read += task["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.largest_task = max(
                    metrics.largest_task,
                    task["Shuffle Read Metrics"]["Total Records Read"],
                )
