"""Helpers for counting the rows that Spark reads and shuffles, using a temporary event log listener."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_input_rows(
    action: Callable[[], object], spark: SparkSession, log_dir: Path
) -> int:
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _task_metrics(action, spark, log_dir)
    )


def count_shuffled_rows(
    action: Callable[[], object], spark: SparkSession, log_dir: Path
) -> int:
    tasks = _task_metrics(action, spark, log_dir)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def _task_metrics(
    action: Callable[[], object], spark: SparkSession, log_dir: Path
) -> list[dict]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = jvm.org.apache.spark.SparkConf(False)
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    log_dir.mkdir()
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().split("\n")[:-1])
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
