"""Extract per-run shuffle metrics from Spark event logs instead of recording them manually.

Enable event logging with ``spark.eventLog.enabled=true`` and ``spark.eventLog.compress=false``.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.plans.skew import lookup_join

_SCENARIO = "matweave.scenario"
_METHOD = "matweave.method"
_EVENT_SCHEMA = f"""
    Event string,
    `Stage ID` bigint,
    `Stage Info` struct<`Stage ID`: bigint>,
    Properties struct<`{_SCENARIO}`: string, `{_METHOD}`: string>,
    `Task Metrics` struct<
        `Executor Run Time`: bigint,
        `Shuffle Read Metrics`: struct<`Remote Bytes Read`: bigint, `Local Bytes Read`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>>"""


@contextmanager
def labelled_run(spark: SparkSession, scenario: str, method: str) -> Iterator[None]:
    """Tag the stages submitted by this thread with the run's scenario and method."""
    labels = {_SCENARIO: scenario, _METHOD: method}
    for key, label in labels.items():
        spark.sparkContext.setLocalProperty(key, label)
    try:
        yield
    finally:
        for key in labels:
            spark.sparkContext.setLocalProperty(key, None)


def read_event_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all plain and rolling event logs under ``log_dir``, adding an ``application`` column."""
    events = spark.read.schema(_EVENT_SCHEMA).json(log_dir, recursiveFileLookup=True)
    return events.withColumn(
        "application", F.regexp_replace("_metadata.file_name", r"^events_\d+_", "")
    )


def summarize_run_metrics(events: DataFrame) -> DataFrame:
    """Aggregate task count, task time and shuffle bytes by application, scenario and method."""
    stages = events.filter("Event = 'SparkListenerStageSubmitted'").selectExpr(
        "application",
        "`Stage Info`.`Stage ID` AS stage_id",
        f"Properties.`{_SCENARIO}` AS scenario",
        f"Properties.`{_METHOD}` AS method",
    )
    tasks = (
        events.filter("Event = 'SparkListenerTaskEnd'")
        .selectExpr("application", "`Stage ID` AS stage_id", "`Task Metrics`.*")
        .select("*", "`Shuffle Read Metrics`.*", "`Shuffle Write Metrics`.*")
    )
    labels = stages.filter("method IS NOT NULL").distinct()
    return (
        lookup_join(tasks, labels, ["application", "stage_id"], ["Executor Run Time"])
        .groupBy("application", "scenario", "method")
        .agg(
            F.expr("count(*) AS n_tasks"),
            F.expr("sum(`Executor Run Time`) / 1000 AS task_sec"),
            F.expr("max(`Executor Run Time`) / 1000 AS longest_task_sec"),
            F.expr("sum(`Remote Bytes Read` + `Local Bytes Read`) AS read_bytes"),
            F.expr("sum(`Shuffle Bytes Written`) AS write_bytes"),
        )
    )
