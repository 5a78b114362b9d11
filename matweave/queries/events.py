"""Reports from the Spark event logs of past launches."""

from pyspark.sql import DataFrame, SparkSession

from matweave.history import tasks
from matweave.sources.tables import read_table


def _json_bigint_sql(*keys: str) -> str:
    path = "'/" + "/".join(keys) + "'"
    return f"if(json_type(event, {path}) LIKE '%BIGINT', try_cast(event ->> {path} AS BIGINT), NULL)"


def _task_metric_sql(*keys: str) -> str:
    return f"coalesce({_json_bigint_sql('Task Metrics', *keys)}, 0)"


_TASKS_CTES = """
    events AS MATERIALIZED (
        SELECT DISTINCT launch_id, line_no, line_text AS event FROM event_lines WHERE json_valid(line_text)),
    tasks AS (SELECT * FROM events WHERE (event ->> '/Event') = 'SparkListenerTaskEnd')"""


def run_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each launch's task time and shuffle bytes from Spark metrics rather than manual records."""
    return tasks.summarize_launch_metrics(
        *(read_table(spark, sf_dir, name) for name in ("event_lines", "launches"))
    )


RUN_TRAFFIC_SQL = f"""
    WITH {_TASKS_CTES}
    SELECT launch_id, scenario, method_name, count(event) AS n_tasks,
           n_tasks - count(*) FILTER ((event ->> '/Task End Reason/Reason') = 'Success') AS n_unsuccessful,
           sum({_task_metric_sql("Executor Run Time")})::BIGINT AS task_time_ms,
           sum({_task_metric_sql("Shuffle Read Metrics", "Remote Bytes Read")}
               + {_task_metric_sql("Shuffle Read Metrics", "Local Bytes Read")})::BIGINT AS shuffle_read_bytes,
           sum({_task_metric_sql("Shuffle Write Metrics", "Shuffle Bytes Written")})::BIGINT AS shuffle_write_bytes
    FROM (SELECT DISTINCT launch_id FROM event_lines)
    LEFT JOIN launches USING (launch_id) LEFT JOIN tasks USING (launch_id)
    GROUP BY launch_id, scenario, method_name"""


def stage_bottlenecks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each stage of each launch: time share, slowest task, CPU usage, GC, memory and spill."""
    return tasks.profile_stages(read_table(spark, sf_dir, "event_lines"))


STAGE_BOTTLENECKS_SQL = f"""
    WITH {_TASKS_CTES},
    placed AS (
        SELECT *, {_json_bigint_sql("Stage ID")} AS stage_id, {_json_bigint_sql("Stage Attempt ID")} AS stage_attempt,
               {_task_metric_sql("Executor Run Time")} AS ms
        FROM tasks)
    SELECT launch_id, stage_id, stage_attempt, count(*) AS n_tasks, median(ms) AS median_ms, max(ms) AS max_ms,
           sum(ms) / nullif(sum(sum(ms)) OVER (PARTITION BY launch_id), 0) AS time_share,
           sum({_task_metric_sql("Executor CPU Time")}) / nullif(1e6 * sum(ms), 0) AS cpu_share,
           sum({_task_metric_sql("JVM GC Time")}) / nullif(sum(ms), 0) AS gc_share,
           max({_task_metric_sql("Peak Execution Memory")}) AS peak_memory_bytes,
           sum({_task_metric_sql("Disk Bytes Spilled")})::BIGINT AS spill_bytes
    FROM placed WHERE stage_id IS NOT NULL AND stage_attempt IS NOT NULL
    GROUP BY launch_id, stage_id, stage_attempt"""


def core_utilization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each launch's core utilization and idle time (when no task was running)."""
    return tasks.compute_core_utilization(
        *(read_table(spark, sf_dir, name) for name in ("event_lines", "launches"))
    )


CORE_UTILIZATION_SQL = f"""
    WITH {_TASKS_CTES},
    timed AS (
        SELECT launch_id, line_no, {_json_bigint_sql("Task Info", "Launch Time")} AS started,
               {_json_bigint_sql("Task Info", "Finish Time")} AS finished
        FROM tasks WHERE started > 0 AND finished > started),
    compared AS (
        SELECT *,
               started - max(finished) OVER (
                   PARTITION BY launch_id ORDER BY started ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap,
               (SELECT count(*) FROM timed o
                WHERE o.launch_id = t.launch_id AND o.started <= t.started AND t.started < o.finished) AS running
        FROM timed t)
    SELECT launch_id, max(finished) - min(started) AS span_ms, sum(finished - started)::BIGINT AS occupied_ms,
           sum(greatest(gap, 0))::BIGINT AS idle_ms, max(running) AS peak_tasks,
           occupied_ms / (span_ms::DOUBLE * if(cores > 0, cores, NULL)) AS utilization
    FROM compared LEFT JOIN launches USING (launch_id) GROUP BY launch_id, cores"""
