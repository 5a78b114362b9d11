"""Where launches spent their time, from the task ends in the archived lines of their event logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matweave.functions.numeric import integer_divide, sum_or_zero
from matweave.plans.running import with_running_totals
from matweave.session import stage

_TASK_END_EVENT = "SparkListenerTaskEnd"
# Where each whole number of a task stands in its event.
_TASK_FIELD_PATHS = {
    "stage_id": ["Stage ID"],
    "stage_attempt": ["Stage Attempt ID"],
    "started": ["Task Info", "Launch Time"],
    "finished": ["Task Info", "Finish Time"],
    "run_ms": ["Task Metrics", "Executor Run Time"],
    "cpu_ns": ["Task Metrics", "Executor CPU Time"],
    "gc_ms": ["Task Metrics", "JVM GC Time"],
    "peak_memory": ["Task Metrics", "Peak Execution Memory"],
    "spilled": ["Task Metrics", "Disk Bytes Spilled"],
    "read_remotely": ["Task Metrics", "Shuffle Read Metrics", "Remote Bytes Read"],
    "read_locally": ["Task Metrics", "Shuffle Read Metrics", "Local Bytes Read"],
    "written": ["Task Metrics", "Shuffle Write Metrics", "Shuffle Bytes Written"],
}
# A launch's timeline is swept in bands of this length, so no task sorts all of a long one.
_TIME_BUCKET_MS = 10_000


def _at(*keys: str) -> str:
    return "$[0]" + "".join(f"['{key}']" for key in keys)


def _get_string_field(*keys: str) -> Column:
    return F.try_variant_get("parsed", _at(*keys), "string")


def _get_bigint_field(*keys: str) -> Column:
    value = F.try_variant_get("parsed", _at(*keys), "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_task_end_events(lines: DataFrame, *figures: str) -> DataFrame:
    """``launch_id``, ``succeeded`` and some ``_FIGURES`` of every attempt of a task that has ended.

    A line counts once however often it was delivered, and only if it is one complete JSON object.
    A figure that is missing or no whole number is null. Only the figures asked for are shuffled.
    """
    text = F.col("line_text")
    # The parser stops after the first value. In brackets, whatever follows on the line is an error.
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "end"]')))
    events = lines.filter(text.contains(_TASK_END_EVENT) | text.contains("\\u")).select(
        "launch_id", "line_no", F.explode(F.array(parsed)).alias("parsed")
    )
    tasks = events.filter(
        (_get_string_field("Event") == _TASK_END_EVENT)
        & (F.try_variant_get("parsed", "$[1]", "string") == "end")
    )
    succeeded = (
        _get_string_field("Task End Reason", "Reason")
        .eqNullSafe("Success")
        .alias("succeeded")
    )
    numbers = (
        _get_bigint_field(*_TASK_FIELD_PATHS[name]).alias(name) for name in figures
    )
    return (
        tasks.select("launch_id", "line_no", succeeded, *numbers)
        .distinct()
        .drop("line_no")
    )


def summarize_launch_metrics(lines: DataFrame, launches: DataFrame) -> DataFrame:
    """Per logged launch: its tasks, the unsuccessful ones among them, their time and their shuffle bytes."""
    totals = {
        "n_tasks": F.count("*"),
        "n_unsuccessful": F.count_if(~F.col("succeeded")),
        "task_time_ms": F.sum("run_ms"),
        "shuffle_read_bytes": sum_or_zero("read_remotely")
        + sum_or_zero("read_locally"),
        "shuffle_write_bytes": F.sum("written"),
    }
    tasks = parse_task_end_events(
        lines, "run_ms", "read_remotely", "read_locally", "written"
    )
    return (
        lines.select("launch_id")
        .distinct()
        .join(
            launches.select("launch_id", "scenario", "method_name"), "launch_id", "left"
        )
        .join(
            tasks.groupBy("launch_id").agg(*totals.values()).toDF("launch_id", *totals),
            "launch_id",
            "left",
        )
        .fillna(0, list(totals))
    )


def profile_stages(lines: DataFrame) -> DataFrame:
    """Per attempt of a stage: its task times, its share of the launch's, and what they went on."""
    key = ["launch_id", "stage_id", "stage_attempt"]
    tasks = parse_task_end_events(
        lines, *key[1:], "run_ms", "cpu_ns", "gc_ms", "peak_memory", "spilled"
    )
    # The median keeps one counter per distinct millisecond, however many tasks a stage has.
    stages = (
        tasks.dropna(subset=key)
        .fillna(0)
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_tasks"),
            F.median("run_ms").alias("median_ms"),
            F.max("run_ms").alias("max_ms"),
            *(
                F.sum(F.col(name).cast("double")).alias(name)
                for name in ("run_ms", "cpu_ns", "gc_ms")
            ),
            F.max("peak_memory").alias("peak_memory_bytes"),
            F.sum("spilled").alias("spill_bytes"),
        )
    )
    return stages.select(
        *key,
        "n_tasks",
        "median_ms",
        "max_ms",
        F.try_divide(
            "run_ms", F.sum("run_ms").over(Window.partitionBy("launch_id"))
        ).alias("time_share"),
        F.try_divide("cpu_ns", 1e6 * F.col("run_ms")).alias("cpu_share"),
        F.try_divide("gc_ms", "run_ms").alias("gc_share"),
        "peak_memory_bytes",
        "spill_bytes",
    )


def compute_core_utilization(lines: DataFrame, launches: DataFrame) -> DataFrame:
    """Per launch with timed tasks: their span, the time they occupied and left idle, and their peak.

    Starts and finishes at one instant cancel before they are summed up in order, so a task that
    starts just as another finishes does not overlap it.
    """
    tasks = parse_task_end_events(lines, "started", "finished").filter(
        "started > 0 AND finished > started"
    )
    ends = tasks.selectExpr(
        "launch_id",
        "stack(2, started, 1, finished - started, finished, -1, 0L) AS (at, change, ms)",
    )
    instants = stage(
        ends.groupBy("launch_id", "at").agg(
            F.sum("change").alias("change"), F.sum("ms").alias("ms")
        )
    )
    band = integer_divide(F.col("at"), _TIME_BUCKET_MS)
    timeline = with_running_totals(
        instants, ["launch_id"], band, ["at"], {"running": "change"}
    )
    # A busy stretch opens where the count leaves zero, and closes where it returns there.
    busy_ms = "sum(CAST(CASE WHEN running = 0 THEN at WHEN running = change THEN -at END AS decimal(20)))"
    spans = timeline.groupBy("launch_id").agg(
        F.expr("max(at) - min(at) AS span_ms"),
        F.expr("sum(ms) AS occupied_ms"),
        F.expr(f"max(at) - min(at) - bigint({busy_ms}) AS idle_ms"),
        F.expr("max(running) AS peak_tasks"),
    )
    sized = spans.join(
        launches.filter("cores > 0").select("launch_id", "cores"), "launch_id", "left"
    )
    return sized.select(
        *spans.columns, F.expr("occupied_ms / (double(span_ms) * cores) AS utilization")
    )
