"""Launch console logs, represented as rows of ``launch_id``, ``line_no`` and ``line_text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.numeric import integer_divide
from matweave.functions.text import (
    UNSIGNED_DECIMAL_PATTERN,
    parse_number,
    to_single_line,
)
from matweave.history.launches import duration_micros
from matweave.history.records import SUM_METHOD
from matweave.sources.folders import text_reader
from matweave.sources.numbering import read_numbered_lines
from matweave.sources.run_logs import ERROR_PATTERNS, TIME_MARKER

_FOURTH_WORD_PATTERN = r"\A\s*+(?:\S++\s++){3}(\S++)"


def read_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read logs from a directory containing one ``<launch_id>.log`` file per launch."""
    return read_numbered_lines(spark, f"{log_dir}/*.log").select(
        F.substring_index("file_name", ".", 1).try_cast("long").alias("launch_id"),
        "line_no",
        "line_text",
    )


def write_log_bundle(logs: DataFrame, output_dir: str) -> None:
    """Combine logs into a few text files, prefixing each line with ``launch_id<TAB>line_no<TAB>``."""
    prefixed_line = F.concat_ws(
        "\t", "launch_id", "line_no", to_single_line(F.col("line_text"))
    )
    logs.select(prefixed_line).write.text(output_dir)


def read_log_bundle(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read logs from text files written by ``write_log_bundle`` or a log collector."""
    fields = F.split("line_text", "\t", 3)
    return (
        text_reader(spark)
        .load(log_dir)
        .select(
            F.get(fields, 0).try_cast("long").alias("launch_id"),
            F.get(fields, 1).try_cast("long").alias("line_no"),
            F.get(fields, 2).alias("line_text"),
        )
    )


def extract_run_times(launches: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the last logged ``time_sec`` of each declarative launch, falling back to wall-clock time."""
    time_text = F.replace(
        F.regexp_extract("line_text", _FOURTH_WORD_PATTERN, 1), F.lit("sec"), F.lit("")
    )
    logged_times = (
        logs.filter(F.col("line_text").contains(TIME_MARKER))
        .withColumn(
            "logged", parse_number(time_text, UNSIGNED_DECIMAL_PATTERN, "double")
        )
        .filter("logged IS NOT NULL")
        .groupBy("launch_id")
        .agg(F.max_by("logged", "line_no").alias("logged"))
    )
    wall_clock_sec = F.when(
        duration_micros() >= 0, integer_divide(duration_micros(), 100) / 1e4
    )
    time_source = F.when(F.col("logged").isNotNull(), "log").when(
        wall_clock_sec.isNotNull(), "clock"
    )
    return (
        launches.filter(F.col("method_name") == SUM_METHOD)
        .join(logged_times, "launch_id", "left")
        .select(
            "launch_id",
            "scenario",
            F.coalesce("logged", wall_clock_sec).alias("time_sec"),
            time_source.alias("time_source"),
        )
    )


def write_time_records(times: DataFrame, output_dir: str) -> None:
    """Write ``logged_times`` as results files, each with the header ``scenario,method,time_sec``."""
    records = times.filter("time_sec IS NOT NULL").select(
        "scenario", F.lit(SUM_METHOD).alias("method"), "time_sec"
    )
    records.write.csv(output_dir, header=True)


def diagnose_failures(launches: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the ``cause`` of each failed launch and the number of the first matching log line."""

    def find_first_match(pattern: str) -> Column:
        return F.min(
            F.when(F.col("line_text").rlike(f"(?i){pattern}"), F.col("line_no"))
        )

    error_matches = logs.groupBy("launch_id").agg(
        *(
            find_first_match(pattern).alias(cause)
            for cause, pattern in ERROR_PATTERNS.items()
        ),
        F.count("*").alias("other"),
    )
    causes = (
        F.when(F.col(cause).isNotNull(), cause) for cause in (*ERROR_PATTERNS, "other")
    )
    return (
        launches.filter("exit_code != 0")
        .join(error_matches, "launch_id", "left")
        .select(
            "launch_id",
            "scenario",
            "method_name",
            F.coalesce(*causes, F.lit("no_log")).alias("cause"),
            F.coalesce(*ERROR_PATTERNS).alias("evidence_line"),
        )
    )
