"""Run records: the lines ``scenario,method,time_sec[,nnz]`` of results files, and reports on them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matweave.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
    trim_whitespace,
)
from matweave.operators.quantiles import exact_medians
from matweave.session import stage
from matweave.sources.files import HadoopFileSystem

LINE_KEY = ["file_name", "line_no"]
RECORD_COLUMNS = [*LINE_KEY, "scenario", "method", "time_sec", "nnz", "failed"]

# Maps each recorded method name to its column in the best-times pivot table.
TIME_COLUMNS = {
    "naive": "naive_sec",
    "broadcast_csr": "broadcast_sec",
    "block_sparse": "block_sec",
    "block_best_v6": "lenient_block_sec",
    "declarative": "declarative_sec",
}
BASELINE_METHOD = "naive"
SUM_METHOD = "declarative"
PRODUCT_METHODS = [name for name in TIME_COLUMNS if name != SUM_METHOD]

_RECORD_PATTERN = (
    rf"\s*+[^#,][^,]*+,[^,]++,{DECIMAL_PATTERN}(?:,{INTEGER_PATTERN})?\s*+"
)


def parse_records(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with its parsed record fields in a batch or streaming DataFrame.

    Drops headers, comments and malformed lines, and deduplicates on ``LINE_KEY``.
    """
    text = F.col("line_text")
    fields = F.split(trim_whitespace(text), ",")
    time_sec = fields[2].try_cast("double")
    nnz = F.get(fields, 3).try_cast("long")
    return (
        lines.filter(
            is_full_match(text, _RECORD_PATTERN)
            & ((F.size(fields) == 3) | nnz.isNotNull())
        )
        .dropDuplicates(LINE_KEY)
        .withColumns(
            {
                "scenario": fields[0],
                "method": fields[1],
                "time_sec": time_sec,
                "nnz": nnz,
                "failed": time_sec < 0,
            }
        )
        .drop("line_text")
    )


def append_records(lines: DataFrame, table_path: str) -> DataFrame:
    """Append records from lines not yet loaded to a Parquet table and return the full table."""
    spark = lines.sparkSession
    records = parse_records(lines).select(*RECORD_COLUMNS)
    reader = spark.read.schema(records.schema)
    if HadoopFileSystem(spark).exists(table_path):
        records = records.join(reader.parquet(table_path), LINE_KEY, "left_anti")
    records.write.mode("append").parquet(table_path)
    return reader.parquet(table_path)


def baseline_metric(metric_col: str, method_col: str) -> Column:
    """Return the baseline method's ``metric_col`` for each scenario. Expects one row per scenario and method."""
    baseline_value = F.when(F.col(method_col) == BASELINE_METHOD, F.col(metric_col))
    return F.max(baseline_value).over(Window.partitionBy("scenario"))


def pivot_best_times(records: DataFrame) -> DataFrame:
    """Pivot each scenario's best successful times to one column per method and add the ``fastest`` method."""
    method = F.col("method")
    time_sec = F.col("time_sec")
    best_times = (
        F.min(F.when((method == name) & (time_sec > 0), time_sec)).alias(column)
        for name, column in TIME_COLUMNS.items()
    )
    min_time = F.least(*TIME_COLUMNS.values())
    fastest_methods = (
        F.when(F.col(TIME_COLUMNS[name]) == min_time, name)
        for name in sorted(TIME_COLUMNS)
    )
    return (
        records.groupBy("scenario")
        .agg(*best_times)
        .withColumn("fastest", F.coalesce(*fastest_methods))
    )


def compute_speedups(records: DataFrame) -> DataFrame:
    """Return the best time, median time and speedup over the baseline for each scenario and method."""
    successful_runs = stage(
        records.filter("time_sec > 0").select("scenario", "method", "time_sec")
    )
    time_stats = exact_medians(
        successful_runs, ["scenario", "method"], "time_sec"
    ).toDF("scenario", "method", "n_runs", "best_sec", "median_sec")
    return time_stats.withColumn(
        "speedup", baseline_metric("best_sec", "method") / F.col("best_sec")
    )


def compare_nnz_counts(records: DataFrame) -> DataFrame:
    """Report ``nnz`` consistency across successful runs of ``PRODUCT_METHODS`` for each scenario."""
    nnz_frequencies = (
        records.filter("time_sec > 0 AND nnz IS NOT NULL")
        .filter(F.col("method").isin(PRODUCT_METHODS))
        .groupBy("scenario", "nnz")
        .agg(F.count("*").alias("n"), F.collect_set("method").alias("methods"))
    )
    method_flags = (
        F.max(F.array_contains("methods", name).cast("long"))
        for name in PRODUCT_METHODS
    )
    return nnz_frequencies.groupBy("scenario").agg(
        F.sum("n").alias("n_records"),
        sum(method_flags).alias("n_methods"),
        F.min("nnz").alias("min_nnz"),
        F.max("nnz").alias("max_nnz"),
        F.expr("min_by(nnz, struct(-n, nnz)) AS usual_nnz"),
        F.expr("sum(n) - max(n) AS n_deviating"),
    )
