"""Assign line numbers to text files read in parallel splits, without sorting their lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matweave.session import stage
from matweave.sources.folders import text_reader

_SPLIT_KEY = ["file_path", "split_start"]


def with_read_order(scan: DataFrame) -> DataFrame:
    """Add a ``read_order`` column that is consecutive within each split of the scan."""
    return scan.withColumn("read_order", F.monotonically_increasing_id())


def number_lines(lines: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Return the rows matching ``predicate`` with their ``file_name`` and 1-based ``line_no`` in that file.

    ``lines`` must be a staged result of ``with_read_order`` that still has a row for every line.
    """
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.min("read_order").alias("first"), F.count("*").alias("n")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = splits.select(
        *_SPLIT_KEY, (cumulative_count - F.col("n") - F.col("first") + 1).alias("shift")
    )
    encoded_name = F.replace(
        F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return (
        (lines if predicate is None else lines.filter(predicate))
        .join(offsets, _SPLIT_KEY)
        .withColumn("file_name", F.url_decode(encoded_name))
        .withColumn("line_no", F.col("read_order") + F.col("shift"))
        .drop(*_SPLIT_KEY, "read_order", "shift")
    )


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read every line of the given files or folders as ``line_text``, ``file_name`` and ``line_no``."""
    scan = (
        text_reader(spark)
        .load(paths)
        .selectExpr(
            "*", "_metadata.file_path", "_metadata.file_block_start AS split_start"
        )
    )
    return number_lines(stage(with_read_order(scan)))
