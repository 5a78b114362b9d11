"""Queries that run the streaming jobs over all available data in a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession

from matweave.operators.cells import union_sides
from matweave.queries import sql
from matweave.queries.dataset import read_table_stream
from matweave.session import scratch_path
from matweave.sources.tables import read_table
from matweave.streaming.corrections import LatestCorrections
from matweave.streaming.lines import MatrixIngest, RunningProductSum
from matweave.streaming.monitor import RunMonitor
from matweave.streaming.products import StaticRightProduct, TwoSidedProduct


def stream_matrix_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse a stream of matrix lines, maintaining running counts and dimensions per matrix."""
    job = MatrixIngest(spark, scratch_path(spark, "stream"))
    return job.catch_up(read_table_stream(spark, sf_dir, "matrix_lines"))


STREAM_MATRIX_INGEST_SQL = f"""
    SELECT scenario, side, count(val) AS n_parsed, count(*) - count(val) AS n_dropped,
           max(row_idx) + 1 AS n_rows, max(col_idx) + 1 AS n_cols
    FROM matrix_lines LEFT JOIN {sql.STRICT_CELLS} USING (scenario, side, file_name, line_no)
    GROUP BY ALL"""


def stream_static_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update X * W, where X is streaming and W is static."""
    job = StaticRightProduct(
        read_table(spark, sf_dir, "small_cells"), scratch_path(spark, "stream")
    )
    return job.catch_up(read_table_stream(spark, sf_dir, "tall_cells"))


STREAM_STATIC_PRODUCT_SQL = f"""
    SELECT row_idx, col_idx, val
    FROM {sql.times(sql.canonical_cells("tall_cells"), sql.canonical_cells("small_cells"))}"""


def stream_two_sided_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update A * B, where both inputs are streaming."""
    cell_stream = union_sides(
        *(read_table_stream(spark, sf_dir, name) for name in ("cells_a", "cells_b"))
    )
    return TwoSidedProduct(spark, scratch_path(spark, "stream")).catch_up(cell_stream)


STREAM_TWO_SIDED_PRODUCT_SQL = (
    f"WITH {sql.FINITE_PAIR_CTES} SELECT row_idx, col_idx, val FROM ab"
)


def stream_product_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a running sum of each scenario's product from a stream of matrix lines."""
    job = RunningProductSum(spark, scratch_path(spark, "stream"))
    return job.catch_up(read_table_stream(spark, sf_dir, "matrix_lines"))


STREAM_PRODUCT_SUM_SQL = f"""
    WITH kept AS (SELECT * FROM {sql.STRICT_CELLS} WHERE isfinite(val)),
    terms AS (
        SELECT a.scenario, a.val * b.val AS val
        FROM kept a JOIN kept b ON a.scenario = b.scenario AND a.col_idx = b.row_idx
        WHERE a.side = 'A' AND b.side = 'B')
    SELECT scenario, count(val) AS n_terms, coalesce(sum(val), 0) AS total
    FROM {sql.ALL_SCENARIOS} LEFT JOIN terms USING (scenario) GROUP BY ALL"""


def stream_cell_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the latest change per cell from a change feed with late and duplicate events."""
    job = LatestCorrections(spark, scratch_path(spark, "stream"))
    return job.catch_up(read_table_stream(spark, sf_dir, "cell_changes"))


STREAM_CELL_UPSERT_SQL = f"""
    SELECT side, row_idx, col_idx, change_id, val IS NULL AS deleted, val
    FROM {sql.LATEST_CHANGES}"""


def stream_run_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate streaming run results into daily run counts, failures and durations per method."""
    job = RunMonitor(spark, scratch_path(spark, "stream"))
    return job.catch_up(read_table_stream(spark, sf_dir, "run_lines"))


STREAM_RUN_MONITOR_SQL = f"""
    SELECT written_at::DATE AS run_date, method, count(*) AS n_runs,
           count(*) FILTER (time_sec < 0) AS n_failed,
           avg(time_sec) FILTER (time_sec > 0) AS mean_sec,
           max(time_sec) FILTER (time_sec > 0) AS max_sec
    FROM {sql.RUN_RECORDS} WHERE written_at IS NOT NULL GROUP BY ALL"""
