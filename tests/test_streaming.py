"""Test that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from matweave.operators.cells import union_sides
from matweave.queries.catalog import get_query_sql
from matweave.sources.merge_table import MergeTable
from matweave.sources.tables import SCHEMAS, read_table
from matweave.streaming import lines
from matweave.streaming.base import read_parquet_stream
from matweave.streaming.corrections import LatestCorrections
from matweave.streaming.lines import MatrixIngest, RunningProductSum
from matweave.streaming.monitor import RunMonitor
from matweave.streaming.products import StaticRightProduct, TwoSidedProduct
from tests import awkward
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    write_dataset,
    write_rows,
)

JOBS = {
    "stream_matrix_ingest": (MatrixIngest, ["matrix_lines"]),
    "stream_product_sum": (RunningProductSum, ["matrix_lines"]),
    "stream_static_product": (StaticRightProduct, ["tall_cells"]),
    "stream_two_sided_product": (TwoSidedProduct, ["cells_a", "cells_b"]),
    "stream_cell_upsert": (LatestCorrections, ["cell_changes"]),
    "stream_run_monitor": (RunMonitor, ["run_lines"]),
}


def fail_after_writing(patch, batch_id: str) -> None:
    """Fail the stream after a table writes ``batch_id`` but before Spark commits the batch."""
    original_write = MergeTable._write

    def write_then_fail(table, kind, name, rows):
        original_write(table, kind, name, rows)
        if name == batch_id:
            raise RuntimeError("made-up crash")

    patch.setattr(MergeTable, "_write", write_then_fail)


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_result_after_out_of_order_input_and_crash(spark, tmp_path, name):
    job_class, sources = JOBS[name]
    tables = awkward.tables()
    dataset_dir = write_dataset(tmp_path / "whole", **tables)

    def write_input_batch(batch_id: int) -> None:
        for table in sources:
            order = np.random.default_rng(1).permutation(len(tables[table]))
            rows = [tables[table][i] for i in order[batch_id::3]]
            write_rows(tmp_path / table / f"{batch_id}.parquet", rows, SCHEMAS[table])

    def run_job():
        job_arg = (
            read_table(spark, dataset_dir, "small_cells")
            if job_class is StaticRightProduct
            else spark
        )
        job = job_class(job_arg, str(tmp_path / "job"))
        streams = [
            read_parquet_stream(spark, str(tmp_path / t), SCHEMAS[t], 1)
            for t in sources
        ]
        job.catch_up(union_sides(*streams) if len(streams) == 2 else streams[0])
        return job

    write_input_batch(0)
    write_input_batch(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        fail_after_writing(patch, "1")
        run_job()
    write_input_batch(2)
    job = run_job()

    assert_same_rows(job.result().toArrow(), run_sql(dataset_dir, get_query_sql(name)))
    if job_class is MatrixIngest:
        stored_rows = collect_rows(job.cells.read()) + collect_rows(
            job.quarantine.read()
        )
        assert sorted(row[:4] for row in stored_rows) == sorted(
            row[:4] for row in tables["matrix_lines"]
        )


def test_monitor_uses_rocksdb_state_store_and_preserves_session_conf(spark, tmp_path):
    write_rows(
        tmp_path / "in/0.parquet", awkward.tables()["run_lines"], SCHEMAS["run_lines"]
    )
    original_conf = spark.conf.getAll
    stream = read_parquet_stream(spark, str(tmp_path / "in"), SCHEMAS["run_lines"])
    query = RunMonitor(spark, str(tmp_path / "job")).start(stream, availableNow=True)
    query.awaitTermination()
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_running_sum_processes_only_inner_indices_in_current_batch(
    spark, tmp_path, monkeypatch
):
    job = RunningProductSum(spark, str(tmp_path))
    captured_sums = []
    original_total = lines.total_from_inner_sums
    monkeypatch.setattr(
        lines,
        "total_from_inner_sums",
        lambda sums, by: captured_sums.append(sums) or original_total(sums, by),
    )
    for batch_id, size in enumerate((500, 1)):
        diagonal = spark.range(size).selectExpr(
            "'s' AS scenario", "id AS row_idx", "id AS col_idx", "1D AS val"
        )
        job.store(union_sides(diagonal, diagonal), str(batch_id))
    assert collect_rows(job.result()) == [("s", 503, 503.0)]
    assert [sums.count() for sums in captured_sums] == [500, 3]
