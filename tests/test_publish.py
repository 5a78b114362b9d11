"""Tests that rows per write task are bounded, regardless of how well the data compresses."""

import pyarrow.parquet as pq

from matweave.jobs.ingest import CellStore
from matweave.jobs.products import publish_products
from matweave.plans import load
from matweave.sources.folders import find_matrices
from tests.support import collect_rows, write_file

SHARE = 500


def test_output_file_count_scales_with_product_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(load, "ROWS_PER_TASK", SHARE)
    monkeypatch.setattr(load, "SMALLEST_SHARE", SHARE)
    sizes = {"large": 100, "small": 3}
    for name, size in sizes.items():
        write_file(
            tmp_path / "in" / f"A_{name}" / "part", *(f"{i},0,1" for i in range(size))
        )
        write_file(
            tmp_path / "in" / f"B_{name}" / "part", *(f"0,{j},1" for j in range(size))
        )
    cells = publish_products(spark, str(tmp_path / "in"), str(tmp_path / "out"), "1")
    assert sorted(collect_rows(cells)) == [
        (name, i, j, 1) for name, n in sizes.items() for i in range(n) for j in range(n)
    ]
    large_parts, small_parts = (
        list((tmp_path / "out" / f"C_{name}").glob("part-*")) for name in sizes
    )
    assert max(len(file.read_text().splitlines()) for file in large_parts) < 1.2 * SHARE
    assert len(small_parts) <= 2


def test_ingest_splits_large_matrix_across_write_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(load, "SMALLEST_SHARE", SHARE)
    write_file(
        tmp_path / "in" / "A_s" / "part", *(f"{i},0,1" for i in range(4 * SHARE))
    )
    CellStore(spark, str(tmp_path / "store")).ingest(
        find_matrices(spark, str(tmp_path / "in"))
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "store" / "cells" / "A_s").glob("part-*")
    ]
    assert sum(rows_per_file) == 4 * SHARE and max(rows_per_file) < 1.2 * SHARE
