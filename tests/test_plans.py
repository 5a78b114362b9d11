"""Tests for multiplication planning: skew handling, plan recommendations and size estimates."""

import pytest
from pyspark.sql import functions as F

from matweave import random_pair, stage, transpose
from matweave.operators.cells import CELL_SCHEMA, union_sides
from matweave.plans import load as sizing
from matweave.plans.advice import BLOCK_SIZES, Tiling, recommend_plan
from matweave.plans.estimates import estimate_nnz
from matweave.plans.load import MAX_TASKS, choose_task_count
from matweave.plans.profiles import count_cells_per_row_and_col, profile_matrices
from matweave.plans.tuning import _declared_tilings
from matweave.plans.workload import measure_product
from matweave.queries import blocks
from matweave.session import create_local_df
from matweave.sources.tables import read_table
from tests.support import dataset, dense, get_executed_plan, collect_rows, write_dataset

SKEWED_ROWS = [
    (0 if row_id % 3 == 0 else row_id % 50, row_id) for row_id in range(900)
] + [(None, 900)]


def test_task_count_scales_with_row_count_up_to_max_tasks(spark):
    task_counts = [
        choose_task_count(spark, n_rows) for n_rows in (0, 10**5, 10**7, 10**9, 10**15)
    ]
    assert task_counts == sorted(set(task_counts))
    assert (task_counts[0], task_counts[-1]) == (1, MAX_TASKS)


@pytest.mark.parametrize("size, density", [(300, 1.0), (1500, 0.01)])
def test_sampled_nnz_estimate_is_within_tolerance(spark, size, density):
    operands = [
        stage(cells)
        for cells in random_pair(spark, (size, size, density), (size, size, density))
    ]
    zero_padding = [(0, 0, 0.0), *((i, i, 0.0) for i in range(size))]
    a, b = (dense(collect_rows(cells) + zero_padding)[2] != 0 for cells in operands)
    exact_nnz = ((a * 1.0) @ (b * 1.0) > 0).sum()
    estimate = estimate_nnz(
        union_sides(*operands).withColumn("name", F.lit("x")), ["name"]
    ).first()
    assert estimate.nnz_estimate == pytest.approx(exact_nnz, rel=0.08)


def test_nnz_estimate_handles_large_product_with_dense_unmatched_column(spark):
    n = 100_000
    left = spark.range(2 * n).selectExpr(
        "id div 2 AS row_idx", "id % 2 AS col_idx", "1D AS val"
    )
    operands_df = union_sides(left, transpose(left.filter("col_idx = 0"))).withColumn(
        "name", F.lit("x")
    )
    assert estimate_nnz(operands_df, ["name"]).first().nnz_estimate == pytest.approx(
        n * n, rel=0.08
    )


def test_outlier_index_does_not_inflate_tile_height(spark):
    cells = spark.range(10_000).selectExpr(
        "id div 100 AS row_idx", "id % 100 AS col_idx", "1D AS val"
    )
    cells_with_outlier = cells.union(
        create_local_df(spark, [(2**40, 0, 1.0)], CELL_SCHEMA)
    )
    assert (
        100 <= measure_product(cells_with_outlier, cells).advice.tiling.height <= 4096
    )


def test_tuning_adapts_to_matrix_shape_and_cluster_size(spark, tmp_path):
    catalog = [
        ("full", "Dense", 4000, 4000, 1.0),
        ("thin", "Scale", 10**6, 10**6, 2e-6),
        ("narrow", "Broadcast", 10**6, 10, 0.1),
        ("few_cores", "Scale", 20_000, 20_000, 0.01),
        ("many_cores", "Scale", 20_000, 20_000, 0.01),
        ("overstated", "Dense", 4000, 4000, 1.0),
        ("unsized", None, None, None, None),
    ]
    launches = [
        (launch_id, name, "naive", None, None, 0, cores, 8192, None, None)
        for launch_id, (name, cores) in enumerate(
            [("few_cores", 4), ("many_cores", 400), ("full", 8)]
        )
    ]
    lines = [("overstated", side, "part-0", 1, "0,0,1") for side in "AB"]
    data_dir = write_dataset(
        tmp_path, scenarios=catalog, launches=launches, matrix_lines=lines
    )
    recommendations = {
        row.scenario: row
        for row in blocks.adaptive_block_tuning(spark, data_dir).collect()
    }
    assert {name: (row.basis, row.method) for name, row in recommendations.items()} == {
        "full": ("declared", "block"),
        "thin": ("declared", "naive"),
        "narrow": ("declared", "broadcast"),
        "few_cores": ("declared", "block"),
        "many_cores": ("declared", "block"),
        "overstated": ("measured", "naive"),
    }
    assert (
        recommendations["many_cores"].block_size
        < recommendations["few_cores"].block_size
    )
    assert {row.block_size for row in recommendations.values()} <= set(BLOCK_SIZES)


def test_tuning_report_matches_recommend_plan_without_python_udfs(spark):
    report = blocks.adaptive_block_tuning(spark, dataset("sf0.001"))
    tilings = _declared_tilings(
        read_table(spark, dataset("sf0.001"), "scenarios")
    ).collect()
    assert "Python" not in get_executed_plan(report)
    rows = report.filter("basis = 'declared' AND memory_mb >= 4096").collect()
    for row in rows:
        expected = recommend_plan(
            [Tiling(*tiling) for name, tiling in tilings if name == row.scenario],
            row.cores,
        )
        assert (row.method, row.block_size) == (
            expected.method,
            expected.tiling.block_size,
        )
    assert len({row.method for row in rows}) > 1


def test_row_and_column_counts_have_bounded_partition_sizes(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(sizing, "SMALLEST_SHARE", 1000)
    diagonal = spark.range(24_000).selectExpr(
        "id AS row_idx", "id AS col_idx", "1D AS val"
    )
    partition_sizes = [
        n
        for _, n in collect_rows(
            count_cells_per_row_and_col(diagonal, [])
            .groupBy(F.spark_partition_id())
            .count()
        )
    ]
    assert sum(partition_sizes) == 48_000 and max(partition_sizes) < 2500
    duplicates = spark.range(6000).selectExpr(
        "0L AS row_idx", "id % 3 AS col_idx", "1D AS val"
    )
    assert collect_rows(
        profile_matrices(diagonal.union(duplicates)).drop("density")
    ) == [(24_000, 24_000, 24_002, 3, 2)]
