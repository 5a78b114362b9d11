"""Tests that all multiplication methods agree and keep per-task work balanced and bounded."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matweave import transpose
from matweave.operators import tiled as tiles
from matweave.operators.cells import canonical
from matweave.operators.chains import multiply_chain, power
from matweave.operators.operands import Operands
from matweave.operators.tiled import TiledProduct
from matweave.queries.products import product_broadcast
from matweave.session import stage
from tests.support import (
    assert_cells,
    bytes_to_driver,
    make_matrix,
    get_executed_plan,
    expected_product,
    random_cells,
    recorded_stages,
    collect_rows,
    sum_by_coordinate,
    expected_product_terms,
    write_dataset,
)

BOUNDARY_INDICES = [
    -(2**63),
    -(2**53) - 1,
    -1001,
    -1,
    0,
    999,
    1000,
    2**53 + 1,
    2**63 - 1,
]


def to_cell_list(cells: dict) -> list[tuple]:
    return [(*key, val) for key, val in cells.items()]


def test_tiled_product_sums_partial_products_over_large_inner_dimension(spark):
    left = random_cells(7, 400, range(5), range(300))
    right = random_cells(8, 400, range(300), range(5))
    tiled = TiledProduct(
        Operands(make_matrix(spark, left), make_matrix(spark, right), block_size=10),
        tile_cells=100,
    )
    expected = expected_product(left, right)
    assert_cells(tiled.cells(), expected)
    assert_cells(tiled.cells_without_python(), expected)
    assert tiled.count().first().nnz == len(expected)


@pytest.mark.parametrize("tile_cells", [20, 10_000])
def test_drop_zero_blocks_removes_cells_with_all_zero_partial_sums(spark, tile_cells):
    left = random_cells(9, 60, range(12), range(-8, 8))
    right = random_cells(10, 60, range(-8, 8), range(12))
    partial_sums = sum_by_coordinate(
        ((i, j), k // 4, val) for i, k, j, val in expected_product_terms(left, right)
    )
    expected = {cell for (cell, _), val in partial_sums.items() if val}
    operands = Operands(
        make_matrix(spark, left), make_matrix(spark, right), block_size=4
    )
    tiled = TiledProduct(operands, drop_zero_blocks=True, tile_cells=tile_cells)
    for cells in (tiled.cells(), tiled.cells_without_python()):
        assert {row[:2] for row in collect_rows(cells)} == expected
    assert tiled.count().first().nnz == len(expected)


def test_terms_of_skewed_join_key_are_distributed_across_partitions(spark):
    column = spark.range(2000).selectExpr("id AS row_idx", "7L AS col_idx", "1D AS val")
    terms = Operands(column, transpose(column)).terms()
    partition_sizes = [
        n for _, n in terms.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000**2
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_skewed_column_is_split_across_partitions_when_dense_block_dominates(spark):
    dense_block = spark.range(600**2).selectExpr(
        "id div 600 AS row_idx", "id % 600 AS col_idx", "1D AS val"
    )
    skewed_column = spark.range(400_000).selectExpr(
        "id AS row_idx", "-1L AS col_idx", "1D AS val"
    )
    left, _, _ = Operands(dense_block.union(skewed_column), dense_block).aligned(
        tasks=8, block_size=1000
    )
    assert (
        left.filter("inner_idx < 0").select(F.spark_partition_id()).distinct().count()
        > 2
    )


def test_duplicate_cells_do_not_inflate_join_size_estimate(spark):
    cells_with_duplicates = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 5, id) AS row_idx",
        "if(id % 3 = 0, 5, id % 1000) AS col_idx",
        "1D AS val",
    )
    assert (
        Operands(cells_with_duplicates, transpose(cells_with_duplicates)).load.n_pairs
        == 1000 * 200**2
    )


def test_tall_sparse_times_narrow_does_not_split_inner_dimension(spark):
    sparse = spark.range(50_000).selectExpr(
        "id AS row_idx", "id * 7 % 50000 AS col_idx", "1D AS val"
    )
    narrow = spark.range(200_000).selectExpr(
        "id div 4 AS row_idx", "id % 4 AS col_idx", "1D AS val"
    )
    cells = TiledProduct(
        Operands(sparse, narrow, block_size=1000), tile_cells=5000
    ).cells()
    assert get_executed_plan(cells).count("Exchange") == 3
    assert cells.count() == 200_000


def test_broadcast_product_does_not_collect_skewed_tables_to_driver(spark, tmp_path):
    n = 120_000
    left = [(i, i, 2.0) for i in range(n)]
    right = [(i % 2 * i, i, 3.0) for i in range(n)]
    data_dir = write_dataset(tmp_path, cells_a=left, cells_b=right)
    with recorded_stages(spark) as stages:
        product = stage(product_broadcast(spark, data_dir))
    assert sorted(collect_rows(product)) == sorted(
        (row, col, 6.0) for row, col, _ in right
    )
    assert bytes_to_driver(stages) < n


def test_dense_row_splits_only_its_own_tiles_along_inner_dimension(spark, monkeypatch):
    partial_dfs = []
    monkeypatch.setattr(
        tiles,
        "canonical",
        lambda cells, by: partial_dfs.append(cells) or canonical(cells, by),
    )
    left = [(0, k, 1.0) for k in range(400)] + [(i, i, 1.0) for i in range(10, 400)]
    right = [(k, k, 2.0) for k in range(400)]
    operands = Operands(
        make_matrix(spark, left), make_matrix(spark, right), block_size=10
    )
    assert_cells(
        TiledProduct(operands, tile_cells=20).cells(), expected_product(left, right)
    )
    assert {row for row, *_ in collect_rows(*partial_dfs)} == {0}


def test_multiply_chain_matches_left_to_right_multiplication(spark):
    chain = [
        random_cells(seed, count, range(8), range(8))
        for seed, count in enumerate([40, 30, 9, 20])
    ]
    expected = sum_by_coordinate(chain[0])
    for cells in chain[1:]:
        expected = expected_product(to_cell_list(expected), cells)
    assert_cells(
        multiply_chain(*(make_matrix(spark, cells) for cells in chain)), expected
    )


@pytest.mark.parametrize("exponent", [1, 2, 5])
def test_power_matches_repeated_multiplication(spark, exponent):
    cells = random_cells(16, 20, range(9), range(9))
    expected = sum_by_coordinate(cells)
    for _ in range(exponent - 1):
        expected = expected_product(to_cell_list(expected), cells)
    assert_cells(power(make_matrix(spark, cells), exponent), expected)
