"""Tests for operators built on matrix multiplication, checked against brute-force results."""

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from matweave import transpose
from matweave.operators import top_k
from matweave.operators.approximate import multiply_pruned
from matweave.operators.blocks import pack_blocks, unpack_blocks
from matweave.operators.cells import find_unused_index
from matweave.operators.gram import covariance, sampled_gram
from matweave.operators.masked import multiply_masked, count_triangles
from matweave.operators.totals import compute_margins
from matweave.queries import algebra, products
from matweave.session import create_local_df
from tests.support import (
    NAN,
    assert_cells,
    array_to_cells,
    dataset,
    dense,
    read_finite_cells,
    make_matrix,
    expected_product,
    random_cells,
    collect_rows,
    sum_by_coordinate,
)


def make_column_matrix(spark, n: int):
    """Return an ``n`` x 1 matrix of ones. Multiplying it by its transpose produces n^2 terms."""
    return spark.range(n).selectExpr("id AS row_idx", "0L AS col_idx", "1D AS val")


def test_pack_unpack_blocks_round_trip(spark):
    indices = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    cells = random_cells(1, 50, indices, indices) + [(1, 1, NAN), (None, 1, 1.0)]
    assert_cells(
        unpack_blocks(pack_blocks(make_matrix(spark, cells), 7), 7),
        sum_by_coordinate(cells),
    )


def test_masked_product_and_margins_do_not_materialize_full_product(spark):
    n = 200_000
    column = make_column_matrix(spark, n)
    row = transpose(make_column_matrix(spark, n))
    diagonal = column.withColumn("col_idx", F.col("row_idx"))
    assert multiply_masked(column, row, diagonal).agg(F.sum("val")).first()[0] == n
    assert collect_rows(
        compute_margins(column, row).groupBy("total", "n_terms").count()
    ) == [(n, n, 2 * n)]


def test_count_triangles_handles_high_degree_vertex_with_mid_range_index(spark):
    n = 60_000
    hub_edges = make_column_matrix(spark, n).selectExpr(
        "2 * row_idx AS row_idx", f"{n + 1}L AS col_idx", "val"
    )
    cycle_edges = hub_edges.selectExpr(
        "row_idx", f"(row_idx + 2) % {2 * n} AS col_idx", "val"
    )
    vertex_counts = (
        count_triangles(hub_edges.union(cycle_edges))
        .groupBy("degree", "n_triangles")
        .count()
    )
    assert sorted(collect_rows(vertex_counts)) == [(3, 2, n), (n, n, 1)]


def test_covariance_is_numerically_stable_with_large_mean_and_constant_column(spark):
    array = np.random.default_rng(7).normal(size=(50, 3)) * [1, 1, 0] + [1e8, 0, 0.1]
    result = {
        row[:2]: row[2:]
        for row in collect_rows(covariance(make_matrix(spark, array_to_cells(array))))
    }
    assert result[0, 1] == pytest.approx(
        (np.cov(array.T)[0, 1], np.corrcoef(array.T[:2])[0, 1])
    )
    assert result[0, 0] == pytest.approx((np.var(array[:, 0], ddof=1), 1.0))
    assert result[2, 2] == (0.0, None)


def test_covariance_of_one_row_is_null(spark):
    assert collect_rows(covariance(make_matrix(spark, [(4, 2, 3.0)]))) == [
        (2, 2, None, None)
    ]


def test_sampled_gram_is_exact_when_sample_covers_all_rows(spark):
    cells = random_cells(8, 60, range(20), range(4)) + [(99, 9, 0.0)]
    _, expected_cols, array = dense(cells)
    _, actual_cols, estimate = dense(
        collect_rows(sampled_gram(make_matrix(spark, cells), 20))
    )
    assert actual_cols == expected_cols
    np.testing.assert_allclose(estimate, array.T @ array)


def test_sampled_gram_is_within_tolerance_and_deterministic(spark):
    data_dir = dataset("sf0.1")
    array = dense(read_finite_cells(data_dir, "tall_cells"))[2]
    first, second = (
        dense(collect_rows(algebra.sampled_gram_product(spark, data_dir)))[2]
        for _ in range(2)
    )
    assert 0 < np.linalg.norm(first - array.T @ array) < 0.06 * np.sum(array**2)
    np.testing.assert_allclose(first, second.T, rtol=1e-10)


def test_pruning_drops_small_inputs_within_error_bound(spark):
    left = [(0, k, 1e-3) for k in range(1000)] + [
        (1, 0, 1.0),
        (1, 1, 1e-6),
        (2, 0, 0.1),
    ]
    right = [(k, 0, 1.0) for k in range(1000)]
    pruned = multiply_pruned(
        make_matrix(spark, left), make_matrix(spark, right), least=0.25, error=0.05
    )
    assert_cells(pruned, {(0, 0): 1.0, (1, 0): 1.0})


def test_pruned_product_and_quantiles_meet_error_bounds_on_sample_data(spark):
    data_dir = dataset("sf0.01")
    exact = expected_product(
        read_finite_cells(data_dir, "cells_a"), read_finite_cells(data_dir, "cells_b")
    )
    pruned = sum_by_coordinate(collect_rows(products.pruned_product(spark, data_dir)))
    assert all(
        abs(val) >= 0.25 and abs(val - exact[cell]) <= 0.05
        for cell, val in pruned.items()
    )
    assert {cell for cell, val in exact.items() if abs(val) >= 0.3} <= pruned.keys()

    values = np.sort(list(exact.values()))
    quantiles = collect_rows(products.product_value_quantiles(spark, data_dir))
    assert [pct for pct, *_ in quantiles] == [1, 5, 25, 50, 75, 95, 99]
    for pct, val, n in quantiles:
        within_rank_error = (
            np.abs(np.arange(1, len(values) + 1) - n * pct / 100) <= 0.001 * n + 1
        )
        assert n == len(values)
        assert np.isclose(values[within_rank_error], val, rtol=1e-12).any()


@pytest.mark.parametrize(
    "used", [[], [3, -1], [2**63 - 1], [-(2**63), 2**63 - 1, 2**63 - 2]]
)
def test_find_unused_index(spark, used):
    assert (
        find_unused_index(
            make_matrix(spark, [(0, col, 1.0) for col in used]), "col_idx"
        )
        not in used
    )


@pytest.mark.parametrize(
    ("growth", "n_tiles"), [(1.0, 78), (1.1, 33)], ids=["even", "graded"]
)
def test_top_inner_products_scores_tiles_once_and_prunes_low_norm_tiles(
    spark, monkeypatch, growth, n_tiles
):
    # 12 bands give 78 tiles. With growing norms, a band is scored only against itself and the top two by norm.
    vectors = np.random.default_rng(3).normal(size=(360, 8))
    vectors *= (growth ** np.arange(360) / np.linalg.norm(vectors, axis=1))[:, None]
    tiles, score_tiles = [], top_k._scored
    monkeypatch.setattr(
        top_k,
        "_scored",
        lambda *args: tiles.extend(collect_rows(args[1])) or score_tiles(*args),
    )
    monkeypatch.setattr(top_k, "_BAND_NUMBERS", 240)
    monkeypatch.setattr(top_k, "_PANEL", 7)
    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), "idx bigint, vector array<double>"
    )
    actual = sorted(collect_rows(top_k.top_inner_products(vectors_df, 5)))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert [row[2] for row in actual] == np.argsort(-scores)[:, :5].ravel().tolist()
    assert len(tiles) == len(set(map(frozenset, tiles))) == n_tiles
