"""Test iterative solvers against dense linear algebra reference results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from matweave.queries import solvers
from matweave.session import CheckpointManager, ScratchTables
from matweave.solvers import clustering
from matweave.solvers.clustering import markov_clusters
from matweave.solvers.completion import fit_low_rank, predict_cells
from matweave.solvers.iteration import ConvergenceError
from matweave.solvers.least_squares import fit_linear, ridge_solve
from matweave.solvers.nonnegative import fit_nonnegative
from matweave.solvers.spectral import principal_scores, singular_vectors
from matweave.solvers.walks import (
    compute_dominant_eigenvector,
    compute_hop_distances,
    pagerank,
)
from tests.support import (
    assert_cells,
    array_to_cells,
    dataset,
    dense,
    read_finite_cells,
    make_matrix,
    random_cells,
    recorded_stages,
    collect_rows,
    sum_by_coordinate,
    write_dataset,
)

# Includes a hub, duplicate coordinates, explicit zeros, a zero-sum row and dangling nodes.
SKEWED_CELLS = random_cells(1, 120, range(-5, 30), [7] * 20 + list(range(-5, 35))) + [
    (40, 1, 0.0),
    (2**50, 7, 2.0),
]


def sample(table: str, scale: str = "sf0.001"):
    return read_finite_cells(dataset(scale), table)


def to_dense_vector(entries, indices) -> np.ndarray:
    sums = sum_by_coordinate((index, 0, val) for index, val in entries)
    return np.array([sums.get((index, 0), 0.0) for index in indices])


def expected_pagerank(cells, iterations: int) -> dict:
    indices, _, array = dense(cells, square=True)
    row_sums = np.abs(array).sum(axis=1, keepdims=True)
    transition = np.divide(
        np.abs(array),
        row_sums,
        out=np.full(array.shape, 1 / len(array)),
        where=row_sums > 0,
    )
    scores = np.full(len(array), 1 / len(array))
    for _ in range(iterations):
        scores = 0.85 * scores @ transition + 0.15 / len(array)
    return dict(zip(indices, scores, strict=True))


def expected_hops(cells, target: int) -> dict:
    hops, frontier = {target: 0}, {target}
    while frontier:
        depth = max(hops.values()) + 1
        frontier = {row for row, col, _ in cells if col in frontier and row not in hops}
        hops |= dict.fromkeys(frontier, depth)
    return {index: hops.get(index) for cell in cells for index in cell[:2]}


def assert_singular_vectors(rows, cells) -> None:
    _, cols, array = dense(cells)
    k = min(3, len(cols))
    components, actual_cols, vectors = dense(row[:3] for row in rows)
    values = [
        dict((row[0], row[3]) for row in rows)[component] for component in components
    ]
    expected_values = np.sqrt(
        np.linalg.eigvalsh(array.T @ array)[::-1][:k].round(9).clip(0)
    )
    assert (components, actual_cols, len(rows)) == (
        list(range(1, k + 1)),
        cols,
        k * len(cols),
    )
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(k), atol=1e-7)
    np.testing.assert_allclose(
        values, np.linalg.norm(array @ vectors.T, axis=0), 1e-7, 1e-10
    )
    np.testing.assert_allclose(values, expected_values, 1e-3, 1e-9)
    assert values == sorted(values, reverse=True)


def assert_good_factors(rows, cells) -> None:
    expected_rows, expected_cols, array = dense(cells)
    (actual_rows, _, u), (actual_cols, _, v) = (
        dense(r[1:] for r in rows if r[0] == name) for name in "UV"
    )
    assert (actual_rows, actual_cols, len(rows)) == (
        expected_rows,
        expected_cols,
        3 * sum(array.shape),
    )
    assert u.min() >= 0 and v.min() >= 0
    optimal_error = np.linalg.norm(np.linalg.svd(np.abs(array), compute_uv=False)[3:])
    assert np.linalg.norm(
        np.abs(array) - u @ v.T
    ) <= 1.1 * optimal_error + 0.001 * np.linalg.norm(array)


def test_power_iteration(spark):
    indices, _, array = dense(sample("cells_a"), square=True)
    vector = np.ones(len(indices))
    for _ in range(10):
        product = np.abs(array) @ vector
        vector = product / np.linalg.norm(product)
    rows = sorted(collect_rows(solvers.power_iteration(spark, dataset("sf0.001"))))
    assert [row[0] for row in rows] == indices
    np.testing.assert_allclose(
        [row[1:] for row in rows], [(x, np.linalg.norm(product)) for x in vector]
    )


def test_power_iteration_returns_zero_for_nilpotent_matrix(spark):
    rows = collect_rows(
        compute_dominant_eigenvector(make_matrix(spark, [(0, 1, -2.0), (1, 1, 0.0)]), 3)
    )
    assert sorted(rows) == [(0, 0.0, 0.0), (1, 0.0, 0.0)]


def test_pagerank(spark):
    scores = dict(collect_rows(solvers.pagerank_scores(spark, dataset("sf0.001"))))
    assert scores == pytest.approx(expected_pagerank(sample("cells_a"), 20), rel=1e-10)


def test_iterations_tolerate_cache_eviction(spark, monkeypatch):
    original_save = CheckpointManager.save

    def save_and_evict_cache(checkpoints, state):
        saved = original_save(checkpoints, state)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return saved

    monkeypatch.setattr(CheckpointManager, "save", save_and_evict_cache)
    scores = dict(collect_rows(pagerank(make_matrix(spark, SKEWED_CELLS), 4)))
    assert scores == pytest.approx(expected_pagerank(SKEWED_CELLS, 4), rel=1e-10)


def test_hop_distances_to_densest_column(spark, tmp_path):
    rows = collect_rows(
        solvers.hop_distances(spark, write_dataset(tmp_path, cells_a=SKEWED_CELLS))
    )
    assert {index: hops for index, hops, _ in rows} == expected_hops(SKEWED_CELLS, 7)
    assert {target for *_, target in rows} == {7}


def test_hop_distances_on_long_path_with_shortcuts_and_cycles(spark):
    cells = [(i + 1, i, 1.0) for i in range(400)]
    cells += [(90, 20, 1.0), (5, 9, 1.0), (300, 300, 1.0), (3, -1, 1.0)]
    assert dict(
        collect_rows(compute_hop_distances(make_matrix(spark, cells), 0))
    ) == expected_hops(cells, 0)


def test_mcl_separates_weakly_linked_cliques(spark):
    cliques = [range(start, start + 5) for start in (-10, 0, 10)]
    cells = [
        (i, j, -1.0) for clique in cliques for i in clique for j in clique if i < j
    ]
    cells += [(-6, 0, 0.2), (4, 10, 0.2), (50, 50, 3.0), (60, 0, 0.0)]
    clusters = defaultdict(list)
    rows = sorted(collect_rows(markov_clusters(make_matrix(spark, cells))))
    for index, cluster, _, size in rows:
        clusters[cluster, size].append(index)
    assert sorted(clusters.values()) == [*map(list, cliques), [50], [60]]
    assert all(len(members) == size for (_, size), members in clusters.items())
    assert {cluster for cluster, _ in clusters} <= {row[0] for row in rows if row[2]}


def test_mcl_handles_equal_weights(spark):
    cells = [
        (0, 1, 1.0),
        (1, 2, 1.0),
        (0, 2, 1.0),
        (2, 3, 1.0),
        (3, 4, 1.0),
        (4, 5, 1.0),
        (3, 5, 1.0),
    ]
    clusters = [
        row[1]
        for row in sorted(collect_rows(markov_clusters(make_matrix(spark, cells))))
    ]
    assert clusters == [2, 2, 2, 3, 3, 3]


def compute_clusters(spark, cells) -> list[list[int]]:
    clusters = defaultdict(list)
    for index, cluster, *_ in sorted(
        collect_rows(markov_clusters(make_matrix(spark, cells)))
    ):
        clusters[cluster].append(index)
    return sorted(clusters.values())


def test_mcl_does_not_split_large_cliques_or_star_graphs(spark):
    cliques = [range(5), range(100, 160), range(200, 500)]
    star = range(1000, 31_000)
    cells = [(i, j, 1.0) for clique in cliques for i in clique for j in clique if i < j]
    cells += [
        (4, 100, 0.2),
        (159, 200, 0.2),
        *((star[0], leaf, 1.0) for leaf in star[1:]),
    ]
    assert compute_clusters(spark, cells) == [*map(list, cliques), list(star)]


def test_mcl_hub_optimization_matches_dense_iteration(spark, monkeypatch):
    monkeypatch.setattr(clustering, "SHORT_ROW", 20)
    transition = np.eye(90) + np.eye(90, k=1) / 2
    transition[0], transition[:, 0] = np.linspace(1, 2, 90), np.linspace(0.01, 9, 90)
    transition /= transition.sum(axis=1, keepdims=True)
    inflated = (transition @ transition) ** 2
    inflated[inflated < 0.003 * inflated.max(axis=1, keepdims=True)] = 0
    expected = sum_by_coordinate(
        cell
        for cell in array_to_cells(inflated / inflated.sum(axis=1, keepdims=True))
        if cell[2]
    )
    flow = make_matrix(spark, [cell for cell in array_to_cells(transition) if cell[2]])
    step = clustering._MclIteration(2.0, 0.003)
    with ScratchTables(spark) as scratch:
        assert_cells(step.spread_out(flow, 90, scratch), expected)
    assert_cells(step.in_place(flow, 400, 9000), expected)


def test_mcl_expansion_shuffles_rows_instead_of_product_terms(spark):
    n_rows, width = 2000, 100
    cells = [
        (i, (i + j) % n_rows, val)
        for i, j, val in array_to_cells(
            np.random.default_rng(4).random((n_rows, width))
        )
    ]
    n_terms = len(cells) * width
    with recorded_stages(spark) as stages:
        flow = clustering._MclIteration(2.0, 0.003).in_place(
            make_matrix(spark, cells), len(cells), n_terms
        )
        assert flow.groupBy().sum("val").first()[0] == pytest.approx(n_rows)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 20 * len(cells)


def test_ridge_residual_is_within_tolerance(spark):
    rows, cols, array = dense(sample("cells_a"))
    rhs = array.T @ to_dense_vector(sample("vector_cells"), rows)
    actual = collect_rows(solvers.sparse_ridge_solve(spark, dataset("sf0.001")))
    x = to_dense_vector(actual, cols)
    assert sorted(col for col, _ in actual) == cols
    assert np.linalg.norm(array.T @ array @ x + 10 * x - rhs) <= 1e-4 * np.linalg.norm(
        rhs
    )


def test_ridge_returns_zero_for_zero_rhs(spark):
    result = ridge_solve(
        make_matrix(spark, [(0, 4, 1.0)]), make_matrix(spark, [(1, 0, 1.0)]), 10.0, 1e-4
    )
    assert collect_rows(result) == [(4, 0.0)]


def test_ridge_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        ridge_solve(
            make_matrix(spark, SKEWED_CELLS),
            make_matrix(spark, SKEWED_CELLS),
            0.1,
            1e-12,
            max_iterations=2,
        )


@pytest.mark.parametrize("max_width", [1000, 1], ids=["direct", "iterative"])
def test_linear_fit(spark, max_width):
    cells = random_cells(2, 150, range(60), [-1, 0, 2**40]) + [(70, 9, 1.0)]
    labels = random_cells(3, 80, range(5, 65), [0])
    rows, cols, array = dense(
        cell for cell in cells if (cell[0], 0) in sum_by_coordinate(labels)
    )
    design = np.column_stack([array, np.ones(len(rows))])
    y = to_dense_vector([c[::2] for c in labels], rows)
    solution = np.linalg.solve(design.T @ design + np.diag([1, 1, 1, 0]), design.T @ y)
    rmse = math.sqrt(np.mean((y - design @ solution) ** 2))
    actual = sorted(
        collect_rows(
            fit_linear(
                make_matrix(spark, cells),
                make_matrix(spark, labels),
                max_width=max_width,
            )
        )
    )
    expected = [
        (col, solution[i], solution[-1], len(rows), rmse) for i, col in enumerate(cols)
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-8)


def test_linear_fit_on_wide_matrix(spark):
    cells = [(i, j, 1.0 + j % 3) for i in range(1100) for j in (i % 1001, i * 7 % 1001)]
    labels = random_cells(3, 5000, range(1100), [0]) + [
        (i, 0, 0.0) for i in range(1100)
    ]
    design = np.column_stack([dense(cells)[2], np.ones(1100)])
    y = to_dense_vector([cell[::2] for cell in labels], range(1100))
    solution = np.linalg.solve(
        design.T @ design + np.diag([1] * 1001 + [0]), design.T @ y
    )
    actual = np.array(
        sorted(
            collect_rows(
                fit_linear(make_matrix(spark, cells), make_matrix(spark, labels))
            )
        )
    )
    np.testing.assert_allclose([*actual[:, 1], actual[0, 2]], solution, atol=1e-6)


def test_singular_vectors_of_sample_dataset(spark):
    assert_singular_vectors(
        collect_rows(solvers.truncated_svd(spark, dataset("sf0.001"))),
        sample("cells_a"),
    )


@pytest.mark.parametrize(
    "cells",
    [
        [(0, 5, 3.0), (1, 9, -4.0)],
        [(i, j, (i + 1.0) * (j + 0.3)) for i in range(4) for j in range(9)],
        [(0, j, 0.0) for j in range(4)],
        [(i, i, 2.0) for i in range(20)],
    ],
    ids=["two columns", "rank one", "all zero", "all equal"],
)
def test_singular_vectors_of_degenerate_matrices(spark, cells):
    assert_singular_vectors(
        collect_rows(singular_vectors(make_matrix(spark, cells), 3)), cells
    )


@pytest.mark.parametrize(
    ("diagonal", "max_width"),
    [(0, 1000), (0, 1), (1001, 1000)],
    ids=["direct", "iterative", "two diagonals"],
)
def test_principal_scores(spark, diagonal, max_width):
    # In the bidiagonal case, the leading eigenvalues differ by only a few parts per million.
    cells = [
        (j + offset, j, 1.0 + j / 1e9) for j in range(diagonal) for offset in (0, 1)
    ] or sample("tall_cells")
    rows, _, array = dense(cells)
    eigenvalues, axes = (
        part[..., ::-1][..., :3] for part in np.linalg.eigh(np.cov(array.T))
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(3)])
    actual = collect_rows(principal_scores(make_matrix(spark, cells), 3, max_width))
    actual_rows, _, scores = dense(row[:3] for row in actual)
    assert (actual_rows, len(actual)) == (rows, 3 * len(rows))
    np.testing.assert_allclose(scores, (array - array.mean(axis=0)) @ axes, atol=1e-5)
    np.testing.assert_allclose(
        [row[3] for row in actual], [eigenvalues[row[1] - 1] for row in actual]
    )


def test_completion_outperforms_column_means_on_holdout(spark):
    cells = sum_by_coordinate(sample("tall_cells", "sf0.01"))
    holdout = {(i, j): val for (i, j), val in cells.items() if i % 10 == j % 10}
    training = defaultdict(list)
    for i, j in cells.keys() - holdout.keys():
        training[j].append(cells[i, j])
    means = {col: np.mean(vals) for col, vals in training.items()}
    rows = collect_rows(solvers.matrix_completion(spark, dataset("sf0.01")))
    assert {row[:2]: row[2] for row in rows} == pytest.approx(holdout)
    error = np.linalg.norm([actual - predicted for *_, actual, predicted in rows])
    assert error <= 0.4 * np.linalg.norm(
        [val - means[j] for (_, j), val in holdout.items()]
    )


@pytest.mark.parametrize("fit", [fit_low_rank, fit_nonnegative])
def test_factorization_raises_when_not_converged(spark, fit):
    with pytest.raises(ConvergenceError):
        fit(make_matrix(spark, sample("tall_cells")), rank=3, max_iterations=1)


def test_nonnegative_factors_have_near_optimal_reconstruction_error(spark):
    rows = collect_rows(solvers.nonnegative_factors(spark, dataset("sf0.001")))
    assert_good_factors(rows, sample("tall_cells"))


@pytest.mark.parametrize("rank", [0, 1, 3])
def test_nonnegative_factors_of_exact_low_rank_matrix(spark, rank):
    rng = np.random.default_rng(4)
    cells = array_to_cells(rng.random((40, rank)) @ rng.random((rank, 8)))
    assert_good_factors(
        collect_rows(fit_nonnegative(make_matrix(spark, cells), 3).entries()), cells
    )
