"""Graph, regression and factorization queries over a dataset's matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.operators.cells import canonical
from matweave.queries.dataset import (
    read_finite_matrix,
    read_finite_vector,
    read_matrices,
)
from matweave.solvers import (
    clustering,
    completion,
    least_squares,
    nonnegative,
    spectral,
    walks,
)


def power_iteration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the dominant eigenvector of abs(A) with ten power iterations."""
    return walks.compute_dominant_eigenvector(
        read_finite_matrix(spark, sf_dir, "cells_a"), iterations=10
    )


def pagerank_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the indices of A with twenty PageRank iterations."""
    return walks.pagerank(read_finite_matrix(spark, sf_dir, "cells_a"), iterations=20)


def hop_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each index's hop distance to the densest column, treating A as an adjacency matrix."""
    (cells,) = read_matrices(spark, sf_dir, "cells_a")
    target = walks.find_densest_column(cells)
    return walks.compute_hop_distances(cells, target).withColumn(
        "target_idx", F.lit(target).cast("long")
    )


def markov_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the indices of A using Markov clustering (MCL)."""
    return clustering.markov_clusters(read_finite_matrix(spark, sf_dir, "cells_a"))


def sparse_ridge_solve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Solve (A'A + 10 I) x = A'y to a relative residual of 1e-4."""
    cells = read_finite_matrix(spark, sf_dir, "cells_a")
    vector = read_finite_vector(spark, sf_dir)
    return least_squares.ridge_solve(cells, vector, damping=10.0, tolerance=1e-4)


def least_squares_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear model of y on the columns of X."""
    cells = read_finite_matrix(spark, sf_dir, "tall_cells")
    vector = read_finite_vector(spark, sf_dir)
    return least_squares.fit_linear(cells, vector)


def truncated_svd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the three largest singular values of A and their right singular vectors."""
    return spectral.singular_vectors(read_finite_matrix(spark, sf_dir, "cells_a"), 3)


def principal_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each row of X onto the first three principal components."""
    return spectral.principal_scores(read_finite_matrix(spark, sf_dir, "tall_cells"), 3)


def matrix_completion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out every tenth diagonal of X, fit a rank-3 model on the rest and predict the held-out cells."""
    cells = read_finite_matrix(spark, sf_dir, "tall_cells")
    is_held_out = F.pmod("row_idx", 10) == F.pmod("col_idx", 10)
    model = completion.fit_low_rank(cells.filter(~is_held_out), rank=3)
    predictions = completion.predict_cells(model, canonical(cells.filter(is_held_out)))
    return predictions.withColumnRenamed("val", "actual")


def nonnegative_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a rank-3 non-negative matrix factorization (NMF) of abs(X)."""
    cells = read_finite_matrix(spark, sf_dir, "tall_cells")
    return nonnegative.fit_nonnegative(cells, rank=3).entries()
