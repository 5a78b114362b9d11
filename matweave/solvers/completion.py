"""Matrix completion: predict missing cells from a low-rank fit to the observed cells."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import normal
from matweave.functions.numeric import sum_or_zero
from matweave.operators.cells import canonical
from matweave.plans.skew import lookup_join
from matweave.session import CheckpointManager, stage
from matweave.solvers.alternating import (
    LossHistory,
    Factors,
    RowPartitionedMatrix,
    dot,
    solve_batched,
    build_sum_array,
)
from matweave.solvers.iteration import ConvergenceError


def _solve_ridge(
    gram: Column, moments: Column, size: int, rank: int, noise_ratio: float
) -> Column:
    """Solve a group's normal equations, regularizing the first ``rank`` of its ``size`` unknowns.

    Regularization is stronger for groups with fewer cells and for a larger ``noise_ratio``, the
    fraction of variance that the model does not explain.
    """

    def solve(systems: np.ndarray) -> np.ndarray:
        shrinkage, rhs, gram_entries = np.hsplit(systems.copy(), [1, 1 + size])
        diagonals = gram_entries[:, :: size + 1][:, :rank]
        diagonals += np.where(diagonals > 0, diagonals * shrinkage, 1.0)
        return np.linalg.solve(gram_entries.reshape(-1, size, size), rhs[..., None])[
            ..., 0
        ]

    return solve_batched(
        solve, F.concat(F.array(rank * noise_ratio / F.count("*")), moments, gram)
    )


def _fit_rows(
    cells: RowPartitionedMatrix, col_factors: DataFrame, rank: int, noise_ratio: float
) -> DataFrame:
    gram = build_sum_array("v[{0}] * v[{1}]", rank, rank)
    moments = build_sum_array("v[{0}] * (val - element_at(v, -1))", rank)
    return cells.per_row(col_factors).agg(
        _solve_ridge(gram, moments, rank, rank, noise_ratio).alias("u")
    )


def _fit_columns(
    cells: RowPartitionedMatrix, row_factors: DataFrame, rank: int, noise_ratio: float
) -> DataFrame:
    """Fit the column factors, treating the bias as the weight of a constant 1 appended to each row's factors."""
    size = rank + 1
    gram = build_sum_array("u[{0}] * u[{1}]", size, size)
    moments = build_sum_array("u[{0}] * val", size)
    solutions = cells.per_column(
        row_factors.withColumn("u", F.array_append("u", 1.0))
    ).agg(
        _solve_ridge(gram, moments, size, rank, noise_ratio).alias("v"),
        moments.alias("moments"),
        F.expr("sum(val * val) AS squares"),
    )
    return solutions.select(
        "col_idx", "v", (F.col("squares") - dot("v", "moments", size)).alias("error")
    )


def fit_low_rank(
    cells: DataFrame, rank: int, tolerance: float = 0.01, max_iterations: int = 200
) -> Factors:
    """Fit u . v + bias to the observed cells by alternating least squares; missing cells are unknown.

    A column's bias is the last element of its ``v``. Stops when the relative decrease in squared
    error is below ``tolerance``, and raises ``ConvergenceError`` if ``max_iterations`` is reached first.
    """
    checkpoints = CheckpointManager(cells.sparkSession)
    cells = stage(canonical(cells))
    initial_factors = F.array(
        *(normal(F.lit(i), "col_idx") for i in range(rank)), F.avg("val")
    )
    col_factors = checkpoints.save(
        cells.groupBy("col_idx").agg(
            initial_factors.alias("v"), F.expr("var_pop(val) * count(*) AS error")
        )
    )
    n_columns, baseline_error = col_factors.agg(
        F.count("*"), sum_or_zero("error")
    ).first()
    loss_history = LossHistory(baseline_error, tolerance)
    noise_ratio = 1.0

    with RowPartitionedMatrix(cells, n_columns) as matrix:
        for _ in range(max_iterations):
            row_factors = _fit_rows(matrix, col_factors, rank, noise_ratio)
            col_factors = checkpoints.save(
                _fit_columns(matrix, row_factors, rank, noise_ratio)
            )
            loss_history.errors.append(col_factors.agg(sum_or_zero("error")).first()[0])
            if loss_history.is_exact or loss_history.has_stalled:
                return Factors(
                    stage(_fit_rows(matrix, col_factors, rank, noise_ratio)),
                    col_factors.drop("error"),
                )
            noise_ratio = loss_history.errors[-1] / baseline_error
    raise ConvergenceError(f"the error still falls after {max_iterations} iterations")


def predict_cells(model: Factors, cells: DataFrame) -> DataFrame:
    """Add a ``predicted`` column, falling back to the column bias for unseen rows and 0 for unseen columns."""
    joined = lookup_join(cells, model.rows, ["row_idx"], ["col_idx"], "left")
    joined = lookup_join(joined, model.columns, ["col_idx"], ["row_idx"], "left")
    interaction = (
        "aggregate(transform(u, (x, at) -> x * v[at]), 0D, (total, x) -> total + x)"
    )
    predicted = F.expr(
        f"nvl({interaction}, 0) + nvl(element_at(v, -1), 0) AS predicted"
    )
    return joined.select(*cells.columns, predicted)
