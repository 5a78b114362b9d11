"""Non-negative matrix factorization (NMF) by alternating non-negative least squares."""

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import uniform
from matweave.functions.numeric import sum_or_zero
from matweave.operators.cells import abs_values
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

_COORDINATE_SWEEPS = 30
# After this many iterations, speed up convergence by extrapolating V along its last update.
_ITERATIONS_BEFORE_EXTRAPOLATION = 6
_EXTRAPOLATION_EXPR = (
    "zip_with(v, earlier, (now, before) -> greatest(now + 0.8 * (now - before), 0))"
)


def _solve_nnls(gram_entries: list[float], moments: Column) -> Column:
    """Solve non-negative least squares systems that share one Gram matrix, using coordinate descent."""
    gram = np.array(gram_entries, float).reshape(math.isqrt(len(gram_entries)), -1)

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = (rhs @ np.linalg.pinv(gram)).clip(0)
        for _, i in itertools.product(
            range(_COORDINATE_SWEEPS), np.flatnonzero(np.diag(gram))
        ):
            delta = (rhs[:, i] - solution @ gram[i]) / gram[i, i]
            solution[:, i] = (solution[:, i] + delta).clip(0)
        return solution

    return solve_batched(solve, moments)


def _init_column_factors(cells: DataFrame, rank: int) -> DataFrame:
    """Initialize the column factors, seeding each component with one of the largest-norm columns."""
    squared_norms = stage(
        cells.groupBy("col_idx").agg(F.expr("sum(val * val) AS squares"))
    )
    seed_cols = [
        row.col_idx
        for row in squared_norms.orderBy(F.desc("squares"), "col_idx").take(rank)
    ]
    entries = [0.1 * uniform(F.lit(i), "col_idx") ** 3 for i in range(rank)]
    for i, seed_col in enumerate(seed_cols):
        entries[i] = F.when(F.col("col_idx") == seed_col, 1.0).otherwise(entries[i])
    return squared_norms.withColumn("v", F.array(*entries))


def _fit_rows(
    cells: RowPartitionedMatrix, col_factors: DataFrame, v_gram: list[float], rank: int
) -> DataFrame:
    solution = _solve_nnls(v_gram, build_sum_array("v[{0}] * val", rank))
    return cells.per_row(col_factors).agg(solution.alias("u"), F.count("*").alias("n"))


def _column_sums(
    cells: RowPartitionedMatrix, row_factors: DataFrame, rank: int
) -> DataFrame:
    """Aggregate ``moments`` and ``gram`` by column.

    Each of a row's n cells contributes u * u' / n, so ``gram`` sums to U'U across columns.
    """
    return cells.per_column(row_factors).agg(
        build_sum_array("u[{0}] * val", rank).alias("moments"),
        build_sum_array("u[{0}] * u[{1}] / n", rank, rank).alias("gram"),
    )


def fit_nonnegative(
    cells: DataFrame, rank: int, tolerance: float = 0.005, max_iterations: int = 1000
) -> Factors:
    """Fit non-negative factors to the absolute values of a matrix. Missing cells are treated as 0.

    Stops when the fit is effectively exact, or when an iteration without extrapolation gives a
    relative decrease in squared error below ``tolerance``. Raises ``ConvergenceError`` if
    ``max_iterations`` is reached first.
    """
    checkpoints = CheckpointManager(cells.sparkSession)
    cells = stage(abs_values(cells))
    col_factors = _init_column_factors(cells, rank)
    v_gram_expr = build_sum_array("v[{0}] * v[{1}]", rank, rank)
    n_columns, v_gram, sum_squares = col_factors.agg(
        F.count("*"), v_gram_expr, sum_or_zero("squares")
    ).first()
    loss_history = LossHistory(sum_squares, tolerance)
    is_extrapolated = False

    with RowPartitionedMatrix(cells, n_columns) as matrix:
        for iteration in itertools.count():
            if loss_history.is_exact or (
                loss_history.has_stalled and not is_extrapolated
            ):
                break
            if iteration == max_iterations:
                raise ConvergenceError(
                    f"the error still falls after {max_iterations} iterations"
                )
            is_extrapolated = (
                iteration > _ITERATIONS_BEFORE_EXTRAPOLATION
                and not loss_history.has_stalled
            )
            estimate = (
                col_factors.withColumn("v", F.expr(_EXTRAPOLATION_EXPR))
                if is_extrapolated
                else col_factors
            )
            estimate_gram = (
                estimate.agg(v_gram_expr).first()[0] if is_extrapolated else v_gram
            )

            state = _column_sums(
                matrix, _fit_rows(matrix, estimate, estimate_gram, rank), rank
            )
            if iteration >= _ITERATIONS_BEFORE_EXTRAPOLATION:
                state = state.join(
                    col_factors.selectExpr("col_idx", "v AS earlier"), "col_idx"
                )
            state = checkpoints.save(state)
            u_gram = state.agg(build_sum_array("gram[{0}]", rank * rank)).first()[0]

            col_factors = state.withColumn("v", _solve_nnls(u_gram, F.col("moments")))
            v_gram, cross_term = col_factors.agg(
                v_gram_expr, F.sum(dot("v", "moments", rank))
            ).first()
            loss_history.errors.append(
                sum_squares - 2 * cross_term + np.dot(u_gram, v_gram)
            )
        row_factors = stage(_fit_rows(matrix, col_factors, v_gram, rank).drop("n"))
    return Factors(row_factors, col_factors.select("col_idx", "v"))
