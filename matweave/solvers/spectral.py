"""Truncated singular value decomposition (SVD) and principal component analysis (PCA)."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import normal
from matweave.operators.cells import canonical, scale, transpose, find_unused_index
from matweave.operators.gram import count_nonempty_rows_and_cols
from matweave.operators.operands import Operands
from matweave.operators.product import multiply_measured
from matweave.plans.skew import lookup_join
from matweave.session import CheckpointManager, ScratchTables, create_local_df, stage
from matweave.solvers.chebyshev import SparseScatter
from matweave.solvers.iteration import LinearOperator, ConvergenceError
from matweave.solvers.narrow import MAX_WIDTH, collect_moments

# Extra vectors in the block, which speed up convergence of the last requested eigenvector.
_GUARD_VECTORS = 3
# Basis directions with a relative Gram eigenvalue below this are treated as linearly dependent.
_LINEAR_DEPENDENCE_TOLERANCE = 1e-12
# Residuals below this fraction of the largest eigenvalue are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12
_AXIS_TOLERANCE = 2e-7
# Materialize a wide matrix's Gram matrix only if it takes at most this many terms per cell.
_GRAM_TERMS_PER_CELL = 256


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, and orthonormal eigenvectors as DataFrame columns keyed by ``idx``."""

    values: np.ndarray
    vectors: DataFrame


def _names(count: int) -> list[str]:
    return [f"v{i}" for i in range(count)]


def _schema(count: int) -> str:
    return ", ".join(["idx bigint", *(f"{name} double" for name in _names(count))])


def _inner_products(vectors: DataFrame) -> np.ndarray:
    """Compute all pairwise column inner products, using numpy per batch and Spark for the final sum."""

    def compute_partial_sums(batches: Iterable[pa.RecordBatch]):
        blocks = (np.column_stack(batch.columns) for batch in batches)
        products = np.ravel(sum(block.T @ block for block in blocks))
        yield pa.record_batch(
            {"at": np.arange(products.size), "val": products.astype(float)}
        )

    values_df = vectors.drop("idx")
    sums = (
        values_df.mapInArrow(compute_partial_sums, "at bigint, val double")
        .groupBy("at")
        .sum("val")
    )
    return (
        sums.toArrow().sort_by("at")[1].to_numpy().reshape(len(values_df.columns), -1)
    )


def _combine_columns(vectors: DataFrame, coeffs: np.ndarray) -> DataFrame:
    """Return linear combinations of the vector columns, one for each column of ``coeffs``."""
    names = _names(coeffs.shape[1])

    def transform_batches(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            columns = coeffs.T @ np.vstack(batch.columns[1:])
            yield pa.record_batch([batch["idx"], *columns], names=["idx", *names])

    return vectors.mapInArrow(transform_batches, _schema(len(names)))


def _ritz_pairs(gram: np.ndarray, projected: np.ndarray, count: int):
    """Return the largest Ritz values of a basis and the coefficients of their Ritz vectors."""
    norms = np.sqrt(np.diag(gram))
    inv_norms = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    gram_values, gram_vectors = np.linalg.eigh(gram * np.outer(inv_norms, inv_norms))
    is_independent = gram_values > _LINEAR_DEPENDENCE_TOLERANCE * gram_values[-1]
    whitening = (
        inv_norms[:, None]
        * gram_vectors[:, is_independent]
        / np.sqrt(gram_values[is_independent])
    )
    values, coeffs = np.linalg.eigh(
        whitening.T @ (projected + projected.T) @ whitening / 2
    )
    return values[::-1][:count].clip(0), whitening @ coeffs[:, ::-1][:, :count]


class _LobpcgSolver:
    """Locally optimal block conjugate gradients (Knyazev, 2001), using only inner products.

    The distributed state has ``size`` basis columns, followed by their products with the matrix.
    The basis consists of the current vectors, their previous search directions and, at the
    ``fresh`` positions, the residuals of the vectors that have not yet converged.
    """

    def __init__(self, block: int):
        self.size, self.fresh = block, range(block)
        self.values = np.zeros(block)
        self.best = self.is_open = self._errors = None

    def _residuals(self) -> np.ndarray:
        return np.vstack([-self.best * self.values, self.best])

    def solve(self, products: np.ndarray, tolerance: float) -> None:
        """Compute the Ritz coefficients (``best``) and flag the unconverged vectors (``is_open``)."""
        size = self.size
        prev_values = self.values
        norms = np.sqrt(np.diag(products))
        self.values, self.best = _ritz_pairs(
            products[:size, :size], products[:size, size:], len(prev_values)
        )
        residuals = self._residuals()
        cancellation = np.finfo(float).eps * (norms @ np.abs(residuals)) ** 2
        errors = np.sqrt(
            np.abs(np.diag(residuals.T @ products @ residuals)) + cancellation
        )
        if self.is_open is not None:
            # Cancellation hides tiny residuals, so bound them using the previous ones, which are stored as columns.
            self._errors[self.is_open] = norms[self.fresh]
            errors = np.minimum(
                errors, self._errors + np.abs(self.values - prev_values)
            )
        self._errors = errors
        self.is_open = errors > np.maximum(
            tolerance * self.values, _ROUNDING_TOLERANCE * self.values[0]
        )

    def advance(self) -> np.ndarray:
        """Advance the basis and return the next state's coefficients, except for products of ``fresh`` columns."""
        block = len(self.values)
        directions = self.best * (np.arange(self.size) >= block)[:, None]
        retained_coeffs = np.hstack(
            [self.best, directions[:, self.is_open & (self.size > block)]]
        )
        basis_coeffs, product_coeffs = np.hsplit(np.kron(np.eye(2), retained_coeffs), 2)
        self.size = retained_coeffs.shape[1] + self.is_open.sum()
        self.fresh = range(retained_coeffs.shape[1], self.size)
        return np.hstack(
            [basis_coeffs, self._residuals()[:, self.is_open], product_coeffs]
        )


def leading_eigenpairs(
    first: DataFrame,
    second: DataFrame,
    k: int,
    tolerance: float,
    max_iterations: int = 200,
) -> Eigenpairs:
    """Compute the top ``k`` eigenpairs of the symmetric product ``second`` * ``first`` without materializing it.

    The vectors stay distributed. Only the inner products of a few dozen of them are collected.
    """
    checkpoints = CheckpointManager(first.sparkSession)
    solver = _LobpcgSolver(k + _GUARD_VECTORS)
    col_counts = first.groupBy(F.col("col_idx").alias("idx")).agg(
        F.count("*").alias("n")
    )
    initial_vectors = (
        (F.sqrt("n") * normal(F.lit(name), "idx")).alias(name)
        for name in _names(solver.size)
    )
    partial_state = col_counts.select("idx", *initial_vectors)

    with LinearOperator(first) as forward, LinearOperator(second) as backward:
        for _ in range(max_iterations):
            new_cols = _names(solver.size)[solver.fresh.start :]
            products = backward.times(
                forward.times(partial_state.select("idx", *new_cols))
            )
            products = products.toDF("idx", *(f"image_{name}" for name in new_cols))
            state = checkpoints.save(
                partial_state.join(products, "idx", "left").fillna(0.0)
            )
            solver.solve(_inner_products(state), tolerance)
            if not solver.is_open[:k].any():
                basis = state.select("idx", *_names(solver.size))
                return Eigenpairs(
                    solver.values[:k],
                    stage(_combine_columns(basis, solver.best[:, :k])),
                )
            partial_state = _combine_columns(state, solver.advance())
    raise ConvergenceError(
        f"eigenvectors are not within {tolerance} after {max_iterations} iterations"
    )


def _unpivot_components(
    vectors: DataFrame, component_values: Sequence[float]
) -> DataFrame:
    """Unpivot vectors to one row per entry: ``idx``, ``component``, ``entry`` and the component's value (``figure``)."""
    entries = F.array(*vectors.columns[1:]).cast("array<double>")
    values_array = F.lit([float(value) for value in component_values]).cast(
        "array<double>"
    )
    return vectors.select("idx", F.posexplode(entries).alias("at", "entry")).select(
        "idx",
        (F.col("at") + 1).alias("component"),
        "entry",
        F.get(values_array, "at").alias("figure"),
    )


def _multiply_by_vectors(cells: DataFrame, vectors: DataFrame) -> DataFrame:
    sums = (F.expr(f"sum(val * {name}) AS {name}") for name in vectors.columns[1:])
    joined = lookup_join(
        cells, vectors.withColumnRenamed("idx", "col_idx"), ["col_idx"], ["row_idx"]
    )
    return joined.groupBy(F.col("row_idx").alias("idx")).agg(*sums)


def singular_vectors(cells: DataFrame, k: int, tolerance: float = 2e-3) -> DataFrame:
    """Return the ``k`` largest singular values and the ``loading`` of every ``col_idx`` on each component."""
    cells = stage(canonical(cells))
    vectors, norms = cells.selectExpr("col_idx AS idx"), {}
    if not cells.isEmpty():
        vectors = leading_eigenpairs(cells, transpose(cells), k, tolerance).vectors
        # Compute the norms directly: the square root of a small eigenvalue has only half the significant digits.
        norm_exprs = (
            F.expr(f"sqrt(sum({name} * {name})) AS {name}")
            for name in vectors.columns[1:]
        )
        norms = _multiply_by_vectors(cells, vectors).agg(*norm_exprs).first().asDict()
    sorted_cols = sorted(norms, key=norms.get, reverse=True)
    return _unpivot_components(
        vectors.select("idx", *sorted_cols), [norms[name] for name in sorted_cols]
    ).selectExpr(
        "component", "idx AS col_idx", "entry AS loading", "figure AS singular_value"
    )


def _to_eigenpairs(
    cells: DataFrame, col_indices: np.ndarray, values: np.ndarray, vectors: np.ndarray
) -> Eigenpairs:
    rows = zip(col_indices.tolist(), *vectors.T.tolist(), strict=True)
    return Eigenpairs(
        values, create_local_df(cells.sparkSession, rows, _schema(len(values)))
    )


def _narrow_axes(cells: DataFrame, shape: tuple[int, int], k: int) -> Eigenpairs:
    moments = collect_moments(cells, shape)
    values, vectors = np.linalg.eigh(moments.scatter)
    return _to_eigenpairs(
        cells, moments.columns, values[::-1][:k].clip(0), vectors[:, ::-1][:, :k]
    )


def _sparse_axes(
    cells: DataFrame, col_sums: DataFrame, n_rows: int, k: int, max_cells: int
) -> Eigenpairs | None:
    """Return principal axes from the sparse Gram matrix, or None if it is too costly or exceeds ``max_cells``."""
    operands = Operands(transpose(cells), cells, is_canonical=True)
    if (
        operands.load.n_pairs > _GRAM_TERMS_PER_CELL * operands.load.n_left
        or operands.load.most_pairs > max_cells
    ):
        return None
    with ScratchTables(cells.sparkSession) as scratch:
        gram = scratch.stage(multiply_measured(operands).cells)
        if gram.count() > max_cells:
            return None
        rows, cols, vals = (
            column.to_numpy() for column in gram.toArrow().sort_by("row_idx").columns
        )
    col_indices, totals = (
        column.to_numpy() for column in col_sums.toArrow().sort_by("col_idx").columns
    )
    scatter = SparseScatter(
        *np.searchsorted(col_indices, [rows, cols]), vals, totals / np.sqrt(n_rows)
    )
    return _to_eigenpairs(cells, col_indices, *scatter.leading_eigenpairs(k))


def _wide_axes(
    cells: DataFrame, col_sums: DataFrame, shape: tuple[int, int], k: int
) -> Eigenpairs:
    """Compute principal axes with the distributed eigensolver.

    An extra row in each factor centers the data by subtracting col_sums * col_sums' / n from X'X.
    """
    n_rows, n_cols = shape
    centering_row = col_sums.withColumn(
        "row_idx", F.lit(find_unused_index(cells, "row_idx"))
    )
    left_factor = transpose(cells.unionByName(scale(centering_row, -1 / n_rows)))
    # Closely spaced eigenvalues can take about as many iterations as there are columns.
    return leading_eigenpairs(
        cells.unionByName(centering_row),
        left_factor,
        k,
        _AXIS_TOLERANCE,
        200 + 2 * n_cols,
    )


def principal_scores(cells: DataFrame, k: int, max_width: int = MAX_WIDTH) -> DataFrame:
    """Return each centered row's ``score`` on the top ``k`` principal axes, with each axis's ``variance``.

    Missing cells are treated as 0. Each axis is signed so that its largest-magnitude entry is positive.
    A Gram matrix of bounded size (dense up to ``max_width`` columns, sparse beyond that) is aggregated
    on the cluster and solved on the driver. Otherwise, the distributed iterative solver is used.
    """
    cells = stage(canonical(cells))
    n_rows, n_cols = count_nonempty_rows_and_cols(cells)
    if n_rows < 2:
        schema = "row_idx bigint, component int, score double, variance double"
        return create_local_df(cells.sparkSession, [], schema)
    col_sums = stage(cells.groupBy("col_idx").agg(F.sum("val").alias("val")))
    if n_cols <= max_width:
        values, axes = _narrow_axes(cells, (n_rows, n_cols), k)
    else:
        max_cells = 4 * max_width**2
        sparse_result = (
            _sparse_axes(cells, col_sums, n_rows, k, max_cells)
            if n_cols <= max_cells // 16
            else None
        )
        values, axes = sparse_result or _wide_axes(cells, col_sums, (n_rows, n_cols), k)

    def build_sign_and_mean(name: str) -> Column:
        sign = f"sign(min_by({name}, struct(-round(abs({name}), 12), idx)))"
        return F.expr(f"struct({sign}, sum({name} * val) / {n_rows}) AS {name}")

    axis_stats = axes.join(col_sums.toDF("idx", "val"), "idx").agg(
        *map(build_sign_and_mean, axes.columns[1:])
    )
    scores = _multiply_by_vectors(cells, axes).withColumns(
        {
            name: sign * (F.col(name) - mean)
            for name, (sign, mean) in axis_stats.first().asDict().items()
        }
    )
    variances = values / (n_rows - 1)
    return _unpivot_components(scores, variances).toDF(
        "row_idx", "component", "score", "variance"
    )
