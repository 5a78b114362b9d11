"""Damped (ridge) least squares. A vector is a DataFrame of ``row_idx`` and ``val``; duplicates are summed."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.numeric import sum_or_zero
from matweave.operators.cells import canonical, transpose, find_unused_index
from matweave.operators.chains import multiply_vector
from matweave.operators.gram import count_nonempty_rows_and_cols
from matweave.plans.skew import lookup_join
from matweave.session import CheckpointManager, create_local_df, stage
from matweave.solvers.iteration import LinearOperator, ConvergenceError
from matweave.solvers.narrow import MAX_WIDTH, collect_moments

_FIT_SCHEMA = (
    "col_idx bigint, weight double, intercept double, n_rows bigint, rmse double"
)
_FIT_TOLERANCE = 1e-11


def ridge_solve(
    cells: DataFrame,
    vector: DataFrame,
    damping: Column | float,
    tolerance: float,
    max_iterations: int = 2000,
) -> DataFrame:
    """Solve (A'A + damping * I) x = A'y and return x as ``col_idx`` and ``val``.

    Stops once the residual norm is at most ``tolerance`` times that of the right-hand side. Uses
    conjugate gradients with a diagonal preconditioner, arranged so that each iteration needs one
    checkpoint and one reduction (Chronopoulos and Gear, 1989). A'A is never materialized.
    """
    cells = stage(canonical(cells))
    checkpoints = CheckpointManager(cells.sparkSession)
    targets = vector.groupBy(F.col("row_idx").alias("idx")).agg(F.sum("val").alias("y"))
    with LinearOperator(cells) as forward, LinearOperator(transpose(cells)) as backward:
        grouped_by_col = backward.join(targets, "left").groupBy(
            F.col("row_idx").alias("col_idx")
        )
        initial_state = grouped_by_col.agg(
            F.expr("nvl(sum(val * y), 0) AS residual"),
            F.expr("sum(val * val) AS squares"),
        ).withColumn("damping", F.lit(damping))
        state = checkpoints.save(
            initial_state.selectExpr(
                "col_idx AS idx",
                "damping",
                "squares + damping AS diagonal",
                "residual",
                *(f"0D AS {name}" for name in ("x", "direction", "direction_image")),
            )
        )
        precond_residual = F.expr("residual / diagonal")
        threshold_sq = gamma = step_size = None
        for _ in range(max_iterations):
            product = backward.times(
                forward.times(state.select("idx", precond_residual.alias("image")))
            )
            damped_product = (
                F.expr("nvl(image, 0)") + F.col("damping") * precond_residual
            )
            state = checkpoints.save(
                state.join(product, "idx", "left").withColumn("image", damped_product)
            )
            residual_norm_sq, new_gamma, curvature = state.agg(
                sum_or_zero(F.expr("residual * residual")),
                sum_or_zero(precond_residual * F.col("residual")),
                sum_or_zero(precond_residual * F.col("image")),
            ).first()
            threshold_sq = (
                tolerance**2 * residual_norm_sq
                if threshold_sq is None
                else threshold_sq
            )
            if residual_norm_sq <= threshold_sq:
                return state.selectExpr("idx AS col_idx", "x AS val")

            beta = new_gamma / gamma if gamma else 0.0
            step_size = new_gamma / (
                curvature - (beta * new_gamma / step_size if gamma else 0.0)
            )
            gamma = new_gamma
            state = (
                state.withColumn(
                    "direction", precond_residual + beta * F.col("direction")
                )
                .withColumn(
                    "direction_image", F.col("image") + beta * F.col("direction_image")
                )
                .withColumn("x", F.col("x") + step_size * F.col("direction"))
                .withColumn(
                    "residual", F.col("residual") - step_size * F.col("direction_image")
                )
                .drop("image")
            )
    raise ConvergenceError(
        f"the residual is above {tolerance} after {max_iterations} iterations"
    )


def _fit_directly(
    cells: DataFrame, labels: DataFrame, shape: tuple[int, int], damping: float
) -> DataFrame:
    """Solve the normal equations on the driver, using the moments of the matrix with the labels appended."""
    (n_rows, n_cols), label_idx = shape, find_unused_index(cells, "col_idx")
    augmented = cells.unionByName(labels.withColumn("col_idx", F.lit(label_idx)))
    moments = collect_moments(augmented, (n_rows, n_cols + 1))
    is_feature = moments.columns != label_idx
    is_label = moments.columns == label_idx
    normal_matrix = moments.scatter[np.ix_(is_feature, is_feature)] + damping * np.eye(
        n_cols
    )
    weights = np.linalg.solve(normal_matrix, moments.scatter[is_feature, is_label])

    residual_coeffs = is_label.astype(float)
    residual_coeffs[is_feature] = -weights
    intercept = float(residual_coeffs @ moments.means)
    rmse = math.sqrt(
        max(0.0, residual_coeffs @ moments.scatter @ residual_coeffs) / n_rows
    )
    pairs = zip(moments.columns[is_feature].tolist(), weights.tolist(), strict=True)
    records = [(*pair, intercept, n_rows, rmse) for pair in pairs]
    return create_local_df(cells.sparkSession, records, _FIT_SCHEMA)


def _fit_iteratively(cells: DataFrame, labels: DataFrame, damping: float) -> DataFrame:
    """Fit by conjugate gradients, treating the intercept as the unregularized weight of a column of ones."""
    intercept_idx = find_unused_index(cells, "col_idx")
    design = cells.unionByName(
        labels.withColumns({"col_idx": F.lit(intercept_idx), "val": F.lit(1.0)})
    )
    is_intercept = F.col("col_idx") == intercept_idx
    weights = ridge_solve(
        design, labels, F.when(is_intercept, 0.0).otherwise(damping), _FIT_TOLERANCE
    )
    predictions = multiply_vector(design, weights.toDF("idx", "val")).toDF(
        "row_idx", "predicted"
    )
    joined = labels.join(predictions, "row_idx")
    n_rows, rmse = joined.agg(
        F.count("*"), F.expr("sqrt(avg(pow(val - predicted, 2)))")
    ).first()
    return weights.filter(~is_intercept).select(
        "col_idx",
        F.col("val").alias("weight"),
        F.lit(weights.filter(is_intercept).first().val).alias("intercept"),
        F.lit(n_rows).cast("long").alias("n_rows"),
        F.lit(rmse).alias("rmse"),
    )


def fit_linear(
    cells: DataFrame,
    vector: DataFrame,
    damping: float = 1.0,
    max_width: int = MAX_WIDTH,
) -> DataFrame:
    """Fit a ridge regression of a vector on the columns of a matrix, using the rows present in both.

    Returns the ``weight`` for each ``col_idx``, along with the unregularized ``intercept``,
    ``n_rows`` and the training ``rmse``. Missing cells are treated as 0.
    """
    labels = vector.groupBy("row_idx").agg(F.sum("val").alias("val"))
    labels = stage(labels.join(cells.select("row_idx").distinct(), "row_idx"))
    cells = stage(
        lookup_join(canonical(cells), labels, ["row_idx"], ["col_idx"], "left_semi")
    )
    n_rows, n_cols = count_nonempty_rows_and_cols(cells)
    if n_rows == 0:
        return create_local_df(cells.sparkSession, [], _FIT_SCHEMA)
    if n_cols <= max_width:
        return _fit_directly(cells, labels, (n_rows, n_cols), damping)
    return _fit_iteratively(cells, labels, damping)
