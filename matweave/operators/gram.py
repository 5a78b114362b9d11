"""Gram matrix, transpose(X) * X, and the column statistics derived from it."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import uniform
from matweave.operators.cells import (
    COORDINATES,
    canonical,
    canonical_with_counts,
    transpose,
)
from matweave.operators.operands import Operands
from matweave.operators.product import mirrored, upper_half
from matweave.plans.skew import lookup_join
from matweave.session import ScratchTables, stage


def _gram(cells: DataFrame) -> DataFrame:
    """Return the upper triangle of transpose(X) * X for a canonical X."""
    return upper_half(transpose(cells))


def upper_gram(cells: DataFrame) -> DataFrame:
    """Return the upper triangle of transpose(X) * X, with each column pair's shared row count in ``n_shared``."""
    terms = Operands(transpose(cells), cells).terms()
    return canonical_with_counts(terms.filter("row_idx <= col_idx"), "n_shared")


def _upper_outer_product(vector: DataFrame) -> DataFrame:
    """Return the upper triangle of v * transpose(v) for a vector given as ``col_idx`` and ``val``."""
    return _gram(vector.withColumn("row_idx", F.lit(0).cast("long")))


class ScatterMatrix(NamedTuple):
    """The column ``means`` and the ``upper`` triangle of the centred Gram matrix."""

    means: DataFrame
    upper: DataFrame


def count_nonempty_rows_and_cols(cells: DataFrame) -> tuple[int, int]:
    """Count the rows and the columns that have at least one stored cell."""
    return tuple(
        cells.agg(F.count_distinct("row_idx"), F.count_distinct("col_idx")).first()
    )


def scatter(cells: DataFrame, shape: tuple[int, int]) -> ScatterMatrix:
    """Compute the scatter matrix of a staged, canonical matrix without densifying it.

    ``shape`` is the result of ``count_nonempty_rows_and_cols``.
    """
    n_rows, n_cols = shape
    # Shift fully populated columns by their midrange. This preserves covariances, avoids
    # cancellation when the mean is large, and gives a constant column a variance of exactly 0.
    shift = F.when(
        F.count("*") == n_rows, F.min("val") / 2 + F.max("val") / 2
    ).otherwise(0.0)
    col_stats = stage(
        cells.groupBy("col_idx").agg(
            shift.alias("shift"), (F.sum("val") / n_rows).alias("mean")
        )
    )
    shifted = lookup_join(cells, col_stats, ["col_idx"], ["row_idx"], n_records=n_cols)
    shifted = shifted.selectExpr("row_idx", "col_idx", "val - shift AS val")
    col_sums = stage(shifted.groupBy("col_idx").agg(F.sum("val").alias("val")))
    correction = _upper_outer_product(col_sums).withColumn(
        "val", -F.col("val") / n_rows
    )
    upper = canonical(_gram(shifted).unionByName(correction))
    return ScatterMatrix(col_stats.drop("shift"), upper)


def covariance(cells: DataFrame) -> DataFrame:
    """Compute the sample ``covariance`` and ``correlation`` of all column pairs ``col_a`` <= ``col_b``.

    Only rows with a stored cell count as observations. Missing cells are treated as 0.
    """
    with ScratchTables(cells.sparkSession) as scratch:
        cells = scratch.stage(canonical(cells))
        n_rows, n_cols = count_nonempty_rows_and_cols(cells)
        pairs = upper = stage(scatter(cells, (n_rows, n_cols)).upper)
    centred_norms = upper.filter("row_idx = col_idx AND val > 0").select(
        "col_idx", F.sqrt("val")
    )
    for axis, norm_col in (("row_idx", "spread_a"), ("col_idx", "spread_b")):
        pairs = lookup_join(
            pairs,
            centred_norms.toDF(axis, norm_col),
            [axis],
            COORDINATES,
            "left",
            n_cols,
        )
    return pairs.selectExpr(
        "row_idx AS col_a",
        "col_idx AS col_b",
        f"try_divide(val, {n_rows - 1}) AS covariance",
        "if(row_idx = col_idx, spread_a / spread_b, val / spread_a / spread_b) AS correlation",
    )


def _priority_sample(
    cells: DataFrame, n_rows: int, seed: int, scratch: ScratchTables
) -> DataFrame:
    """Sample at most ``n_rows`` rows of a canonical matrix, scaling each by 1 / sqrt(inclusion probability)."""
    weights = (
        cells.groupBy("row_idx")
        .agg(F.expr("sum(val * val) AS weight"))
        .filter("weight > 0")
    )
    priorities = weights.withColumn(
        "priority", F.col("weight") / uniform(F.lit(seed), "row_idx")
    )
    top_rows = scratch.stage(
        priorities.orderBy(F.desc("priority"), "row_idx").limit(n_rows + 1)
    )
    n_top_rows, min_priority = top_rows.agg(F.count("*"), F.min("priority")).first()
    threshold = min_priority if n_top_rows > n_rows else 0.0

    sampled_rows = top_rows.filter(F.col("priority") > threshold)
    sampled_cells = lookup_join(
        cells, sampled_rows, ["row_idx"], ["col_idx"], n_records=n_rows
    )
    scale_factor = F.sqrt(F.greatest(F.lit(1.0), threshold / F.col("weight")))
    return sampled_cells.select(
        *COORDINATES, (F.col("val") * scale_factor).alias("val")
    )


def sampled_gram(cells: DataFrame, n_rows: int, seed: int = 0) -> DataFrame:
    """Return an unbiased estimate of transpose(X) * X for all column pairs, using ``n_rows`` sampled rows.

    Rows are selected by priority sampling on their squared norms (Duffield, Lund and Thorup, 2007).
    The estimate is exact if the matrix has at most ``n_rows`` nonzero rows.
    """
    with ScratchTables(cells.sparkSession) as scratch:
        cells = scratch.stage(canonical(cells))
        sample = stage(_priority_sample(cells, n_rows, seed, scratch))
        zeros = stage(cells.select("col_idx", F.lit(0.0).alias("val")).distinct())
    return mirrored(canonical(_gram(sample).unionByName(_upper_outer_product(zeros))))
