"""Exact all-pairs cosine similarity search over matrix columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matweave.operators.cells import (
    COORDINATES,
    canonical,
    canonical_with_counts,
    transpose,
)
from matweave.operators.masked import is_product_cheap, masked_terms
from matweave.operators.operands import Operands
from matweave.plans.skew import balanced_join, lookup_join
from matweave.session import stage

# Prevents rounding error from pruning a pair whose upper bound equals the threshold.
_THRESHOLD_TOLERANCE = 1e-9


def _normalize_columns(cells: DataFrame) -> DataFrame:
    cells = stage(canonical(cells))
    norms = (
        cells.groupBy("col_idx")
        .agg(F.expr("sqrt(sum(val * val)) AS norm"))
        .filter("norm > 0")
    )
    with_norms = lookup_join(cells, norms, ["col_idx"], ["row_idx"])
    return stage(with_norms.selectExpr("row_idx", "col_idx", "val / norm AS val"))


def _find_candidate_pairs(normalized: DataFrame, threshold: float) -> DataFrame:
    """Find all column pairs that can reach the threshold, using prefix filtering to skip dense rows.

    With rows ordered from densest to sparsest, the cosine of two columns is at most the product of
    their prefix norms up to their last shared row. Cells where a column's prefix norm is still below
    the threshold therefore generate no candidates (based on Bayardo, Ma and Srikant, 2007). Rows are
    bucketed by log2 of their cell count, so a column spans at most 64 buckets.
    """
    row_buckets = normalized.groupBy("row_idx").agg(
        F.expr("-floor(log2(count(*))) AS step")
    )
    cells = stage(lookup_join(normalized, row_buckets, ["row_idx"], ["col_idx"]))
    prefix_norm = F.sqrt(
        F.sum("squares").over(Window.partitionBy("col_idx").orderBy("step"))
    )
    norms = (
        cells.groupBy("col_idx", "step")
        .agg(F.expr("sum(val * val) AS squares"))
        .select("col_idx", "step", prefix_norm.alias("norm"))
        .filter(F.col("norm") >= threshold - _THRESHOLD_TOLERANCE)
    )
    eligible_cells = stage(lookup_join(cells, norms, ["col_idx", "step"], ["row_idx"]))
    pairs = balanced_join(
        eligible_cells.selectExpr(
            "row_idx AS shared", "col_idx AS row_idx", "norm AS first_norm"
        ),
        eligible_cells.selectExpr("row_idx AS shared", "col_idx", "norm"),
        ["shared"],
        "row_idx",
        "col_idx",
    )
    candidates = pairs.filter("row_idx < col_idx").filter(
        F.expr("first_norm * norm") >= threshold - _THRESHOLD_TOLERANCE
    )
    return stage(candidates.select(*COORDINATES).distinct())


def cosine_pairs(cells: DataFrame, threshold: float) -> DataFrame:
    """Return the column pairs ``col_a`` < ``col_b`` whose ``cosine`` is at least ``threshold``.

    ``n_shared`` is the number of rows in which both columns have a stored cell.
    """
    if threshold <= 0:
        raise ValueError(
            "the threshold must be positive: columns that share no row have cosine 0"
        )
    normalized = _normalize_columns(cells)
    operands = Operands(transpose(normalized), normalized, is_canonical=True)
    if is_product_cheap(operands):
        terms = operands.terms().filter("row_idx < col_idx")
    else:
        terms = masked_terms(operands, _find_candidate_pairs(normalized, threshold))
    cosines = canonical_with_counts(terms, "n_shared").toDF(
        "col_a", "col_b", "cosine", "n_shared"
    )
    return cosines.filter(F.col("cosine") >= threshold)
