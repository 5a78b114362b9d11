"""Masked matrix multiplication: compute a product only at the given coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.functions.numeric import sum_or_zero
from matweave.operators.cells import (
    COORDINATES,
    canonical,
    drop_incomplete_cells,
    transpose,
)
from matweave.operators.operands import Operands
from matweave.plans.load import measure_lookup
from matweave.plans.skew import JoinLayout, balanced_join, lookup_join
from matweave.session import stage

# Up to this many terms per input cell, computing all terms is cheaper than looking up the masked ones.
_CHEAP_TERMS_PER_CELL = 8
# Rows and columns of up to this many cells are each packed into a single record for the join.
_SHORT_VECTOR_LENGTH = 64

_TERM_COLUMNS = ["row_idx", "inner_idx", "col_idx", "val"]


def is_product_cheap(operands: Operands) -> bool:
    """Return whether the full product's term count is within a small multiple of the input size."""
    load = operands.load
    return load.n_pairs <= _CHEAP_TERMS_PER_CELL * (load.n_left + load.n_right)


def _intersect_rows_and_cols(
    mask: DataFrame, left: DataFrame, right: DataFrame, n_cells: int
) -> DataFrame:
    """Join row i and column j to each mask coordinate (i, j), then multiply at matching inner indices."""
    joined = mask
    for cells, axis, other_axis in (
        (left, "row_idx", "col_idx"),
        (right, "col_idx", "row_idx"),
    ):
        layout = JoinLayout(measure_lookup(mask, [axis], n_cells), copy_left=False)
        vector_map = F.map_from_entries(
            F.collect_list(F.struct(other_axis, "val"))
        ).alias(f"{axis}_line")
        vectors = layout.right(cells, [axis]).groupBy(*layout.keys).agg(vector_map)
        joined = layout.join(layout.left(joined, [other_axis]), vectors)
    return (
        joined.selectExpr(
            *COORDINATES, "col_idx_line", "explode(row_idx_line) AS (inner_idx, val)"
        )
        .withColumn("val", F.expr("val * try_element_at(col_idx_line, inner_idx)"))
        .filter("val IS NOT NULL")
        .select(*_TERM_COLUMNS)
    )


def expand_mask_by_row(mask: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the terms of each (i, j) by joining row i of ``left`` and looking up (k, j) in ``right``."""
    left_factors = left.selectExpr("row_idx", "col_idx AS inner_idx", "val")
    right_factors = right.selectExpr("row_idx AS inner_idx", "col_idx", "val AS factor")
    expanded = balanced_join(mask, left_factors, ["row_idx"], "col_idx", "inner_idx")
    matched = lookup_join(
        expanded, right_factors, ["inner_idx", "col_idx"], ["row_idx"], is_costly=True
    )
    return matched.withColumn("val", F.col("val") * F.col("factor")).select(
        *_TERM_COLUMNS
    )


def masked_terms(operands: Operands, mask: DataFrame) -> DataFrame:
    """Return the product terms at the coordinates of ``mask``, which must be staged and deduplicated.

    For large products, the cost per coordinate is the length of its row or column, whichever is
    shorter. This keeps the total small even when hot keys would make the full product quadratic.
    """
    mask = mask.select(*COORDINATES)
    if is_product_cheap(operands):
        terms = operands.terms().select(*_TERM_COLUMNS)
        return lookup_join(
            terms, mask, COORDINATES, ["inner_idx"], is_costly=True
        ).select(*_TERM_COLUMNS)

    left = operands.merged(operands.left)
    right = operands.merged(operands.right)
    row_lengths = operands.left.groupBy("row_idx").agg(F.count("*").alias("n_row"))
    col_lengths = operands.right.groupBy("col_idx").agg(F.count("*").alias("n_col"))
    if (
        row_lengths.union(col_lengths).agg(F.max("n_row")).first()[0]
        <= _SHORT_VECTOR_LENGTH
    ):
        return _intersect_rows_and_cols(
            mask, left, right, operands.load.n_left + operands.load.n_right
        )

    mask = lookup_join(mask, row_lengths, ["row_idx"], ["col_idx"])
    mask = lookup_join(mask, col_lengths, ["col_idx"], ["row_idx"], is_costly=True)
    mask = stage(mask.selectExpr(*COORDINATES, "n_row <= n_col AS by_row"))
    row_terms = expand_mask_by_row(mask.filter("by_row"), left, right)
    col_terms = expand_mask_by_row(
        transpose(mask.filter("NOT by_row")), transpose(right), transpose(left)
    )
    return row_terms.unionByName(transpose(col_terms))


def multiply_masked(
    left: DataFrame, right: DataFrame, mask: DataFrame, is_canonical: bool = False
) -> DataFrame:
    """Compute the product at exactly the stored coordinates of the matrix ``mask``.

    Each output row has ``val`` and ``n_terms`` (both 0 if there are no terms) and the mask's value
    as ``mask_val``. Set ``is_canonical`` only if ``left`` and ``right`` have no duplicate coordinates.
    """
    operands = Operands(left, right, is_canonical=is_canonical)
    mask = drop_incomplete_cells(mask)
    if is_product_cheap(operands):
        terms = operands.terms()
    else:
        mask = stage(canonical(mask))
        terms = masked_terms(operands, mask)
    return (
        terms.unionByName(
            mask.withColumnRenamed("val", "mask_val"), allowMissingColumns=True
        )
        .groupBy(*COORDINATES)
        .agg(
            sum_or_zero("val").alias("val"),
            F.count("val").alias("n_terms"),
            F.sum("mask_val").alias("mask_val"),
        )
        .filter("mask_val IS NOT NULL")
    )


def count_triangles(cells: DataFrame) -> DataFrame:
    """Return ``degree`` and ``n_triangles`` per vertex ``idx``, treating the matrix as an undirected graph."""
    edges = stage(
        drop_incomplete_cells(cells)
        .filter("row_idx != col_idx")
        .select(
            F.least(*COORDINATES).alias("row_idx"),
            F.greatest(*COORDINATES).alias("col_idx"),
        )
        .distinct()
    )
    # With edges stored above the diagonal, each triangle i < k < j yields exactly one masked term.
    upper = edges.withColumn("val", F.lit(1.0))
    triangle_vertices = masked_terms(
        Operands(upper, upper, is_canonical=True), edges
    ).selectExpr(
        "explode(array(row_idx, inner_idx, col_idx)) AS idx", "true AS is_corner"
    )
    endpoints = edges.selectExpr(
        "explode(array(row_idx, col_idx)) AS idx", "false AS is_corner"
    )
    is_corner = F.col("is_corner")
    return (
        endpoints.unionByName(triangle_vertices)
        .groupBy("idx")
        .agg(
            F.count_if(~is_corner).alias("degree"),
            F.count_if(is_corner).alias("n_triangles"),
        )
    )
