"""Estimate the cost of a matrix product in a single pass over the indices of both matrices."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.plans.advice import (
    BLOCK_SIZES,
    PlanRecommendation,
    Tiling,
    recommend_plan,
)
from matweave.plans.load import KEY_PAIRS, JoinStats, summarize_key_counts

# Offsets within a block are shuffled as 16-bit integers.
MAX_BLOCK_SIZE = 2**15 - 1

_SIDES = "left", "right"
# The approximate distinct cell count is assumed to be accurate to within this factor.
_SKETCH_ERROR = 4


class Workload(NamedTuple):
    """Join statistics (``load``) and the recommended plan (``advice``) for a matrix product.

    Each joined pair is one product term, and duplicate coordinates are counted separately.
    ``is_inflated`` is true when duplicates account for most of the terms.
    """

    load: JoinStats
    is_inflated: bool
    advice: PlanRecommendation


def _inner_extents(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the cell count and the outer indices' range and cardinality sketch, per inner index and side.

    The sketch collects the lowest set bit of each index's hash, so n distinct indices set about
    log2(n) bits (Flajolet and Martin, 1985).
    """
    left_indices = left.selectExpr(
        *by, "col_idx AS inner_idx", "row_idx AS i", "NULL AS j"
    )
    right_indices = right.selectExpr(*by, "row_idx", "NULL", "col_idx")
    agg_exprs = [
        F.expr(agg_sql)
        for side, index in zip(_SIDES, "ij", strict=True)
        for agg_sql in (
            f"count({index}) AS n_{side}",
            f"double(min({index})) AS first_{side}",
            f"double(max({index})) AS last_{side}",
            f"bit_or(hash({index}) & -bigint(hash({index}))) AS sketch_{side}",
        )
    ]
    return left_indices.union(right_indices).groupBy(*by, "inner_idx").agg(*agg_exprs)


def _distinct_upper_estimate(sketch: str) -> str:
    """Return a SQL expression for an upper estimate of a sketch's distinct count."""
    return f"shiftleft({_SKETCH_ERROR}L, bit_count({sketch}))"


def _is_inflated() -> Column:
    left, right = (
        f"least(n_{side}, {_distinct_upper_estimate(f'sketch_{side}')})"
        for side in _SIDES
    )
    return F.expr(
        f"sum({KEY_PAIRS}) > {_SKETCH_ERROR} * sum(double({left}) * {right}) AS is_inflated"
    )


def _build_tiling_struct(block_size_col: str) -> Column:
    """Aggregate the ``Tiling`` fields into a struct, for the size in the grouping column ``block_size_col``."""
    left, right = (
        f"least(n_{side}, (last_{side} - first_{side}) / {block_size_col} + 1)"
        for side in _SIDES
    )
    # Cap the range at the approximate distinct count so that an outlier index cannot inflate it.
    height, width = (
        f"least(nvl(max(last_{side}) - min(first_{side}), 0) + 1, {_distinct_upper_estimate(f'bit_or(sketch_{side})')})"
        for side in _SIDES
    )
    return F.expr(f"""struct(
            {block_size_col} AS block_size,
            sum(n_left) AS n_left,
            sum(n_right) AS n_right,
            sum({KEY_PAIRS}) AS n_terms,
            {height} AS height,
            {width} AS width,
            sum({left} * {right}) AS n_strip_pairs,
            sum(n_left * {right} + n_right * {left}) AS n_shipped,
            double(max(n_left)) AS longest_left,
            double(max(n_right)) AS longest_right
        ) AS tiling""")


def product_tilings(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ``tiling`` per matrix pair and size in ``BLOCK_SIZES``."""
    extents_by_size = _inner_extents(left, right, by).withColumn(
        "size", F.explode(F.lit(list(BLOCK_SIZES)))
    )
    return (
        extents_by_size.groupBy(*by, "size")
        .agg(_build_tiling_struct("size"))
        .drop("size")
    )


def bound_product_cells(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return an upper bound ``n_cells`` per product: the smaller of its term count and bounding box area."""
    height, width = (f"(max(last_{side}) - min(first_{side}) + 1)" for side in _SIDES)
    matched_df = _inner_extents(left, right, by).filter(f"{KEY_PAIRS} > 0")
    return matched_df.groupBy(*by).agg(
        F.expr(f"least(sum({KEY_PAIRS}), {height} * {width}) AS n_cells")
    )


def measure_product(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str] = (),
    block_size: int | None = None,
    with_tiles: bool = True,
) -> Workload:
    """Measure a product's workload in one job over the indices of both matrices.

    Tilings are evaluated only if ``with_tiles`` is set. An explicit ``block_size`` is used unless
    it yields fewer tiles than cores and a smaller size is cheaper.
    """
    if block_size is not None and not 0 < block_size <= MAX_BLOCK_SIZE:
        raise ValueError(f"the block size must be from 1 to {MAX_BLOCK_SIZE}")
    sizes = (
        BLOCK_SIZES
        if block_size is None
        else [block_size, *(n for n in BLOCK_SIZES if 2 * n <= block_size)]
    )
    # Spark sorts fastest when the highest-cardinality key comes first.
    extents = _inner_extents(left, right, by)
    keys = ["inner_idx", *by]
    if with_tiles:
        stats, rows = summarize_key_counts(
            extents, keys, sizes, [_is_inflated(), _build_tiling_struct("variant")]
        )
    else:
        stats, rows = summarize_key_counts(extents, keys, extra=[_is_inflated()])
    is_inflated = bool(rows and rows[0].is_inflated)
    if not (rows and with_tiles):
        return Workload(
            stats, is_inflated, PlanRecommendation("naive", False, Tiling(sizes[0]))
        )
    cores = left.sparkSession.sparkContext.defaultParallelism
    tilings = [Tiling(*row.tiling) for row in rows]
    if block_size is not None and math.prod(max(tilings).bands()) >= cores:
        tilings = [max(tilings)]
    return Workload(stats, is_inflated, recommend_plan(tilings, cores))
