"""Product totals derived from input aggregates, and summary statistics of materialized matrices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.numeric import sum_or_zero
from matweave.operators.cells import canonical, drop_incomplete_cells, transpose
from matweave.plans.skew import lookup_join
from matweave.session import stage

# Values up to this threshold are treated as rounding error in a sum that should be zero.
ROUNDING_TOLERANCE = 1e-9


def inner_sums(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count and sum A's column (n_a, sum_a) and B's row (n_b, sum_b) for each inner index.

    ``cells`` contains both matrices, identified by the ``side`` column.
    """
    side = F.col("side")
    inner_idx = F.when(side == "A", F.col("col_idx")).otherwise(F.col("row_idx"))
    agg_exprs = []
    for suffix in "ab":
        value = F.when(side == suffix.upper(), F.col("val"))
        agg_exprs += [
            F.count(value).alias(f"n_{suffix}"),
            sum_or_zero(value).alias(f"sum_{suffix}"),
        ]
    return cells.groupBy(*by, inner_idx.alias("inner_idx")).agg(*agg_exprs)


def total_from_inner_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a product's ``n_terms`` and ``total`` by multiplying A's column aggregates by B's row aggregates."""
    return sums.groupBy(*by).agg(
        sum_or_zero(F.expr("n_a * n_b")).alias("n_terms"),
        sum_or_zero(F.expr("if(n_a > 0 AND n_b > 0, sum_a * sum_b, 0)")).alias("total"),
    )


def product_total(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum all cells of A * B in a single pass, without materializing the product."""
    return total_from_inner_sums(inner_sums(drop_incomplete_cells(cells), by), by)


def _row_margins(left: DataFrame, right: DataFrame, axis: str) -> DataFrame:
    right_row_sums = right.groupBy(F.col("row_idx").alias("col_idx")).agg(
        F.sum("val").alias("row_sum"), F.count("*").alias("n")
    )
    return (
        lookup_join(left, stage(right_row_sums), ["col_idx"], ["row_idx"])
        .groupBy(F.lit(axis).alias("axis"), F.col("row_idx").alias("idx"))
        .agg(
            F.sum(F.col("val") * F.col("row_sum")).alias("total"),
            F.sum("n").alias("n_terms"),
        )
    )


def compute_margins(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute ``total`` and ``n_terms`` for each row and column of a product, in time linear in its inputs."""
    left = stage(canonical(left))
    right = stage(canonical(right))
    col_margins = _row_margins(transpose(right), transpose(left), "col")
    return _row_margins(left, right, "row").unionByName(col_margins)


def moments(cells: DataFrame, count_alias: str, *by: Column | str) -> DataFrame:
    """Compute the cell count, ``total`` and ``sum_squares`` of each group."""
    return cells.groupBy(*by).agg(
        F.count("*").alias(count_alias),
        sum_or_zero("val").alias("total"),
        sum_or_zero(F.expr("val * val")).alias("sum_squares"),
    )


def summary(cells: DataFrame) -> DataFrame:
    """Summarize a canonical matrix in one row: cell counts, sum, Frobenius norm, trace, min and max."""
    val = F.col("val")
    return cells.agg(
        F.count("*").alias("nnz"),
        F.count_if(val > ROUNDING_TOLERANCE).alias("n_positive"),
        sum_or_zero(val).alias("total"),
        F.sqrt(sum_or_zero(val * val)).alias("frobenius"),
        sum_or_zero(F.when(F.col("row_idx") == F.col("col_idx"), val)).alias("trace"),
        F.min(val).alias("min_val"),
        F.max(val).alias("max_val"),
    )
