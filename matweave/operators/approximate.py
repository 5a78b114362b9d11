"""Approximate matrix multiplication with pruning and a per-cell error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.operators.cells import canonical
from matweave.operators.product import multiply
from matweave.session import stage


def _max_axis_sum(cells: DataFrame, axis: str) -> float:
    sums = cells.groupBy(axis).agg(F.sum(F.abs("val")).alias("total"))
    return sums.agg(F.max("total")).first()[0] or 0.0


def multiply_pruned(
    left: DataFrame, right: DataFrame, least: float, error: float
) -> DataFrame:
    """Return product cells of magnitude ``least`` or greater, each within ``error`` of its exact value.

    Negligible input cells are pruned before multiplying. Dropping every cell of A with magnitude
    below t changes a result by less than t times the maximum absolute column sum of B, and likewise
    for B, so each matrix gets half of the error budget regardless of how many terms a cell has.
    """
    left = stage(canonical(left))
    right = stage(canonical(right))
    pruned_left = left.filter(
        F.abs("val") * _max_axis_sum(right, "col_idx") >= error / 2
    )
    pruned_right = right.filter(
        F.abs("val") * _max_axis_sum(left, "row_idx") >= error / 2
    )
    return multiply(pruned_left, pruned_right, is_canonical=True).filter(
        F.abs("val") >= least
    )
