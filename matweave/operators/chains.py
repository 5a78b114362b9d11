"""Matrix chain multiplication, matrix powers and matrix-vector products."""

from itertools import pairwise

from pyspark.sql import DataFrame

from matweave.operators.cells import canonical
from matweave.operators.operands import Operands
from matweave.operators.product import multiply, multiply_measured
from matweave.session import stage


def multiply_vector(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply a matrix by a vector (``idx``, ``val``). Indices with no contributing terms are omitted."""
    column_vector = vector.selectExpr("idx AS row_idx", "0L AS col_idx", "val")
    return multiply(cells, column_vector).selectExpr("row_idx AS idx", "val")


def multiply_chain(
    first: DataFrame, second: DataFrame, *others: DataFrame
) -> DataFrame:
    """Multiply a chain of matrices, greedily choosing the adjacent pair with the fewest product terms."""
    chain = [first, second, *others]
    while len(chain) > 2:
        adjacent_pairs = [Operands(left, right) for left, right in pairwise(chain)]
        index, cheapest_pair = min(
            enumerate(adjacent_pairs), key=lambda item: item[1].load.n_pairs
        )
        chain[index : index + 2] = [stage(multiply_measured(cheapest_pair).cells)]
    return multiply(*chain)


def power(cells: DataFrame, exponent: int) -> DataFrame:
    """Raise a matrix to a positive integer power by repeated squaring. Intermediate results are not pruned."""
    if exponent < 1:
        raise ValueError("the exponent must be at least 1")
    if exponent == 1:
        return canonical(cells)

    def compute_operand(sub_exponent: int) -> DataFrame:
        return cells if sub_exponent == 1 else stage(power(cells, sub_exponent))

    if exponent % 2:
        return multiply(compute_operand(exponent - 1), cells)
    half_power = compute_operand(exponent // 2)
    return multiply(half_power, half_power)
