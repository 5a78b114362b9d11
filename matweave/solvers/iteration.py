"""Shared utilities for the iterative solvers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.plans.skew import CachedLookupJoin


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver reaches its iteration limit without converging."""


class LinearOperator(CachedLookupJoin):
    """A staged, canonical matrix that is multiplied by vectors keyed by ``idx`` without being reshuffled."""

    def __init__(self, cells: DataFrame):
        super().__init__(
            cells.selectExpr("row_idx", "col_idx AS idx", "val"), ["idx"], ["row_idx"]
        )

    def times(self, vectors: DataFrame) -> DataFrame:
        """Multiply the matrix by each column of ``vectors`` except ``idx``. Missing entries are treated as 0."""
        sums = [
            F.expr(f"sum(val * {name}) AS {name}")
            for name in vectors.columns
            if name != "idx"
        ]
        return self.join(vectors).groupBy(F.col("row_idx").alias("idx")).agg(*sums)
