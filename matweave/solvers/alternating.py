"""Shared helpers for factorizations that alternately update the low-rank factors U and V."""

import itertools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from matweave.plans.skew import CachedLookupJoin, lookup_join

# A squared error at or below this fraction of the initial error counts as an exact fit.
_EXACT_FIT_TOLERANCE = 5e-7


class Factors(NamedTuple):
    """Low-rank factors: ``rows`` holds an array ``u`` per ``row_idx``; ``columns`` holds ``v`` per ``col_idx``."""

    rows: DataFrame
    columns: DataFrame

    def entries(self) -> DataFrame:
        """Return both factors in long format: ``factor`` (U or V), ``idx``, 1-based ``component``, ``val``."""
        u_entries = self.rows.selectExpr(
            "'U' AS factor", "row_idx AS idx", "posexplode(u) AS (at, val)"
        )
        v_entries = self.columns.selectExpr("'V'", "col_idx", "posexplode(v)")
        return u_entries.union(v_entries).selectExpr(
            "factor", "idx", "at + 1 AS component", "val"
        )


class RowPartitionedMatrix(CachedLookupJoin):
    """A staged matrix that stays partitioned by row across repeated joins with the factors.

    When the column factors are small enough to broadcast, each iteration solves rows within their
    partitions and shuffles only a few sums per column. Wider matrices fall back to a shuffle join.
    """

    def __init__(self, cells: DataFrame, n_columns: int):
        super().__init__(cells, ["row_idx"], ["col_idx"])
        self._n_columns = n_columns

    def per_row(self, column_factors: DataFrame) -> GroupedData:
        """Join each cell to its column factor ``v`` and group by row."""
        factors = column_factors.select("col_idx", "v")
        joined = lookup_join(
            self.rows, factors, ["col_idx"], ["row_idx"], n_records=self._n_columns
        )
        return joined.groupBy("row_idx")

    def per_column(self, row_factors: DataFrame) -> GroupedData:
        """Join each cell to its row factor ``u`` and group by column."""
        return self.join(row_factors).groupBy("col_idx")


class LossHistory:
    """Tracks the squared error per iteration, starting with the error before the first iteration."""

    def __init__(self, initial_error: float, tolerance: float):
        self.errors = [initial_error]
        self._tolerance = tolerance

    @property
    def is_exact(self) -> bool:
        return self.errors[-1] <= _EXACT_FIT_TOLERANCE * self.errors[0]

    @property
    def has_stalled(self) -> bool:
        """Whether the last iteration's relative improvement was at most the tolerance."""
        return (
            len(self.errors) > 1
            and self.errors[-1] >= (1 - self._tolerance) * self.errors[-2]
        )


def build_sum_array(template: str, *sizes: int) -> Column:
    """Build an array of ``sum(template)``, one per combination of the index placeholders {0} and {1}."""
    index_tuples = itertools.product(*map(range, sizes))
    sum_exprs = ", ".join(
        f"sum({template.format(*indices)})" for indices in index_tuples
    )
    return F.expr(f"array({sum_exprs})")


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of the first ``size`` elements of two array columns."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(size)))


def solve_batched(solve: Callable[[np.ndarray], np.ndarray], systems: Column) -> Column:
    """Apply ``solve`` to batches of small systems in an Arrow UDF, passing one system per matrix row."""

    def solve_batch(batch: pa.Array) -> pa.Array:
        solutions = solve(batch.flatten().to_numpy().reshape(len(batch), -1))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * solutions.shape[1]
        return pa.ListArray.from_arrays(offsets, solutions.ravel())

    return F.arrow_udf(solve_batch, "array<double>")(systems)
