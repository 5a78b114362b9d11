"""Matrix products updated incrementally as the cells of one or both matrices arrive.

The product is linear in each matrix, so each batch adds its own terms to the stored result. Late
cells are never dropped, and Spark holds no streaming state that grows with the result.
"""

from pyspark.sql import DataFrame, SparkSession

from matweave.operators.cells import (
    CELL_SCHEMA,
    COORDINATES,
    canonical,
    filter_finite_cells,
    split_sides,
)
from matweave.operators.product import multiply
from matweave.plans.skew import lookup_join
from matweave.session import CheckpointManager
from matweave.sources.merge_table import sum_by_key
from matweave.streaming.base import StreamJob


class _RunningProduct(StreamJob):
    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._product = self._table("product", CELL_SCHEMA, sum_by_key(COORDINATES))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_finite_cells(stream)

    def result(self) -> DataFrame:
        """Return the product cells for all input processed so far."""
        return self._product.read()


class StaticRightProduct(_RunningProduct):
    """Multiplies a stream of cells by the static matrix ``right``."""

    def __init__(self, right: DataFrame, folder: str):
        super().__init__(right.sparkSession, folder)
        self._right = filter_finite_cells(right)

    def store(self, rows: DataFrame, batch_id: str) -> None:
        self._product.merge(batch_id, multiply(rows, self._right))


class TwoSidedProduct(_RunningProduct):
    """Multiplies sides A and B of a single stream, such as two streams combined by ``union_sides``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._inputs = self._table(
            "inputs", f"side string, {CELL_SCHEMA}", sum_by_key(["side", *COORDINATES])
        )
        self._scratch = CheckpointManager(spark)

    def _at(self, cells: DataFrame, index_col: str, indices: DataFrame) -> DataFrame:
        matched = lookup_join(
            cells,
            indices.toDF(index_col).distinct(),
            [index_col],
            COORDINATES,
            "left_semi",
        )
        return self._scratch.save(matched)

    def store(self, rows: DataFrame, batch_id: str) -> None:
        """Add new * new, new * old and old * new to the product, covering each cell pair exactly once."""
        self._inputs.merge(batch_id, canonical(rows, ["side"]))
        new_left, new_right = split_sides(self._inputs.batch(batch_id))
        previous_cells = self._inputs.unmerged(before=batch_id)
        old_left, old_right = split_sides(previous_cells)
        delta = multiply(new_left, new_right, is_canonical=True)
        if not previous_cells.isEmpty():
            # Semi-join to keep only the previous cells that share an inner index with this batch.
            matched_right = self._at(old_right, "row_idx", new_left.select("col_idx"))
            matched_left = self._at(old_left, "col_idx", new_right.select("row_idx"))
            delta = delta.union(multiply(new_left, matched_right)).union(
                multiply(matched_left, new_right)
            )
        self._product.merge(batch_id, delta)
