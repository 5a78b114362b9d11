"""Stored matrices updated with products: an accumulator and an incrementally maintained product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.jobs.corrections import VersionedMatrixPair, get_latest_versions
from matweave.operators.cells import (
    CELL_COLUMNS,
    CELL_SCHEMA,
    COORDINATES,
    union_sides,
    canonical,
    sparsity_pattern,
    scale,
    split_sides,
)
from matweave.operators.masked import multiply_masked
from matweave.operators.product import multiply
from matweave.operators.totals import ROUNDING_TOLERANCE
from matweave.plans.skew import lookup_join
from matweave.session import stage
from matweave.sources.merge_table import MergeTable, latest_by_key

_get_latest_cells = latest_by_key(COORDINATES, ["version"])


def _at(cells: DataFrame, indices: DataFrame, max_indices: int) -> DataFrame:
    """Semi-join ``cells`` to ``indices``, which holds at most ``max_indices`` row, column or cell indices."""
    return lookup_join(
        cells,
        indices.distinct(),
        indices.columns,
        COORDINATES,
        "left_semi",
        max_indices,
    )


class MatrixAccumulator:
    """A stored matrix C that supports the update C = alpha * A * B + beta * C."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, CELL_SCHEMA)

    def load(self, cells: DataFrame) -> None:
        """Store the initial value of C if it has not been loaded yet."""
        self._table.replace("original", canonical(cells))

    def multiply_add(
        self,
        step_id: str,
        left: DataFrame,
        right: DataFrame,
        alpha: float = 1.0,
        beta: float = 1.0,
    ) -> None:
        """Apply one update. Idempotent per ``step_id``, including retries after an interruption."""
        if not self._table.has(f"step.{step_id}"):
            terms = scale(multiply(left, right), alpha).unionByName(
                scale(self.cells(), beta)
            )
            self._table.replace(f"step.{step_id}", canonical(terms))

    def cells(self) -> DataFrame:
        return self._table.read()


class IncrementalProduct:
    """Two stored matrices and their materialized product, refreshed incrementally from corrections."""

    def __init__(self, spark: SparkSession, path: str):
        self.inputs = VersionedMatrixPair(spark, f"{path}/inputs")
        schema = f"{CELL_SCHEMA}, old_val double, version bigint"
        self._table = MergeTable(spark, f"{path}/product", schema, _get_latest_cells)

    def _merge(self, batch_id: str, updates: DataFrame) -> None:
        self._table.merge(
            batch_id, updates.withColumn("version", F.lit(self._table.next_version))
        )

    def load(self, left: DataFrame, right: DataFrame) -> None:
        """Store the initial matrices and their product if they have not been loaded yet."""
        self.inputs.load(left, right)
        if not self._table.has("original"):
            self._merge(
                "original", multiply(left, right).withColumn("old_val", F.lit(None))
            )

    def cells(self) -> DataFrame:
        return self._table.read().filter("val IS NOT NULL").select(*CELL_COLUMNS)

    def _affected(self, changed_inputs: DataFrame) -> DataFrame:
        """Return the product cells that depend on ``changed_inputs`` in the current or any earlier version."""
        left_history, right_history = split_sides(
            self.inputs.versions.unmerged().withColumn("val", F.lit(1.0))
        )
        changed_left, changed_right = split_sides(
            changed_inputs.withColumn("val", F.lit(1.0))
        )
        n_changed = changed_inputs.count()
        matched_right = _at(
            right_history, changed_left.selectExpr("col_idx AS row_idx"), n_changed
        )
        matched_left = _at(
            left_history, changed_right.selectExpr("row_idx AS col_idx"), n_changed
        )
        return sparsity_pattern(
            multiply(changed_left, matched_right).union(
                multiply(matched_left, changed_right)
            )
        )

    def _changed(self, changed_inputs: DataFrame) -> DataFrame:
        """Return the product cells whose ``val`` differs from ``old_val``; null means the cell is absent.

        Affected cells are recomputed rather than adjusted by a delta, so rounding errors do not
        accumulate. The tables are scanned, but only the rows those cells need are passed downstream.
        """
        affected = stage(self._affected(changed_inputs))
        n = affected.count()
        left, right = split_sides(self.inputs.versions.unmerged())
        inputs = union_sides(
            _at(left, affected.select("row_idx"), n),
            _at(right, affected.select("col_idx"), n),
        )
        recomputed = multiply_masked(
            *split_sides(stage(get_latest_versions(inputs))),
            affected,
            is_canonical=True,
        )
        stored = _get_latest_cells(
            _at(self._table.unmerged(), affected.select(*COORDINATES), n)
        )
        return (
            recomputed.selectExpr(*COORDINATES, "if(n_terms > 0, val, NULL) AS val")
            .join(
                stored.selectExpr(*COORDINATES, "val AS old_val"), COORDINATES, "left"
            )
            .filter("val IS DISTINCT FROM old_val")
        )

    def refresh(self, changes: DataFrame, feed: str) -> DataFrame:
        """Apply the change batch named ``feed`` and return the ``action`` for each changed product cell.

        Idempotent: replaying a batch leaves the tables unchanged and returns the same result.
        """
        batch_id = f"feed.{feed}"
        if not self._table.has(batch_id):
            self._merge(batch_id, self._changed(self.inputs.apply(changes, feed)))
        action = (
            F.when(F.col("old_val").isNull(), "insert")
            .when(F.col("val").isNull(), "delete")
            .when(F.abs(F.col("val") - F.col("old_val")) > ROUNDING_TOLERANCE, "update")
        )
        return (
            self._table.batch(batch_id)
            .select(
                *COORDINATES,
                action.alias("action"),
                "old_val",
                F.col("val").alias("new_val"),
            )
            .filter("action IS NOT NULL")
        )
