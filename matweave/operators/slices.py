"""Executor-side broadcast for a right matrix that must not be collected to the driver."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import choice, random_round_robin
from matweave.operators.operands import Operands
from matweave.plans.skew import JoinLayout
from matweave.session import stage

# Target fill factor per slice, leaving headroom for uneven column sizes.
_SLICE_FILL = 0.75


def _max_slice_cells(cells: DataFrame, slice_id: Column) -> int:
    return cells.groupBy(slice_id).count().agg(F.max("count")).first()[0]


class BroadcastSlices:
    """The ``right`` matrix split into slices of at most ``max_cells`` cells, each replicated to a group of tasks.

    The left cells that match a slice are distributed across its tasks. A slice normally holds
    ``whole_columns``, so its product needs no further aggregation. If long columns overflow a slice,
    the matrix is partitioned by cell instead, and the slices' partial products must be summed.
    """

    def __init__(self, operands: Operands, max_cells: int, tasks: int):
        self._operands = operands
        self._keys = ["inner_idx", *operands.by]
        by = operands.by
        right = operands.merged(operands.right).withColumnRenamed(
            "row_idx", "inner_idx"
        )
        # Replication is minimized when the slice count equals the number of tasks per slice.
        n_slices = math.isqrt(tasks)
        self.whole_columns = True
        if may_overflow := operands.load.n_right > max_cells:
            right = stage(right)
            n_slices = max(
                n_slices, math.ceil(right.count() / (_SLICE_FILL * max_cells))
            )
        slice_id = choice(n_slices, *by, "col_idx")
        while may_overflow and _max_slice_cells(right, slice_id) > max_cells:
            n_slices = n_slices * (1 if self.whole_columns else 2)
            self.whole_columns = False
            slice_id = choice(n_slices, *by, "inner_idx", "col_idx")
        self.right = right.withColumn("slice", slice_id)
        self._n_slices = n_slices
        self._n_copies = max(1, tasks // n_slices)

    def _sent(self, df: DataFrame, replica_id: Column) -> DataFrame:
        task_id = (F.col("slice") * self._n_copies + F.col("copy")).cast("int")
        with_task_id = (
            df.withColumn("copy", replica_id)
            .withColumn("task", task_id)
            .drop("slice", "copy")
        )
        return with_task_id.repartitionById(self._n_slices * self._n_copies, "task")

    def left(self, band: Column) -> DataFrame:
        """Replicate each left cell once per matching slice, routed to that slice's ``task`` for its ``band``."""
        operands = self._operands
        layout = JoinLayout(self._operands.load)
        cells = operands.merged(operands.left).withColumnRenamed("col_idx", "inner_idx")
        slice_lookup = layout.right(
            self.right.select(*self._keys, "slice"), ["slice"]
        ).distinct()
        joined = layout.join(layout.left(cells, ["row_idx"]), slice_lookup)
        return self._sent(
            joined, random_round_robin(self._n_copies, band, *operands.by)
        )

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join records derived from ``self.left`` to their task's replica of records derived from ``self.right``.

        The left side is not reshuffled.
        """
        replicas = self._sent(
            right, F.expr(f"explode(sequence(0, {self._n_copies - 1}))")
        )
        return left.join(replicas.hint("shuffle_hash"), ["task", *self._keys])
