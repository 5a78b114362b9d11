"""Profile the operands of a matrix product and join them on their inner index."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.functions.blocks import block_index
from matweave.operators.cells import CELL_COLUMNS, drop_incomplete_cells
from matweave.plans.skew import JoinLayout
from matweave.plans.workload import measure_product
from matweave.session import stage


class Operands:
    """The complete cells of the left and right matrices, with the ``Workload`` statistics of their product.

    Construction runs one job over the indices of both, so stage inputs that are expensive to compute.
    Set ``is_canonical`` if neither input has duplicate coordinates, to skip summing duplicates.
    If ``with_tiles`` is false, only the statistics needed by the naive method are collected.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        by: Sequence[str] = (),
        block_size: int | None = None,
        is_canonical: bool = False,
        with_tiles: bool = True,
    ):
        self.spark = left.sparkSession
        self._is_canonical = is_canonical
        # Alias the caller's grouping columns so they cannot collide with columns added internally.
        self._names = {f"_pair_{i}": name for i, name in enumerate(by)}
        self.by = list(self._names)
        self.left, self.right = (
            drop_incomplete_cells(cells)
            .select(*by, *CELL_COLUMNS)
            .toDF(*self.by, *CELL_COLUMNS)
            for cells in (left, right)
        )
        workload = measure_product(
            self.left, self.right, self.by, block_size, with_tiles
        )
        if workload.is_inflated and not is_canonical:
            self.left, self.right = stage(self.merged(self.left)), stage(
                self.merged(self.right)
            )
            self._is_canonical = True
            workload = measure_product(
                self.left, self.right, self.by, block_size, with_tiles
            )
        self.load = workload.load
        self.best_method, self.suits_tiles, self.tiling = workload.advice
        self.inner_block_size = block_size or self.tiling.block_size

    def named(self, result: DataFrame) -> DataFrame:
        """Restore the original names of the ``by`` columns in ``result``."""
        return result.withColumnsRenamed(self._names)

    def merged(self, cells: DataFrame) -> DataFrame:
        """Sum duplicate cells of either matrix, grouping by every column except ``val``."""
        if self._is_canonical:
            return cells
        return cells.groupBy(cells.drop("val").columns).agg(F.expr("sum(val) AS val"))

    def aligned(
        self, tasks: int, block_size: int = 1
    ) -> tuple[DataFrame, DataFrame, JoinLayout]:
        """Return both sides in canonical form, partitioned for a join on ``inner_idx``, and their layout.

        Duplicates are summed after the shuffle that the join already requires. Indices with enough
        cells to contain a hot coordinate are also pre-aggregated on the map side. Hot indices are
        split at ``block_size`` boundaries.
        """
        layout = JoinLayout(self.load, tasks)
        has_oversized_key = self.load.most_rows > self.load.shares(tasks)[0]

        def partition_side(
            cells: DataFrame, inner_col: str, outer_col: str, partition_fn: Callable
        ) -> DataFrame:
            # stack() stops the optimizer from folding a constant index, as in an outer product. It
            # would otherwise drop the join key and the layout, and fall back to a nested loop join.
            cells = cells.selectExpr(
                f"stack(1, {inner_col}) AS inner_idx", *self.by, outer_col, "val"
            )
            if has_oversized_key and not self._is_canonical:
                hot_cells, other_cells = layout.hot_and_other(cells)
                cells = other_cells.unionByName(self.merged(hot_cells))
            return self.merged(
                partition_fn(cells, [block_index(outer_col, block_size)])
            )

        left = partition_side(self.left, "col_idx", "row_idx", layout.left)
        return (
            left,
            partition_side(self.right, "row_idx", "col_idx", layout.right),
            layout,
        )

    def terms(self) -> DataFrame:
        """Return one row per term A(row, inner) * B(inner, col), including both factors."""
        left, right, layout = self.aligned(self.load.tasks())
        pairs = layout.join(
            left.withColumnRenamed("val", "a_val"),
            right.withColumnRenamed("val", "b_val"),
        )
        value_exprs = "a_val", "b_val", "a_val * b_val AS val"
        return pairs.selectExpr(
            *self.by, "row_idx", "inner_idx", "col_idx", *value_exprs
        )
