"""Block matrix multiplication that sums each output tile within one task.

A *strip* holds the cells of one column of A, or one row of B, that belong to the same block.
Strips are joined on their inner index and partitioned by output tile. The shuffle therefore carries
packed inputs rather than terms, and no record exceeds the block size. Blocks that share no inner
index are never paired; on very sparse matrices, pairing them would cost far more than the product.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.blocks import block_index, global_index, block_offset
from matweave.functions.draws import random_round_robin
from matweave.functions.numeric import sum_or_zero
from matweave.operators.cells import CELL_COLUMNS, canonical
from matweave.operators.operands import Operands
from matweave.operators.slices import BroadcastSlices
from matweave.operators.tile_kernel import multiply_tiles
from matweave.plans.advice import SMALL_INPUT_CELLS, MAX_TILE_CELLS
from matweave.plans.load import choose_task_count
from matweave.plans.skew import lookup_join
from matweave.session import stage

# A second layer requires shuffling the tile's result, which is not worth it for a slightly oversized tile.
_TOLERATED_LOAD = 1.25
# Block indices are taken modulo this size so that tile IDs fit in 64 bits.
_GRID_SIZE = 2**31 - 1


class _Side(NamedTuple):
    """An operand's name and the column names of its inner index, outer index and outer block index."""

    name: str
    inner: str
    outer: str
    block: str

    def cells(self, operands: Operands) -> DataFrame:
        return getattr(operands, self.name).withColumnRenamed(self.inner, "inner_idx")

    def band_sizes(self, operands: Operands) -> DataFrame:
        block = block_index(self.outer, operands.tiling.block_size).alias(self.block)
        return (
            self.cells(operands)
            .groupBy(*operands.by, block)
            .agg(F.count("*").alias(f"{self.name}_band"))
        )

    def strips(self, cells: DataFrame, keys: list[str], size: int) -> DataFrame:
        return cells.groupBy(
            *keys, block_index(self.outer, size).alias(self.block)
        ).agg(
            F.collect_list(block_offset(self.outer, size).cast("short")).alias(
                f"{self.name}_offsets"
            ),
            F.collect_list("val").alias(f"{self.name}_vals"),
        )

    def single_cell_strips(
        self, cells: DataFrame, keys: list[str], size: int
    ) -> DataFrame:
        return cells.select(
            *keys,
            block_index(self.outer, size).alias(self.block),
            F.array(block_offset(self.outer, size).cast("short")).alias(
                f"{self.name}_offsets"
            ),
            F.array("val").alias(f"{self.name}_vals"),
        )


_LEFT = _Side("left", "col_idx", "row_idx", "block_row")
_RIGHT = _Side("right", "row_idx", "col_idx", "block_col")


def _join_strips(
    operands: Operands, build_strips: Callable[..., DataFrame] = _Side.strips
) -> DataFrame:
    """Build the strips of both matrices and join them on their inner index."""
    tiling = operands.tiling
    size = operands.tiling.block_size
    n_join_tasks = choose_task_count(
        operands.spark, tiling.n_left + tiling.n_right + tiling.pairing_work()
    )
    left, right, layout = operands.aligned(n_join_tasks, size)
    return layout.join(
        build_strips(_LEFT, left, layout.keys, size),
        build_strips(_RIGHT, right, layout.keys, size),
    )


def _partition_by_tile(
    operands: Operands, pairs: DataFrame, layer: Column
) -> DataFrame:
    """Repartition strip pairs by output tile and layer."""
    tiling = operands.tiling
    n_tasks = choose_task_count(
        operands.spark, tiling.pairing_work() + tiling.tile_work()
    )
    row, col = (F.pmod(side.block, F.lit(_GRID_SIZE)) for side in (_LEFT, _RIGHT))
    tile_id = row * min(tiling.bands()[1], _GRID_SIZE) + col
    return (
        pairs.withColumn("layer", layer)
        .withColumn(
            "task",
            random_round_robin(n_tasks, tile_id, "layer", *operands.by).cast("int"),
        )
        .repartitionById(n_tasks, "task")
    )


def _broadcast_pairs(operands: Operands, max_band_sizes: tuple[int, int]) -> DataFrame:
    """Pair strips by partitioning the larger matrix by band and broadcasting the smaller one."""
    tiling = operands.tiling
    size = operands.tiling.block_size
    join_keys = ["inner_idx", *operands.by]
    is_left_larger = tiling.n_left >= tiling.n_right
    large, small = (_LEFT, _RIGHT) if is_left_larger else (_RIGHT, _LEFT)
    large_cells = large.cells(operands)
    small_cells = small.cells(operands)
    n_tasks = choose_task_count(
        operands.spark, tiling.n_left + tiling.n_right + tiling.tile_work()
    )
    if max_band_sizes[0 if is_left_larger else 1] > operands.load.shares(n_tasks)[0]:
        # Drop unmatched cells and sum duplicates first so they cannot overload a band's task.
        large_cells = operands.merged(
            large_cells.join(F.broadcast(small_cells), join_keys, "left_semi")
        )

    task_id = random_round_robin(
        n_tasks, block_index(large.outer, size), *operands.by
    ).cast("int")
    bands = operands.merged(
        large_cells.withColumn("task", task_id).repartitionById(n_tasks, "task")
    )
    by_key = small_cells.repartition(
        choose_task_count(operands.spark, min(tiling.n_left, tiling.n_right)),
        *join_keys,
    )
    small_strips = F.broadcast(small.strips(operands.merged(by_key), join_keys, size))
    return (
        large.strips(bands, [*join_keys, "task"], size)
        .join(small_strips, join_keys)
        .withColumn("layer", F.lit(0))
    )


def _sliced_pairs(operands: Operands, slices: BroadcastSlices) -> DataFrame:
    """Pair strips by joining each task's left bands to one replicated slice of the right matrix."""
    size = operands.tiling.block_size
    join_keys = ["inner_idx", *operands.by]
    left_strips = _LEFT.strips(
        slices.left(block_index(_LEFT.outer, size)), [*join_keys, "task"], size
    )
    right_cells = slices.right.repartition(
        choose_task_count(operands.spark, operands.load.n_right), *join_keys, "slice"
    )
    return slices.join(
        left_strips, _RIGHT.strips(right_cells, [*join_keys, "slice"], size)
    ).withColumn("layer", F.lit(0))


def _max_band_cells(operands: Operands) -> tuple[int, int]:
    """Return the cell counts of the largest row band of A and the largest column band of B."""
    band_sizes = _LEFT.band_sizes(operands).unionByName(
        _RIGHT.band_sizes(operands), allowMissingColumns=True
    )
    return tuple(
        band_sizes.agg(
            *(F.zeroifnull(F.max(name)) for name in ("left_band", "right_band"))
        ).first()
    )


def _with_layer_counts(
    operands: Operands, pairs: DataFrame, tile_cells: int
) -> DataFrame:
    """Add ``n_layers``, the number of layers each pair's tile needs, based on the sizes of its two bands."""
    # Only the few bands above this size are looked up. Two smaller ones cannot overload a tile.
    threshold = tile_cells // 4
    for side in (_LEFT, _RIGHT):
        large_bands = stage(
            side.band_sizes(operands).filter(f"{side.name}_band > {threshold}")
        )
        pairs = lookup_join(
            pairs,
            large_bands,
            [*operands.by, side.block],
            ["inner_idx"],
            "left",
            is_costly=True,
        )
    load = operands.tiling.tile_load(
        *(F.nvl(name, F.lit(threshold)) for name in ("left_band", "right_band"))
    )
    n_layers = F.when(
        load > _TOLERATED_LOAD * tile_cells, F.ceil(load / tile_cells)
    ).otherwise(1)
    return pairs.withColumn("n_layers", n_layers).drop("left_band", "right_band")


class TiledProduct:
    """A matrix product represented as strip pairs partitioned by output tile.

    A tile that would receive more than ``tile_cells`` cells, as in a wide matrix times a tall one,
    is split into layers along the inner index. Only those tiles need a further Spark aggregation.
    Unless there are layers, the given ``slices`` of the right matrix, or else a matrix of at most
    ``broadcast_cells`` cells, are broadcast to save a shuffle.

    ``drop_zero_blocks`` drops cells whose sum is zero in every inner block, and ``upper_tiles`` skips
    tiles below the diagonal. If ``pack_thin_strips`` is false, very sparse operands use one strip per
    cell and ``count`` sums their tiles in the JVM, because packing and sorting such strips costs more
    than multiplying them.
    """

    def __init__(
        self,
        operands: Operands,
        drop_zero_blocks: bool = False,
        tile_cells: int = MAX_TILE_CELLS,
        broadcast_cells: int = 0,
        upper_tiles: bool = False,
        slices: BroadcastSlices | None = None,
        pack_thin_strips: bool = True,
    ):
        self._by = operands.by
        self._drop_zero_blocks = drop_zero_blocks
        self._size = operands.tiling.block_size
        inner_size = operands.inner_block_size
        self._labels = ["block_row", "block_col", *self._by]

        def prepare_pairs(pairs: DataFrame) -> DataFrame:
            pairs = pairs.filter("block_row <= block_col") if upper_tiles else pairs
            return pairs.withColumn(
                "block_inner", block_index("inner_idx", inner_size)
            ).drop("inner_idx", "n_layers")

        n_cells = operands.load.n_left, operands.load.n_right
        can_broadcast = 0 < min(n_cells) <= broadcast_cells
        skew_check_threshold = (
            min(SMALL_INPUT_CELLS, tile_cells) if can_broadcast else tile_cells
        )
        max_band_sizes = (
            _max_band_cells(operands) if sum(n_cells) > skew_check_threshold else (0, 0)
        )
        self._layered, self._is_thin = None, False
        if operands.tiling.tile_load(*max_band_sizes) > _TOLERATED_LOAD * tile_cells:
            pairs = _with_layer_counts(operands, _join_strips(operands), tile_cells)
            # Assign layers by ranges of inner indices that fit in one task even when strips are full.
            range_size = (
                inner_size
                if drop_zero_blocks
                else max(1, tile_cells // (2 * self._size))
            )
            layer = random_round_robin(
                F.col("n_layers"), block_index("inner_idx", range_size)
            )
            self._layered = prepare_pairs(
                _partition_by_tile(operands, pairs.filter("n_layers > 1"), layer)
            )
            self._whole = prepare_pairs(
                _partition_by_tile(operands, pairs.filter("n_layers = 1"), F.lit(0))
            )
        elif slices:
            self._whole = prepare_pairs(_sliced_pairs(operands, slices))
        elif can_broadcast:
            self._whole = prepare_pairs(_broadcast_pairs(operands, max_band_sizes))
        else:
            self._is_thin = not pack_thin_strips and operands.tiling.has_thin_strips()
            build_strips = _Side.single_cell_strips if self._is_thin else _Side.strips
            self._whole = prepare_pairs(
                _partition_by_tile(
                    operands, _join_strips(operands, build_strips), F.lit(0)
                )
            )

    def _result_strips(self, pairs: DataFrame) -> DataFrame:
        tile_key = [*self._labels, "layer"]
        kernel = partial(
            multiply_tiles,
            tile_key=tile_key,
            labels=self._labels,
            drop_zero_blocks=self._drop_zero_blocks,
        )
        schema = pairs.selectExpr(
            *self._labels,
            "CAST(NULL AS smallint) AS row_offset",
            "CAST(NULL AS array<smallint>) AS offsets",
            "CAST(NULL AS array<double>) AS vals",
        ).schema
        sorted_pairs = pairs.drop("task").sortWithinPartitions(*tile_key, "block_inner")
        return sorted_pairs.mapInArrow(kernel, schema)

    def _index(self, block: str, offset: Column) -> Column:
        return global_index(F.col(block), offset, self._size)

    def _by_numpy(self, pairs: DataFrame) -> DataFrame:
        return (
            self._result_strips(pairs)
            .withColumn("row_idx", self._index("block_row", F.col("row_offset")))
            .select("*", F.posexplode("vals").alias("at", "val"))
            .withColumn("col_idx", self._index("block_col", F.get("offsets", "at")))
            .select(*self._by, *CELL_COLUMNS)
        )

    def _in_the_jvm(self, pairs: DataFrame) -> DataFrame:
        group_cols = ["task", *self._labels, "row_offset", "col_offset"]
        terms = (
            pairs.select("*", F.posexplode("left_offsets").alias("i", "row_offset"))
            .select("*", F.posexplode("right_offsets").alias("j", "col_offset"))
            .withColumn("val", F.expr("left_vals[i] * right_vals[j]"))
        )
        if self._drop_zero_blocks:
            terms = (
                terms.groupBy(*group_cols, "block_inner")
                .agg(F.expr("sum(val) AS val"))
                .filter("val != 0")
            )
        return (
            terms.groupBy(*group_cols)
            .agg(F.expr("sum(val) AS val"))
            .withColumn("row_idx", self._index("block_row", F.col("row_offset")))
            .withColumn("col_idx", self._index("block_col", F.col("col_offset")))
            .select(*self._by, *CELL_COLUMNS)
        )

    def _all_tiles(self, multiply_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        cells = multiply_fn(self._whole)
        return (
            cells
            if self._layered is None
            else cells.union(canonical(multiply_fn(self._layered), self._by))
        )

    def cells(self) -> DataFrame:
        """Compute the product, multiplying tiles with NumPy."""
        return self._all_tiles(self._by_numpy)

    def cells_without_python(self) -> DataFrame:
        """Compute the product in the JVM, which is slower but needs no Python workers."""
        return self._all_tiles(self._in_the_jvm)

    def count(self) -> DataFrame:
        """Count the product's cells as ``nnz``, without exploding the result strips of single-layer tiles."""
        if self._is_thin:
            return (
                self.cells_without_python()
                .groupBy(*self._by)
                .agg(F.count("val").alias("nnz"))
            )
        counts = self._result_strips(self._whole).select(
            *self._by, F.size("vals").alias("n")
        )
        if self._layered is not None:
            counts = counts.union(
                canonical(self._by_numpy(self._layered), self._by).select(
                    *self._by, F.lit(1)
                )
            )
        return counts.groupBy(*self._by).agg(sum_or_zero("n").alias("nnz"))
