"""Block matrix format: one record per square block, with block-local coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.functions.blocks import (
    DEFAULT_BLOCK_SIZE,
    block_index,
    global_index,
    block_offset,
)
from matweave.operators.cells import canonical

BLOCK_KEY = ["block_row", "block_col"]
# A dense block of this size produces a 256 MB record.
MAX_PACKED_BLOCK_SIZE = 4000


def assign_blocks(cells: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Replace each cell's indices with its block key and its ``local_row`` and ``local_col`` in that block."""
    with_blocks = cells.withColumns(
        {
            "block_row": block_index("row_idx", block_size),
            "block_col": block_index("col_idx", block_size),
            "local_row": block_offset("row_idx", block_size),
            "local_col": block_offset("col_idx", block_size),
        }
    )
    return with_blocks.drop("row_idx", "col_idx")


def pack_blocks(cells: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Return one record per non-empty block, with its cells in parallel arrays in row-major order."""
    if not 1 <= block_size <= MAX_PACKED_BLOCK_SIZE:
        raise ValueError(
            f"block size {block_size} is not in 1..{MAX_PACKED_BLOCK_SIZE}"
        )
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("local_row", "local_col", "val"))
    )
    return (
        assign_blocks(canonical(cells), block_size)
        .groupBy(*BLOCK_KEY)
        .agg(F.count("*").alias("n_cells"), sorted_cells.alias("cells"))
        .selectExpr(
            *BLOCK_KEY,
            "n_cells",
            "cells.local_row AS local_rows",
            "cells.local_col AS local_cols",
            "cells.val AS vals",
        )
    )


def unpack_blocks(blocks: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Explode ``pack_blocks`` records into cells with global indices."""
    local_cells = blocks.select(
        *BLOCK_KEY, F.inline(F.arrays_zip("local_rows", "local_cols", "vals"))
    )
    return local_cells.select(
        global_index(F.col("block_row"), F.col("local_rows"), block_size).alias(
            "row_idx"
        ),
        global_index(F.col("block_col"), F.col("local_cols"), block_size).alias(
            "col_idx"
        ),
        F.col("vals").alias("val"),
    )


def count_cells_per_block(
    cells: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Return ``n_cells`` for each non-empty block of a canonical matrix."""
    return (
        assign_blocks(cells, block_size)
        .groupBy(*BLOCK_KEY)
        .agg(F.count("*").alias("n_cells"))
    )
