"""Block partitioning statistics for matrices and their product."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.functions.blocks import DEFAULT_BLOCK_SIZE, block_index
from matweave.operators.blocks import BLOCK_KEY, assign_blocks
from matweave.operators.cells import (
    COORDINATES,
    drop_incomplete_cells,
    sparsity_pattern,
)
from matweave.operators.product import multiply
from matweave.plans.profiles import count_for_axis, count_cells_per_row_and_col
from matweave.session import create_local_df, stage


def compute_block_occupancy(
    cells: DataFrame, by: Sequence[str] = (), block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Count the distinct cells, used rows and used columns of each non-empty block, and add its ``fill`` ratio."""
    block_exprs = {
        name: block_index(axis, block_size)
        for name, axis in zip(BLOCK_KEY, COORDINATES, strict=True)
    }
    return (
        count_cells_per_row_and_col(
            drop_incomplete_cells(cells).withColumns(block_exprs), [*by, *BLOCK_KEY]
        )
        .groupBy(*by, *BLOCK_KEY)
        .agg(
            F.sum(count_for_axis("row_idx")).alias("n_cells"),
            F.count("row_idx").alias("n_used_rows"),
            F.count("col_idx").alias("n_used_cols"),
        )
        .withColumn("fill", F.col("n_cells") / block_size**2)
    )


def compute_block_pair_work(
    left: DataFrame, right: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Compute ``n_terms`` and output ``n_cells`` for each block pair with at least one term."""
    # Multiplying the sparsity patterns within each inner block gives the term count of each output cell.
    left, right = (
        stage(sparsity_pattern(cells)).withColumn(
            "block_inner", block_index(inner_col, block_size)
        )
        for cells, inner_col in ((left, "col_idx"), (right, "row_idx"))
    )
    return (
        assign_blocks(
            multiply(left, right, by=["block_inner"], is_canonical=True), block_size
        )
        .groupBy("block_row", "block_inner", "block_col")
        .agg(
            F.sum(F.col("val").cast("long")).alias("n_terms"),
            F.count("*").alias("n_cells"),
        )
    )


def compare_block_sizes(cells: DataFrame, block_sizes: Sequence[int]) -> DataFrame:
    """For each block size, count the blocks of A and B, the block pairs, and the cells the join replicates.

    Cells are counted once on a grid whose block size is the GCD of all sizes, then rolled up to each size.
    Pairs are counted per inner block and never materialized.
    """
    base_size = math.gcd(*block_sizes)
    base_counts = (
        assign_blocks(sparsity_pattern(cells, ["side"]), base_size)
        .groupBy("side", *BLOCK_KEY)
        .count()
    )
    block_counts = (
        base_counts.withColumn("block_size", F.explode(F.lit(list(block_sizes))))
        .withColumn("ratio", F.expr(f"block_size div {base_size}"))
        .groupBy(
            "block_size",
            "side",
            *(block_index(name, "ratio").alias(name) for name in BLOCK_KEY),
        )
        .agg(F.sum("count").alias("n"))
    )
    inner_stats = block_counts.groupBy(
        "block_size", F.expr("if(side = 'A', block_col, block_row) AS k")
    ).agg(
        F.expr("count_if(side = 'A') AS blocks_a"),
        F.expr("count_if(side = 'B') AS blocks_b"),
        F.expr("sum(if(side = 'A', n, 0)) AS cells_a"),
        F.expr("sum(if(side = 'B', n, 0)) AS cells_b"),
        F.expr("max(n) AS fullest"),
    )
    all_sizes = create_local_df(
        cells.sparkSession, [[size] for size in block_sizes], "block_size int"
    )
    return (
        inner_stats.unionByName(all_sizes, allowMissingColumns=True)
        .groupBy("block_size")
        .agg(
            F.expr("sum(blocks_a) AS n_blocks_a"),
            F.expr("sum(blocks_b) AS n_blocks_b"),
            F.expr("max(fullest) AS max_block_cells"),
            F.expr("sum(blocks_a * blocks_b) AS n_pairs"),
            F.expr("sum(cells_a * blocks_b + cells_b * blocks_a) AS n_paired_cells"),
        )
        .fillna(0)
    )
