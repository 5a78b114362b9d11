"""Queries on matrices and products in 1000 x 1000 blocks, and block size tuning."""

from pyspark.sql import DataFrame, SparkSession

from matweave.operators.blocks import count_cells_per_block, pack_blocks
from matweave.operators.cells import union_sides
from matweave.operators.product import multiply
from matweave.plans import blocking
from matweave.plans.tuning import tune_scenarios
from matweave.queries import sql
from matweave.queries.dataset import read_finite_pair, pair, read_scenario_cells
from matweave.sources.tables import read_table

_BLOCK = f"{sql.block('row_idx')} AS block_row, {sql.block('col_idx')} AS block_col"
_BOTH_SIDES = "(SELECT 'A' AS side, * FROM a UNION ALL SELECT 'B', * FROM b)"


def _packed_blocks_sql(ctes: str, matrix: str) -> str:
    return f"""
        WITH {ctes}
        SELECT {_BLOCK}, count(*) AS n_cells,
               list({sql.offset("row_idx")}::INT ORDER BY row_idx, col_idx) AS local_rows,
               list({sql.offset("col_idx")}::INT ORDER BY row_idx, col_idx) AS local_cols,
               list(val ORDER BY row_idx, col_idx) AS vals
        FROM {matrix} GROUP BY ALL"""


def block_pack(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack A into one record per block, with block-local coordinates."""
    return pack_blocks(read_table(spark, sf_dir, "cells_a"))


BLOCK_PACK_SQL = _packed_blocks_sql(sql.PAIR_CTES, "a")


def packed_block_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product of the finite cells of A and B, as one record per non-empty block."""
    return pack_blocks(multiply(*read_finite_pair(spark, sf_dir)))


PACKED_BLOCK_PRODUCT_SQL = _packed_blocks_sql(sql.FINITE_PAIR_CTES, "ab")


def block_nnz(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the cells in each block of A * B, for storage sizing."""
    return count_cells_per_block(multiply(*pair(spark, sf_dir)))


BLOCK_NNZ_SQL = (
    f"WITH {sql.PAIR_CTES} SELECT {_BLOCK}, count(*) AS n_cells FROM ab GROUP BY ALL"
)


def block_occupancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute occupancy statistics for each block of A and B."""
    return blocking.compute_block_occupancy(union_sides(*pair(spark, sf_dir)), ["side"])


BLOCK_OCCUPANCY_SQL = f"""
    WITH {sql.PAIR_CTES}
    SELECT side, {_BLOCK}, count(*) AS n_cells, count(DISTINCT row_idx) AS n_used_rows,
           count(DISTINCT col_idx) AS n_used_cols, count(*) / 1e6 AS fill
    FROM {_BOTH_SIDES} GROUP BY ALL"""


def block_pair_work(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the terms and output cells of each block pair that contributes to A * B."""
    return blocking.compute_block_pair_work(*pair(spark, sf_dir))


BLOCK_PAIR_WORK_SQL = f"""
    WITH {sql.PAIR_CTES}
    SELECT {sql.block("a.row_idx")} AS block_row, {sql.block("a.col_idx")} AS block_inner,
           {sql.block("b.col_idx")} AS block_col, count(*) AS n_terms,
           count(DISTINCT (a.row_idx, b.col_idx)) AS n_cells
    FROM a JOIN b ON a.col_idx = b.row_idx GROUP BY ALL"""


def block_size_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare five block sizes by the blocks, block pairs and replicated cells that A * B would need."""
    return blocking.compare_block_sizes(
        union_sides(*pair(spark, sf_dir)), [250, 500, 1000, 2000, 4000]
    )


BLOCK_SIZE_COMPARISON_SQL = f"""
    WITH {sql.PAIR_CTES},
    blocks AS (
        SELECT block_size, side, {sql.block("row_idx", "block_size")} AS i,
               {sql.block("col_idx", "block_size")} AS j, count(*) AS n
        FROM (SELECT unnest([250, 500, 1000, 2000, 4000]) AS block_size, * FROM {_BOTH_SIDES})
        GROUP BY ALL),
    pairs AS (
        SELECT l.block_size, count(*) AS n_pairs, sum(l.n + r.n) AS n_paired
        FROM blocks l JOIN blocks r ON l.block_size = r.block_size AND l.j = r.i
        WHERE l.side = 'A' AND r.side = 'B' GROUP BY ALL)
    SELECT block_size, count(*) FILTER (side = 'A') AS n_blocks_a,
           count(*) FILTER (side = 'B') AS n_blocks_b, coalesce(max(n), 0) AS max_block_cells,
           coalesce(max(n_pairs), 0) AS n_pairs,
           coalesce(max(n_paired), 0)::BIGINT AS n_paired_cells
    FROM (SELECT unnest([250, 500, 1000, 2000, 4000]) AS block_size)
    LEFT JOIN blocks USING (block_size) LEFT JOIN pairs USING (block_size) GROUP BY ALL"""


def adaptive_block_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend a method and block size for each scenario, from its shape and typical cluster resources."""
    catalog, launches = (
        read_table(spark, sf_dir, name) for name in ("scenarios", "launches")
    )
    return tune_scenarios(read_scenario_cells(spark, sf_dir), catalog, launches)
