"""Queries that persist matrices and products to tables and update them in place."""

from pyspark.sql import DataFrame, SparkSession

from matweave.jobs.banded import BandedProduct
from matweave.jobs.corrections import VersionedMatrixPair
from matweave.jobs.maintained import MatrixAccumulator, IncrementalProduct
from matweave.queries import sql
from matweave.queries.dataset import read_finite_pair
from matweave.session import scratch_path
from matweave.sources.tables import read_table

_CORRECTED_CTES = f"""
    {sql.FINITE_PAIR_CTES}, winners AS {sql.LATEST_CHANGES},
    corrected AS (
        SELECT side, row_idx, col_idx, val, NULL::BIGINT AS change_id
        FROM (SELECT 'A' AS side, * FROM a UNION ALL SELECT 'B', * FROM b)
        ANTI JOIN winners USING (side, row_idx, col_idx)
        UNION ALL
        SELECT side, row_idx, col_idx, val, change_id FROM winners WHERE val IS NOT NULL)"""


def resumable_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write part of A * B, resume the write in a second run and return totals per row band."""
    table_path, (left, right) = scratch_path(spark, "banded"), read_finite_pair(
        spark, sf_dir
    )
    BandedProduct(spark, table_path).write(left, right, waves=2, stop_after=1)
    resumed_job = BandedProduct(spark, table_path)
    resumed_job.write(left, right, waves=2)
    return resumed_job.band_totals()


RESUMABLE_PRODUCT_SQL = f"""
    WITH {sql.FINITE_PAIR_CTES}
    SELECT {sql.block("row_idx")} AS band, count(*) AS n_cells, sum(val) AS total,
           sum(val * val) AS sum_squares
    FROM ab GROUP BY ALL"""


def multiply_add(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize a stored matrix C from A, apply C = 2 * A * B - 0.5 * C and return its cells."""
    left, right = read_finite_pair(spark, sf_dir)
    accumulator = MatrixAccumulator(spark, scratch_path(spark, "accumulator"))
    accumulator.load(left)
    accumulator.multiply_add("1", left, right, alpha=2.0, beta=-0.5)
    return accumulator.cells()


MULTIPLY_ADD_SQL = f"""
    WITH {sql.FINITE_PAIR_CTES}
    SELECT row_idx, col_idx, 2 * coalesce(ab.val, 0) - 0.5 * coalesce(a.val, 0) AS val
    FROM ab FULL JOIN a USING (row_idx, col_idx)"""


def cell_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change feed into the stored A and B and return the resulting cells."""
    matrix_pair = VersionedMatrixPair(spark, scratch_path(spark, "corrected"))
    matrix_pair.load(*read_finite_pair(spark, sf_dir))
    matrix_pair.apply(read_table(spark, sf_dir, "cell_changes"), feed="1")
    return matrix_pair.cells()


CELL_UPSERT_SQL = f"WITH {_CORRECTED_CTES} SELECT * FROM corrected"


def product_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored A * B from the change feed for A and B and return the changed product cells."""
    product = IncrementalProduct(spark, scratch_path(spark, "maintained"))
    product.load(*read_finite_pair(spark, sf_dir))
    return product.refresh(read_table(spark, sf_dir, "cell_changes"), feed="1")


PRODUCT_REFRESH_SQL = f"""
    WITH {_CORRECTED_CTES},
    new_a AS (SELECT * FROM corrected WHERE side = 'A'),
    new_b AS (SELECT * FROM corrected WHERE side = 'B')
    SELECT row_idx, col_idx,
           CASE WHEN ab.val IS NULL THEN 'insert' WHEN fresh.val IS NULL THEN 'delete'
                ELSE 'update' END AS action,
           ab.val AS old_val, fresh.val AS new_val
    FROM ab FULL JOIN {sql.times("new_a", "new_b")} fresh USING (row_idx, col_idx)
    WHERE coalesce(abs(ab.val - fresh.val) > 1e-9, true)"""
