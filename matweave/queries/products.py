"""Matrix multiplication queries: result cells, partial products and summary statistics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.operators import totals
from matweave.operators.approximate import multiply_pruned
from matweave.operators.cells import (
    as_cells,
    union_sides,
    drop_zeros,
    filter_finite_cells,
)
from matweave.operators.operands import Operands
from matweave.operators.product import multiply, plan_product, times_own_transpose
from matweave.operators.quantiles import value_quantiles
from matweave.operators.top_k import top_k_per_row
from matweave.queries import sql
from matweave.queries.dataset import (
    read_finite_matrix,
    read_finite_pair,
    read_matrices,
    pair,
)
from matweave.sources.tables import read_table

_SHAPES = {
    "sparse_sparse": ("cells_a", "cells_b"),
    "sparse_tall": ("cells_a", "tall_cells"),
    "tall_small": ("tall_cells", "small_cells"),
}


def sparse_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute A * B for two large sparse matrices with skewed inner indices."""
    return multiply(*pair(spark, sf_dir))


SPARSE_PRODUCT_SQL = f"WITH {sql.PAIR_CTES} SELECT row_idx, col_idx, val FROM ab"


def product_broadcast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute A * B by broadcasting one matrix, in slices if it is large."""
    return multiply(*pair(spark, sf_dir), "broadcast")


def product_block(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute A * B using block multiplication in NumPy."""
    return multiply(*pair(spark, sf_dir), "block")


def product_block_jvm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute A * B using block multiplication entirely in the JVM."""
    return multiply(*pair(spark, sf_dir), "block_sql")


PRODUCT_BROADCAST_SQL = PRODUCT_BLOCK_SQL = PRODUCT_BLOCK_JVM_SQL = SPARSE_PRODUCT_SQL


def product_drop_zeros(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute A * B and drop cells that are zero after aggregation."""
    return drop_zeros(multiply(*pair(spark, sf_dir)))


PRODUCT_DROP_ZEROS_SQL = f"{SPARSE_PRODUCT_SQL} WHERE val <> 0"


def tall_small_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply the tall, nearly dense matrix X by the small matrix W."""
    return multiply(*read_matrices(spark, sf_dir, "tall_cells", "small_cells"))


TALL_SMALL_PRODUCT_SQL = f"""
    WITH x AS {sql.canonical_cells("tall_cells", "val IS NOT NULL")},
         w AS {sql.canonical_cells("small_cells", "val IS NOT NULL")}
    SELECT row_idx, col_idx, val FROM {sql.times("x", "w")}"""


def sparse_dense_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply the sparse matrix A by the tall matrix X. Both scale with the dataset."""
    return multiply(
        *(read_finite_matrix(spark, sf_dir, name) for name in ("cells_a", "tall_cells"))
    )


SPARSE_DENSE_PRODUCT_SQL = f"""
    SELECT row_idx, col_idx, val FROM {sql.times(sql.canonical_cells("cells_a"), sql.canonical_cells("tall_cells"))}"""


def supplier_part_gram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the nearly dense Gram matrix S * S' of the sparse supplier-by-part quantity matrix S."""
    line_items = read_table(spark, sf_dir, "lineitem")
    quantities = filter_finite_cells(
        as_cells(line_items, "l_suppkey", "l_partkey", "l_quantity")
    )
    return times_own_transpose(quantities)


SUPPLIER_PART_GRAM_SQL = f"""
    WITH items AS (
        SELECT l_suppkey AS row_idx, l_partkey AS col_idx, l_quantity AS val FROM lineitem),
    s AS {sql.canonical_cells("items")}
    SELECT row_idx, col_idx, val FROM {sql.times("s", sql.transposed("s"))}"""


def auto_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the auto-selected method and product statistics for three differently shaped pairs."""
    summaries = []
    for label, table_names in _SHAPES.items():
        method, cells = plan_product(
            *(read_finite_matrix(spark, sf_dir, name) for name in table_names)
        )
        stats = totals.moments(cells, "nnz")
        summaries.append(
            stats.select(F.lit(label).alias("pair"), F.lit(method).alias("method"), "*")
        )
    return reduce(DataFrame.unionByName, summaries)


# Any method is a valid choice, so the reference query omits the method column.
AUTO_PRODUCT_FIGURES_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS pair, count(*) AS nnz, coalesce(sum(val), 0) AS total,
               coalesce(sum(val * val), 0) AS sum_squares
        FROM {sql.times(sql.canonical_cells(left), sql.canonical_cells(right))}"""
    for label, (left, right) in _SHAPES.items()
)


def partial_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unaggregated partial products of A * B, for tracing a result cell to its inputs."""
    return Operands(*pair(spark, sf_dir)).terms()


PARTIAL_PRODUCTS_SQL = f"""
    WITH {sql.PAIR_CTES}
    SELECT a.row_idx, a.col_idx AS inner_idx, b.col_idx, a.val AS a_val, b.val AS b_val,
           a.val * b.val AS val
    FROM a JOIN b ON a.col_idx = b.row_idx"""


def product_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum all cells of A * B without materializing the product."""
    return totals.product_total(union_sides(*read_finite_pair(spark, sf_dir))).select(
        "total"
    )


PRODUCT_SUM_SQL = (
    f"WITH {sql.FINITE_PAIR_CTES} SELECT coalesce(sum(val), 0) AS total FROM ab"
)


def product_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize A * B in one row: cell counts, sum, Frobenius norm, trace, min and max."""
    return totals.summary(multiply(*read_finite_pair(spark, sf_dir)))


PRODUCT_SUMMARY_SQL = f"""
    WITH {sql.FINITE_PAIR_CTES}
    SELECT count(*) AS nnz, count(*) FILTER (val > 1e-9) AS n_positive,
           coalesce(sum(val), 0) AS total, sqrt(coalesce(sum(val * val), 0)) AS frobenius,
           coalesce(sum(val) FILTER (row_idx = col_idx), 0) AS trace,
           min(val) AS min_val, max(val) AS max_val
    FROM ab"""


def product_margins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the row and column sums of A * B without materializing the product."""
    return totals.compute_margins(*read_finite_pair(spark, sf_dir))


PRODUCT_MARGINS_SQL = f"""
    WITH {sql.FINITE_PAIR_CTES}
    SELECT axis, idx, sum(val) AS total, sum(n_terms)::BIGINT AS n_terms
    FROM (SELECT unnest(['row', 'col']) AS axis, unnest([row_idx, col_idx]) AS idx, * FROM ab)
    GROUP BY ALL"""


def product_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five cells by value in each row of A * B."""
    return top_k_per_row(multiply(*read_finite_pair(spark, sf_dir)), 5)


PRODUCT_TOP_K_SQL = f"""
    WITH {sql.FINITE_PAIR_CTES}
    SELECT row_idx,
           (row_number() OVER (PARTITION BY row_idx ORDER BY val DESC, col_idx))::INT AS rank_no,
           col_idx, val
    FROM ab QUALIFY rank_no <= 5"""


def pruned_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate A * B, keeping cells of magnitude at least 0.25, each accurate to within 0.05."""
    return multiply_pruned(*read_finite_pair(spark, sf_dir), least=0.25, error=0.05)


def product_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quantiles of the values in A * B, e.g. to choose a pruning threshold."""
    return value_quantiles(
        multiply(*read_finite_pair(spark, sf_dir)), [1, 5, 25, 50, 75, 95, 99]
    )
