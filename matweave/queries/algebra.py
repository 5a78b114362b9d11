"""Queries built on matrix multiplication: chains, powers, masks, Gram matrices and similarities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.numeric import is_finite
from matweave.operators import chains, gram, masked
from matweave.operators.cells import transpose
from matweave.operators.similarity import cosine_pairs
from matweave.operators.top_k import top_inner_products
from matweave.queries import sql
from matweave.queries.dataset import (
    read_finite_matrix,
    read_finite_pair,
    read_finite_vector,
    read_matrices,
)
from matweave.sources.tables import read_table

_EMBEDDING_LENGTH = 64

_A = sql.canonical_cells("cells_a")
_X = sql.canonical_cells("tall_cells")


def matrix_vector_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multiply both A and its transpose by the vector y."""
    cells = read_finite_matrix(spark, sf_dir, "cells_a")
    vector = read_finite_vector(spark, sf_dir).withColumnRenamed("row_idx", "idx")
    forward, transposed = (
        chains.multiply_vector(matrix, vector).select(
            F.lit(direction).alias("direction"), "*"
        )
        for direction, matrix in (("forward", cells), ("transposed", transpose(cells)))
    )
    return forward.unionByName(transposed)


MATRIX_VECTOR_PRODUCT_SQL = f"""
    WITH a AS {_A}, y AS {sql.canonical_cells("(SELECT *, 0 AS col_idx FROM vector_cells)")}
    SELECT 'forward' AS direction, row_idx AS idx, val FROM {sql.times("a", "y")}
    UNION ALL SELECT 'transposed', row_idx, val FROM {sql.times(sql.transposed("a"), "y")}"""


def chain_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute A * B * X, starting with the cheaper of the two products."""
    tall = read_finite_matrix(spark, sf_dir, "tall_cells")
    return chains.multiply_chain(*read_finite_pair(spark, sf_dir), tall)


CHAIN_PRODUCT_SQL = f"""
    WITH {sql.FINITE_PAIR_CTES} SELECT row_idx, col_idx, val FROM {sql.times("ab", _X)}"""


def matrix_power(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise A to the third power."""
    return chains.power(read_finite_matrix(spark, sf_dir, "cells_a"), 3)


MATRIX_POWER_SQL = f"""
    WITH a AS {_A} SELECT row_idx, col_idx, val FROM {sql.times(sql.times("a", "a"), "a")}"""


def masked_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute A * B only at the coordinates where A has cells."""
    left, right = read_finite_pair(spark, sf_dir)
    return masked.multiply_masked(left, right, mask=left).drop("mask_val")


MASKED_PRODUCT_SQL = f"""
    WITH {sql.FINITE_PAIR_CTES}
    SELECT row_idx, col_idx, coalesce(ab.val, 0) AS val, coalesce(n_terms, 0) AS n_terms
    FROM a LEFT JOIN ab USING (row_idx, col_idx)"""


def sampled_dense_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute X * transpose(X) at A's coordinates, scaled by A's values (SDDMM).

    The full product is far too large to materialize.
    """
    tall, mask = (
        read_finite_matrix(spark, sf_dir, name) for name in ("tall_cells", "cells_a")
    )
    return masked.multiply_masked(tall, transpose(tall), mask).selectExpr(
        "row_idx", "col_idx", "val AS inner_product", "val * mask_val AS val"
    )


SAMPLED_DENSE_PRODUCT_SQL = f"""
    WITH a AS {_A}, x AS {_X}
    SELECT a.row_idx, a.col_idx, coalesce(sum(l.val * r.val), 0) AS inner_product,
           a.val * inner_product AS val
    FROM a LEFT JOIN x l ON l.row_idx = a.row_idx
           LEFT JOIN x r ON r.row_idx = a.col_idx AND r.col_idx = l.col_idx
    GROUP BY a.row_idx, a.col_idx, a.val"""


def triangle_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the degree and triangle count of every vertex in A's sparsity graph, including hubs."""
    return masked.count_triangles(*read_matrices(spark, sf_dir, "cells_a"))


TRIANGLE_COUNTS_SQL = f"""
    WITH a AS {sql.canonical_cells("cells_a", "val IS NOT NULL AND row_idx <> col_idx")},
    links AS (SELECT row_idx AS i, col_idx AS j FROM a UNION SELECT col_idx, row_idx FROM a),
    closed AS (
        SELECT p.i, count(*) AS n
        FROM links p JOIN links q ON p.i = q.i AND p.j < q.j JOIN links r ON r.i = p.j AND r.j = q.j
        GROUP BY ALL)
    SELECT i AS idx, count(*) AS degree, coalesce(max(n), 0) AS n_triangles
    FROM links LEFT JOIN closed USING (i) GROUP BY ALL"""


def gram_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the upper triangle of transpose(A) * A, with the shared row count for each column pair."""
    return gram.upper_gram(read_finite_matrix(spark, sf_dir, "cells_a"))


GRAM_MATRIX_SQL = f"""
    SELECT row_idx, col_idx, val, n_terms AS n_shared FROM {sql.times(sql.transposed(_A), _A)}
    WHERE row_idx <= col_idx"""


def column_cosine_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the column pairs of A with a cosine similarity of at least 0.7."""
    return cosine_pairs(read_finite_matrix(spark, sf_dir, "cells_a"), 0.7)


COLUMN_COSINE_PAIRS_SQL = f"""
    WITH g AS ({GRAM_MATRIX_SQL}),
    norms AS (SELECT col_idx, sqrt(val) AS norm FROM g WHERE row_idx = col_idx AND val > 0)
    SELECT g.row_idx AS col_a, g.col_idx AS col_b, val / p.norm / q.norm AS cosine, n_shared
    FROM g JOIN norms p ON p.col_idx = g.row_idx JOIN norms q ON q.col_idx = g.col_idx
    WHERE g.row_idx < g.col_idx AND cosine >= 0.7"""


def column_covariance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the covariance and correlation of all column pairs of X."""
    return gram.covariance(read_finite_matrix(spark, sf_dir, "tall_cells"))


COLUMN_COVARIANCE_SQL = f"""
    WITH x AS {_X},
    grid AS (
        SELECT row_idx, unnest((SELECT list(DISTINCT col_idx) FROM x)) AS col_idx
        FROM (SELECT DISTINCT row_idx FROM x)),
    filled AS (
        SELECT row_idx, col_idx, coalesce(val, 0) AS val
        FROM grid LEFT JOIN x USING (row_idx, col_idx))
    SELECT p.col_idx AS col_a, q.col_idx AS col_b, covar_samp(p.val, q.val) AS covariance,
           covariance / nullif(stddev_samp(p.val) * stddev_samp(q.val), 0) AS correlation
    FROM filled p JOIN filled q ON p.row_idx = q.row_idx AND p.col_idx <= q.col_idx
    GROUP BY col_a, col_b"""


def sampled_gram_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate transpose(X) * X from a weighted sample of 2000 rows."""
    return gram.sampled_gram(read_finite_matrix(spark, sf_dir, "tall_cells"), 2000)


def dense_product_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's top five neighbors by inner product, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings").toDF("idx", "vector")
    is_valid = (F.size("vector") == _EMBEDDING_LENGTH) & F.forall("vector", is_finite)
    return top_inner_products(vectors.filter(is_valid), 5)


DENSE_PRODUCT_TOP_K_SQL = f"""
    WITH e AS (
        SELECT vec_id AS row_idx, generate_subscripts(embedding, 1) AS col_idx,
               unnest(embedding)::DOUBLE AS val
        FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)
    SELECT row_idx,
           (row_number() OVER (PARTITION BY row_idx ORDER BY val DESC, col_idx))::INT AS rank_no,
           col_idx, val
    FROM {sql.times("e", sql.transposed("e"))} WHERE row_idx <> col_idx QUALIFY rank_no <= 5"""
