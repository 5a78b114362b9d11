"""Queries for canonicalizing, reshaping and profiling matrices before a run."""

from pyspark.sql import DataFrame, SparkSession

from matweave.operators.cells import union_sides, canonical_with_counts
from matweave.operators.declared import reshape
from matweave.plans import estimates, profiles
from matweave.plans.audit import audit_catalog
from matweave.queries import sql
from matweave.queries.dataset import (
    read_matrices,
    pair,
    read_scenario_cells,
    read_scenario_lines,
)
from matweave.sources.folders import MATRIX_KEY
from matweave.sources.tables import read_table


def coalesce_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Canonicalize A by summing duplicate entries, and include the entry count for each cell."""
    return canonical_with_counts(*read_matrices(spark, sf_dir, "cells_a"), "n_entries")


COALESCE_DUPLICATES_SQL = """
    SELECT row_idx, col_idx, sum(val) AS val, count(*) AS n_entries FROM cells_a
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL GROUP BY ALL"""


def reshape_to_declared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crop each scenario's matrices to their declared shape and convert to 1-based indices."""
    return reshape(
        read_scenario_cells(spark, sf_dir), read_table(spark, sf_dir, "scenarios")
    )


RESHAPE_TO_DECLARED_SQL = f"""
    WITH {sql.SCENARIO_CTES}
    SELECT scenario, side, row_idx + 1 AS row_idx, col_idx + 1 AS col_idx, val
    FROM cells JOIN {sql.DECLARED_SIZES} USING (scenario) WHERE {sql.WITHIN_DECLARED_SHAPE}"""


def infer_dims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the dimensions of each matrix in a single pass, without shuffling cells."""
    return profiles.infer_dimensions(read_scenario_cells(spark, sf_dir), MATRIX_KEY)


INFER_DIMS_SQL = f"""
    SELECT scenario, side, max(row_idx) + 1 AS n_rows, max(col_idx) + 1 AS n_cols
    FROM {sql.STRICT_CELLS} GROUP BY ALL"""


def matrix_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each matrix: dimensions, stored cell count, density and max cells per row and column."""
    return profiles.profile_matrices(read_scenario_cells(spark, sf_dir), MATRIX_KEY)


MATRIX_PROFILE_SQL = f"""
    WITH {sql.SCENARIO_CTES}
    SELECT scenario, side, max(row_idx) + 1 AS n_rows, max(col_idx) + 1 AS n_cols, count(*) AS nnz,
           if(n_rows > 0 AND n_cols > 0, nnz / n_rows / n_cols, NULL) AS density,
           max(in_row) AS max_row_cells, max(in_col) AS max_col_cells
    FROM (SELECT *, count(*) OVER (PARTITION BY scenario, side, row_idx) AS in_row,
                    count(*) OVER (PARTITION BY scenario, side, col_idx) AS in_col FROM cells)
    GROUP BY scenario, side"""


def catalog_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each scenario's files against the dimensions and density declared in the catalog."""
    return audit_catalog(
        read_table(spark, sf_dir, "scenarios"), read_scenario_cells(spark, sf_dir)
    )


CATALOG_AUDIT_SQL = f"""
    WITH {sql.SCENARIO_CTES},
    promised AS (
        SELECT scenario, unnest(['A', 'B']) AS side, n_rows, n_cols,
               CASE WHEN density >= 0.999999 THEN 'dense' WHEN density >= 0.3 THEN 'bernoulli'
                    ELSE 'exact' END AS regime,
               trunc(unnest([n_rows, n_cols])::DOUBLE * n_cols
                     * if(regime = 'dense', 1, density))::BIGINT AS n_expected
        FROM scenarios WHERE n_rows > 0 AND n_cols > 0 AND density >= 0 AND isfinite(density))
    SELECT scenario, side, regime, n_expected,
           count(*) FILTER ({sql.WITHIN_DECLARED_SHAPE}) AS n_inside, count(val) - n_inside AS n_outside,
           n_inside / nullif(n_expected, 0) AS share_of_expected
    FROM promised LEFT JOIN cells USING (scenario, side) GROUP BY scenario, side, regime, n_expected"""


def pair_conformance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each scenario's matrices are conformable and count unmatched cells."""
    return profiles.check_conformance(read_scenario_lines(spark, sf_dir), ["scenario"])


PAIR_CONFORMANCE_SQL = f"""
    WITH {sql.SCENARIO_CTES},
    marked AS (
        SELECT c.*, s.k FROM cells c LEFT JOIN (SELECT DISTINCT scenario, k FROM terms) s
          ON c.scenario = s.scenario AND s.k = if(side = 'A', col_idx, row_idx)
        WHERE side IN ('A', 'B'))
    SELECT scenario,
           max(col_idx) FILTER (side = 'A') + 1 AS a_cols,
           max(row_idx) FILTER (side = 'B') + 1 AS b_rows,
           count(DISTINCT k) AS n_shared,
           count(*) FILTER (side = 'A' AND k IS NULL) AS n_unmatched_a,
           count(*) FILTER (side = 'B' AND k IS NULL) AS n_unmatched_b,
           count(*) FILTER (row_idx < 0 OR col_idx < 0) AS n_negative,
           coalesce(n_negative = 0 AND a_cols <= b_rows, false) AS conformable
    FROM {sql.ALL_SCENARIOS} LEFT JOIN marked USING (scenario) GROUP BY scenario"""


def partial_product_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the partial products per scenario, before and after merging duplicate entries."""
    return profiles.count_product_terms(
        read_scenario_lines(spark, sf_dir), ["scenario"]
    )


PARTIAL_PRODUCT_COUNT_SQL = f"""
    WITH {sql.SCENARIO_CTES},
    per_k AS (SELECT scenario, k, count(*) AS n, sum(n_raw) AS n_raw FROM terms GROUP BY ALL)
    SELECT scenario, coalesce(sum(n), 0)::BIGINT AS n_terms,
           coalesce(sum(n_raw), 0)::BIGINT AS n_raw_terms, coalesce(max(n), 0) AS max_terms
    FROM {sql.ALL_SCENARIOS} LEFT JOIN per_k USING (scenario) GROUP BY ALL"""


def heavy_inner_indices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 inner indices (join keys) that generate the most partial products in A * B."""
    return profiles.heaviest_inner_indices(union_sides(*pair(spark, sf_dir)), 100)


HEAVY_INNER_INDICES_SQL = f"""
    WITH {sql.PAIR_CTES},
    loads AS (
        SELECT a.col_idx AS inner_idx, count(DISTINCT a.row_idx) AS n_a,
               count(DISTINCT b.col_idx) AS n_b, count(*) AS n_terms
        FROM a JOIN b ON a.col_idx = b.row_idx GROUP BY ALL)
    SELECT (row_number() OVER (ORDER BY n_terms DESC, inner_idx))::INT AS rank_no, *,
           n_terms / sum(n_terms) OVER () AS share
    FROM loads QUALIFY rank_no <= 100"""


def product_nnz_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cell count of each scenario's product from a small sample of partial products."""
    return estimates.estimate_nnz(read_scenario_lines(spark, sf_dir), ["scenario"])


def chain_order_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the number of scalar multiplications needed for (A * B) * X and A * (B * X)."""
    return estimates.compute_chain_costs(
        *read_matrices(spark, sf_dir, "cells_a", "cells_b", "tall_cells")
    )


def _order_cost_sql(label: str, first_product: str, second_product: str) -> str:
    return f"""
        SELECT '{label}' AS chain_order, coalesce(sum(n_terms), 0)::BIGINT AS first_terms,
               count(*) AS intermediate_cells,
               (SELECT coalesce(sum(n_terms), 0)::BIGINT FROM {second_product}) AS second_terms
        FROM {first_product}"""


CHAIN_ORDER_COST_SQL = f"""
    WITH {sql.PAIR_CTES}, x AS {sql.canonical_cells("tall_cells", "val IS NOT NULL")}, bx AS {sql.times("b", "x")}
    SELECT *, rank() OVER (ORDER BY first_terms + second_terms) = 1 AS cheapest
    FROM ({_order_cost_sql("(AB)X", "ab", sql.times("ab", "x"))}
          UNION ALL {_order_cost_sql("A(BX)", "bx", sql.times("a", "bx"))})"""
