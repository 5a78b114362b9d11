"""Output size and cost estimates for matrix products and product chains."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matweave.functions.draws import choice
from matweave.operators.cells import (
    COORDINATES,
    sparsity_pattern,
    split_sides,
    transpose,
)
from matweave.operators.product import multiply
from matweave.plans.load import SMALLEST_SHARE
from matweave.plans.profiles import count_cells_per_row_and_col
from matweave.plans.skew import lookup_join
from matweave.session import stage

# Minimum sample size in output cells, which gives a standard error of 1.6%.
_SAMPLED_CELLS = 4000


def _inner_index_stats(cells: DataFrame, by: list[str]) -> DataFrame:
    """Compute each matrix pair's total terms, maximum terms per inner index, and upper bound on terms per cell.

    A high-frequency inner index that occurs on only one side gets its own row, keyed by ``unmatched``.
    """
    axis_counts = count_cells_per_row_and_col(
        cells, [*by, "side"], is_canonical=True
    ).selectExpr(
        *by,
        "if(side = 'A', col_idx, row_idx) AS inner_idx",
        "if(side = 'A', n, 0) AS n_a",
        "if(side = 'B', n, 0) AS n_b",
    )
    # Rows of A and columns of B have a null inner index, so they form one group holding their maximum counts.
    max_counts = axis_counts.groupBy(*by, "inner_idx").agg(
        F.max("n_a").alias("a"), F.max("n_b").alias("b")
    )
    terms = F.expr("if(inner_idx IS NULL, 0, double(a) * b)")
    unmatched = F.expr(
        f"if(least(a, b) = 0 AND a + b > {SMALLEST_SHARE}, inner_idx, NULL) AS unmatched"
    )
    return max_counts.groupBy(*by, unmatched).agg(
        F.sum(terms).alias("terms"),
        F.max(terms).alias("most_terms"),
        F.expr("max(if(inner_idx IS NULL, least(a, b), 0)) AS terms_per_cell"),
    )


def estimate_nnz(cells: DataFrame, by: Sequence[str], seed: int = 0) -> DataFrame:
    """Estimate the number of cells in A * B for each ``by`` group, as ``nnz_estimate``.

    Rows of A and columns of B are hashed into buckets (the ``lane`` column) and joined only within
    a bucket. This samples each output cell with probability 1 / buckets, pairwise independently,
    using that fraction of the terms (based on Amossen, Campagna and Pagh, 2010). The bucket count is
    derived from lower bounds on the result, so a small product has one bucket and is counted exactly.

    Rows with null indices serve only to keep their group in the result.
    """
    by = list(by)
    cells = stage(cells.select(*by, "side", *COORDINATES).distinct())
    stats = stage(_inner_index_stats(cells, by))
    n_stats = stats.count()
    lower_bound = F.expr(
        "greatest(max(most_terms), try_divide(sum(terms), max(terms_per_cell)))"
    )
    bucket_counts = stats.groupBy(*by).agg(
        F.greatest(F.floor(lower_bound / _SAMPLED_CELLS), F.lit(1)).alias("lanes")
    )
    # Bucketing spreads out every inner index that has terms. Hot keys with no match are excluded from the join.
    unmatched_keys = stats.selectExpr(*by, "unmatched AS inner_idx")

    def assign_buckets(matrix: DataFrame, inner: str, outer: str) -> DataFrame:
        keyed = lookup_join(
            matrix.withColumnRenamed(inner, "inner_idx"),
            bucket_counts,
            by,
            [outer],
            "inner",
            n_stats,
        )
        keyed = lookup_join(
            keyed, unmatched_keys, [*by, "inner_idx"], [outer], "left_anti", n_stats
        )
        return keyed.withColumn(
            "lane", choice(F.col("lanes"), F.lit(seed), F.lit(outer), outer)
        )

    left, right = split_sides(cells)
    sampled_terms = assign_buckets(left, "col_idx", "row_idx").join(
        assign_buckets(right, "row_idx", "col_idx").drop("lanes").hint("merge"),
        ["inner_idx", "lane", *by],
    )
    sampled_cells = (
        sampled_terms.select(*by, "lanes", *COORDINATES).distinct().drop(*COORDINATES)
    )
    all_groups = bucket_counts.withColumn("lanes", F.lit(0))
    return (
        sampled_cells.unionByName(all_groups)
        .groupBy(*by)
        .agg(F.sum("lanes").alias("nnz_estimate"))
    )


def _left_first_cost(label: str, first: DataFrame, second: DataFrame, third: DataFrame):
    """Compute the cost of (first * second) * third. Multiplying sparsity patterns gives each cell's term count."""
    intermediate = multiply(first, second, is_canonical=True).selectExpr(
        "col_idx AS idx", "bigint(val) AS terms"
    )
    combined = intermediate.unionByName(
        third.selectExpr("row_idx AS idx"), allowMissingColumns=True
    )
    inner_counts = combined.groupBy("idx").agg(
        F.expr("sum(terms) AS terms"),
        F.expr("count(terms) AS n_formed"),
        F.expr("count_if(terms IS NULL) AS n_third"),
    )
    return inner_counts.agg(
        F.lit(label).alias("chain_order"),
        F.expr("nvl(sum(terms), 0) AS first_terms"),
        F.expr("nvl(sum(n_formed), 0) AS intermediate_cells"),
        F.expr("nvl(sum(n_formed * n_third), 0) AS second_terms"),
    )


def compute_chain_costs(a: DataFrame, b: DataFrame, x: DataFrame) -> DataFrame:
    """Compute exact multiplication counts for both evaluation orders of A * B * X and flag the ``cheapest``."""
    a, b, x = (stage(sparsity_pattern(cells)) for cells in (a, b, x))
    costs = _left_first_cost("(AB)X", a, b, x).unionByName(
        _left_first_cost("A(BX)", transpose(x), transpose(b), transpose(a))
    )
    total_terms = F.col("first_terms") + F.col("second_terms")
    return costs.withColumn("cheapest", F.rank().over(Window.orderBy(total_terms)) == 1)
