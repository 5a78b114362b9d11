"""Profiling reports on matrices and matrix pairs, for review before running a multiplication.

DataFrames with multiple matrices have a ``side`` column: A for the left operand and B for the right.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matweave.functions.draws import choice
from matweave.functions.numeric import size_from_max_index, sum_or_zero
from matweave.operators.cells import COORDINATES, drop_incomplete_cells
from matweave.plans.load import choose_task_count
from matweave.session import stage

_STRETCH_ROWS = 1000
# A task stores entries for a cell, its row and its column in both the partial and final hash tables.
_ENTRIES_PER_CELL = 6


def infer_dimensions(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Infer each matrix's ``n_rows`` and ``n_cols`` as its maximum indices plus 1."""
    return cells.groupBy(*by).agg(
        size_from_max_index(F.max("row_idx")).alias("n_rows"),
        size_from_max_index(F.max("col_idx")).alias("n_cols"),
    )


def _repartition_by_key(df: DataFrame, n_tasks: int, *keys: Column | str) -> DataFrame:
    return df.withColumn("_task", choice(n_tasks, *keys).cast("int")).repartitionById(
        n_tasks, "_task"
    )


def _deduplicate_and_repartition(
    cells: DataFrame, keys: Sequence[str], is_canonical: bool
) -> tuple[DataFrame, int]:
    """Return the distinct ``keys`` in partitions sized by cell count, along with the partition count.

    File splits and adaptive partitions are sized in compressed bytes. Indices compress so well that
    a task's hash table would be many times larger than that size.
    """
    cells = cells.select(*keys) if is_canonical else stage(cells.select(*keys))
    n_tasks = choose_task_count(cells.sparkSession, _ENTRIES_PER_CELL * cells.count())
    if is_canonical:
        return _repartition_by_key(cells, n_tasks, *keys), n_tasks
    # Deduplicate within file chunks first, so that a heavily duplicated cell cannot skew a task.
    chunk_key = "_metadata.file_path", F.expr(
        f"_metadata.row_index div {_STRETCH_ROWS}"
    )
    return (
        _repartition_by_key(
            _repartition_by_key(cells, n_tasks, *chunk_key).distinct(), n_tasks, *keys
        ).distinct(),
        n_tasks,
    )


def count_cells_per_row_and_col(
    cells: DataFrame, by: Sequence[str], is_canonical: bool = False
) -> DataFrame:
    """Count the distinct coordinates in each row and each column as ``n``; the other index is null.

    Set ``is_canonical`` only if the matrices are staged and have no duplicate coordinates.
    """
    keys = [*by, *COORDINATES]
    coordinates, n_tasks = _deduplicate_and_repartition(cells, keys, is_canonical)
    stack_sql = "stack(2, true, row_idx, NULL, false, NULL, col_idx) AS (_is_row, row_idx, col_idx)"

    def sum_within_partitions(counts: DataFrame) -> DataFrame:
        return counts.groupBy("_task", "_is_row", *keys).agg(F.sum("n").alias("n"))

    partial_counts = sum_within_partitions(
        coordinates.select("_task", *by, F.expr(stack_sql), F.lit(1).alias("n"))
    )
    return sum_within_partitions(
        _repartition_by_key(partial_counts, n_tasks, *keys)
    ).select(*keys, "n")


def count_for_axis(axis: str) -> Column:
    """Return ``n`` from ``count_cells_per_row_and_col`` for the given axis, and null for the other axis."""
    return F.when(F.col(axis).isNotNull(), F.col("n"))


def profile_matrices(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each matrix's dimensions, stored cell count, density and maximum cells per row and column."""
    max_row = F.max("row_idx")
    max_col = F.max("col_idx")
    nnz = sum_or_zero(count_for_axis("row_idx"))
    density = F.when(
        (max_row >= 0) & (max_col >= 0), nnz / (max_row + 1.0) / (max_col + 1.0)
    )
    return (
        count_cells_per_row_and_col(drop_incomplete_cells(cells), by)
        .groupBy(*by)
        .agg(
            size_from_max_index(max_row).alias("n_rows"),
            size_from_max_index(max_col).alias("n_cols"),
            nnz.alias("nnz"),
            density.alias("density"),
            F.max(count_for_axis("row_idx")).alias("max_row_cells"),
            F.max(count_for_axis("col_idx")).alias("max_col_cells"),
        )
    )


def count_by_inner_index(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct coordinates (n_a, n_b) and raw entries (raw_a, raw_b) per inner index (A's column, B's row).

    Rows with null indices are not counted, but keep their group in the result.
    """
    entry_counts = cells.groupBy(*by, "side", *COORDINATES).agg(
        F.count("row_idx").alias("entries")
    )
    inner_idx = F.expr("if(side = 'A', col_idx, row_idx) AS inner_idx")
    return entry_counts.groupBy(*by, inner_idx).agg(
        F.expr("count_if(side = 'A' AND entries > 0) AS n_a"),
        F.expr("count_if(side = 'B' AND entries > 0) AS n_b"),
        F.expr("sum(if(side = 'A', entries, 0)) AS raw_a"),
        F.expr("sum(if(side = 'B', entries, 0)) AS raw_b"),
        F.expr(
            "count_if(side IN ('A', 'B') AND least(row_idx, col_idx) < 0) AS n_negative"
        ),
    )


def check_conformance(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Check whether each matrix pair is conformable, and count its cells with no join match."""
    pair_stats = (
        count_by_inner_index(cells, by)
        .groupBy(*by)
        .agg(
            size_from_max_index(F.expr("max(inner_idx) FILTER (WHERE n_a > 0)")).alias(
                "a_cols"
            ),
            size_from_max_index(F.expr("max(inner_idx) FILTER (WHERE n_b > 0)")).alias(
                "b_rows"
            ),
            F.expr("count_if(n_a > 0 AND n_b > 0) AS n_shared"),
            F.expr("sum(if(n_b = 0, n_a, 0)) AS n_unmatched_a"),
            F.expr("sum(if(n_a = 0, n_b, 0)) AS n_unmatched_b"),
            F.expr("sum(n_negative) AS n_negative"),
        )
    )
    return pair_stats.withColumn(
        "conformable", F.expr("n_negative = 0 AND (a_cols <= b_rows) IS TRUE")
    )


def count_product_terms(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each product's scalar multiplications, with and without deduplicating coordinates."""
    return (
        count_by_inner_index(cells, by)
        .groupBy(*by)
        .agg(
            F.expr("nvl(sum(n_a * n_b), 0) AS n_terms"),
            F.expr("nvl(sum(raw_a * raw_b), 0) AS n_raw_terms"),
            F.expr("nvl(max(n_a * n_b), 0) AS max_terms"),
        )
    )


def heaviest_inner_indices(cells: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` inner indices by term count, each with its rank and ``share`` of all terms."""
    term_counts = count_by_inner_index(cells).selectExpr(
        "inner_idx", "n_a", "n_b", "n_a * n_b AS n_terms"
    )
    term_counts = stage(term_counts.filter("n_terms > 0"))
    total_terms = (
        term_counts.agg(F.sum(F.col("n_terms").cast("double"))).first()[0] or 1.0
    )
    sort_order = F.desc("n_terms"), F.asc("inner_idx")
    return (
        term_counts.orderBy(*sort_order)
        .limit(k)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"),
            "*",
            (F.col("n_terms") / total_terms).alias("share"),
        )
    )
