"""Basic operations on sparse matrices in coordinate (COO) format.

A matrix is a DataFrame of cells: ``row_idx`` bigint, ``col_idx`` bigint and ``val`` double.

Values at duplicate coordinates are summed. Explicit zeros are treated like any other cell, and
missing cells do not contribute to a product. Where a function accepts ``by``, those grouping
columns identify separate matrices within one DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.functions.numeric import is_finite

COORDINATES = ["row_idx", "col_idx"]
CELL_COLUMNS = [*COORDINATES, "val"]
CELL_SCHEMA = "row_idx bigint, col_idx bigint, val double"


def as_cells(df: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """Select three columns and cast them to the cell schema."""
    return df.select(
        F.col(row).cast("long").alias("row_idx"),
        F.col(col).cast("long").alias("col_idx"),
        F.col(value).cast("double").alias("val"),
    )


def drop_incomplete_cells(cells: DataFrame) -> DataFrame:
    """Drop cells with a null index or value."""
    return cells.filter(
        "row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL"
    )


def filter_finite_cells(cells: DataFrame) -> DataFrame:
    """Keep complete cells whose value is neither NaN nor infinite."""
    return drop_incomplete_cells(cells).filter(is_finite(F.col("val")))


def canonical(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete cells and sum duplicates, returning one cell per coordinate."""
    return (
        drop_incomplete_cells(cells)
        .groupBy(*by, *COORDINATES)
        .agg(F.sum("val").alias("val"))
    )


def canonical_with_counts(cells: DataFrame, count_col: str) -> DataFrame:
    """Like ``canonical``, but also return the number of summed values in ``count_col``."""
    return (
        drop_incomplete_cells(cells)
        .groupBy(*COORDINATES)
        .agg(F.sum("val").alias("val"), F.count("*").alias(count_col))
    )


def sparsity_pattern(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a matrix with a 1 at every stored coordinate."""
    return (
        drop_incomplete_cells(cells)
        .select(*by, *COORDINATES)
        .distinct()
        .withColumn("val", F.lit(1.0))
    )


def transpose(cells: DataFrame) -> DataFrame:
    """Swap row and column indices. Other DataFrame columns are unchanged."""
    return cells.withColumns({"row_idx": F.col("col_idx"), "col_idx": F.col("row_idx")})


def scale(cells: DataFrame, factor: Column | float) -> DataFrame:
    """Multiply every value by ``factor``."""
    return cells.withColumn("val", F.col("val") * factor)


def abs_values(cells: DataFrame) -> DataFrame:
    """Return the element-wise absolute value of the matrix."""
    return canonical(cells).withColumn("val", F.abs("val"))


def drop_zeros(cells: DataFrame) -> DataFrame:
    """Keep cells with a nonzero value, including NaN."""
    return cells.filter(F.col("val") != 0)


def shift_indices(cells: DataFrame, offset: int = 1) -> DataFrame:
    """Add ``offset`` to both indices. The default converts 0-based indices to 1-based."""
    return cells.withColumns({axis: F.col(axis) + offset for axis in COORDINATES})


def is_within_bounds(n_rows: Column | int, n_cols: Column | int) -> Column:
    """Check whether a cell's 0-based indices are within an ``n_rows`` x ``n_cols`` matrix."""
    row, col = F.col("row_idx"), F.col("col_idx")
    return (row >= 0) & (row < n_rows) & (col >= 0) & (col < n_cols)


def indices(cells: DataFrame) -> DataFrame:
    """Return the distinct row and column indices in a single ``idx`` column."""
    return cells.select(F.explode(F.array(*COORDINATES)).alias("idx")).distinct()


def split_sides(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame on its ``side`` column into the left matrix A and the right matrix B."""
    left, right = (cells.filter(F.col("side") == side).drop("side") for side in "AB")
    return left, right


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both matrices, setting ``side`` to A for the left and B for the right."""
    return left.withColumn("side", F.lit("A")).unionByName(
        right.withColumn("side", F.lit("B"))
    )


def find_unused_index(cells: DataFrame, axis: str) -> int:
    """Return an unused index on ``axis`` for adding a new row or column."""
    max_index = cells.agg(F.max(axis)).first()[0] or 0
    if max_index < 2**63 - 1:
        return max_index + 1
    predecessors = cells.select(F.try_subtract(axis, F.lit(1))).dropna()
    return predecessors.subtract(cells.select(axis)).first()[0]
