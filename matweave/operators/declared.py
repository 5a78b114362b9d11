"""Enforce declared matrix shapes: A is ``n_rows`` x ``n_cols`` and B is ``n_cols`` x ``n_cols``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.operators.cells import (
    COORDINATES,
    canonical,
    is_within_bounds,
    shift_indices,
)
from matweave.plans.skew import lookup_join

# Default row and column count for scenarios with no declared shape.
DEFAULT_SIZE = 2000


def with_declared_size(
    df: DataFrame, catalog: DataFrame, row_id_cols: Sequence[str]
) -> DataFrame:
    """Add ``n_rows`` and ``n_cols`` by looking up each row's scenario in ``catalog``."""
    sizes = catalog.select("scenario", "n_rows", "n_cols")
    return lookup_join(df, sizes, ["scenario"], row_id_cols, "left").fillna(
        DEFAULT_SIZE, ["n_rows", "n_cols"]
    )


def is_within_declared_size(n_rows: Column | int, n_cols: Column | int) -> Column:
    """Check whether a cell's 0-based indices are within the declared shape for its ``side`` (A or B)."""
    return is_within_bounds(
        F.when(F.col("side") == "A", n_rows).otherwise(n_cols), n_cols
    )


def filter_to_declared_shape(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep cells of sides A and B whose 0-based indices are within their declared shape."""
    with_sizes = with_declared_size(
        cells.filter("side IN ('A', 'B')"), catalog, COORDINATES
    )
    return with_sizes.filter(
        is_within_declared_size(F.col("n_rows"), F.col("n_cols"))
    ).drop("n_rows", "n_cols")


def reshape(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return canonical matrices filtered to their declared shape, with 1-based indices."""
    return shift_indices(
        canonical(filter_to_declared_shape(cells, catalog), ["scenario", "side"])
    )
