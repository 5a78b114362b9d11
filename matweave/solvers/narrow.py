"""Summary statistics for matrices with few enough columns to be solved on the driver."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from matweave.operators.gram import scatter

# Maximum column count for collecting the Gram matrix (8 MB at this width). Wider matrices use iterative solvers.
MAX_WIDTH = 1000


class Moments(NamedTuple):
    """A matrix's column indices in ascending order, with their means and centered Gram (scatter) matrix."""

    columns: np.ndarray
    means: np.ndarray
    scatter: np.ndarray


def collect_moments(cells: DataFrame, shape: tuple[int, int]) -> Moments:
    """Aggregate a staged, canonical matrix on the cluster and collect its moments. The caller must check ``shape``."""
    means, upper_triangle = scatter(cells, shape)
    col_indices, means = (
        values.to_numpy() for values in means.toArrow().sort_by("col_idx").columns
    )
    rows, cols, vals = (
        values.to_numpy() for values in upper_triangle.toArrow().columns
    )
    rows = np.searchsorted(col_indices, rows)
    cols = np.searchsorted(col_indices, cols)
    scatter_matrix = np.zeros((len(col_indices), len(col_indices)))
    scatter_matrix[rows, cols] = scatter_matrix[cols, rows] = vals
    return Moments(col_indices, means, scatter_matrix)
