"""Row-wise sparse multiplication that sums each output row in one task to avoid shuffling terms.

The left matrix is range-partitioned by row into bands with roughly equal cell counts. Each band
receives one compressed copy of every right row it references, however many of its cells reference
that row. Rows are never split, so callers must multiply very long rows by another method.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.operators.band_kernel import (
    PACKED_CELLS_SCHEMA,
    Cells,
    copy_rows,
    deal_rows,
    request_rows,
    sum_rows,
)
from matweave.operators.cells import CELL_COLUMNS, CELL_SCHEMA
from matweave.plans.load import choose_task_count

# A term adds at most one flat array element to its task, so a task can handle many more terms than rows.
_TERMS_PER_ROW = 16
_ACCURACY_PER_BAND = 20


def choose_band_count(spark: SparkSession, n_cells: int, n_terms: float) -> int:
    """Choose the number of bands for a product with ``n_terms`` terms and ``n_cells`` left cells."""
    return choose_task_count(spark, n_cells + n_terms / _TERMS_PER_ROW)


def _compute_band_bounds(cells: DataFrame, n_bands: int) -> np.ndarray:
    """Return the inclusive upper row bound of every band except the last."""
    if n_bands == 1:
        return np.empty(0, np.int64)
    fractions = [i / n_bands for i in range(1, n_bands)]
    bounds = cells.agg(
        F.percentile_approx("row_idx", fractions, _ACCURACY_PER_BAND * n_bands)
    ).first()[0]
    return np.unique(np.array(bounds or [], np.int64))


def multiply_in_bands(
    left: DataFrame,
    right: DataFrame,
    n_bands: int,
    finish: Callable[[Cells], pa.RecordBatch] = Cells.as_batch,
    schema: str = CELL_SCHEMA,
    upper: bool = False,
) -> DataFrame:
    """Multiply two staged, canonical matrices, returning only the upper triangle if ``upper`` is set.

    ``finish`` converts a chunk of complete output rows to a batch matching ``schema`` within the
    task. If ``right`` is the same DataFrame as ``left``, a band's rows are reused for both operands.
    """
    is_square = right is left
    left_bounds = _compute_band_bounds(left, n_bands)
    right_bounds = left_bounds if is_square else _compute_band_bounds(right, n_bands)

    def pack_cells(cells: DataFrame, kernel: Callable, **kwargs) -> DataFrame:
        return cells.select(*CELL_COLUMNS).mapInArrow(
            partial(kernel, **kwargs), PACKED_CELLS_SCHEMA
        )

    def partition_by_band(packed: DataFrame, bounds: np.ndarray) -> DataFrame:
        return packed.repartitionById(len(bounds) + 1, F.col("band").cast("int"))

    requests = pack_cells(
        left, request_rows, left_bounds=left_bounds, right_bounds=right_bounds
    )
    right_bands = partition_by_band(
        pack_cells(right, deal_rows, bounds=right_bounds).union(requests), right_bounds
    )
    serve_requests = partial(
        copy_rows, is_square=is_square, floors=left_bounds if upper else None
    )
    factors = right_bands.mapInArrow(serve_requests, PACKED_CELLS_SCHEMA)
    if not is_square:
        factors = factors.union(pack_cells(left, deal_rows, bounds=left_bounds))
    product = partition_by_band(factors, left_bounds).mapInArrow(
        partial(sum_rows, is_square=is_square, finish=finish), schema
    )
    return product.filter("row_idx <= col_idx") if upper else product
