"""Verify a stored product against its inputs without recomputing it (Freivalds, 1977)."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.functions.draws import uniform
from matweave.functions.numeric import is_finite
from matweave.operators.cells import canonical, drop_incomplete_cells, scale
from matweave.plans.skew import lookup_join
from matweave.session import stage

_PROBE_COLUMNS = [f"probe_{i}" for i in range(4)]
_CHECKSUM_COLUMNS = [*_PROBE_COLUMNS, "magnitude", "n_terms"]
# Rounding errors accumulate like a random walk; tolerate up to this multiple of their expected size.
_ROUNDING_MARGIN = 64


def _multiply_by_probes(cells: DataFrame, seed: int) -> DataFrame:
    """Multiply each cell by its entry in each random probe vector, drawn uniformly between 1 and 2."""
    val = F.col("val")
    return drop_incomplete_cells(cells).select(
        "row_idx",
        *(
            (val * (1 + uniform(F.lit(seed), F.lit(name), "col_idx"))).alias(name)
            for name in _PROBE_COLUMNS
        ),
        F.abs(val).alias("magnitude"),
        F.lit(1.0).alias("n_terms"),
    )


def flag_suspect_rows(
    left: DataFrame, right: DataFrame, product: DataFrame, seed: int = 0
) -> DataFrame:
    """Return a ``suspect`` flag for each ``row_idx`` of ``product``, set if it appears to differ from A * B.

    Compares A * (B * r) with product * r for several random vectors r, in time linear in the three
    matrices. A single incorrect cell is always detected; multiple errors in the same row are missed
    only if they cancel out in every probe.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _CHECKSUM_COLUMNS]
    right_checksums = (
        _multiply_by_probes(right, seed)
        .groupBy(F.col("row_idx").alias("col_idx"))
        .agg(*sum_exprs)
    )
    expected = lookup_join(
        canonical(left), stage(right_checksums), ["col_idx"], ["row_idx"]
    ).selectExpr(
        "row_idx",
        *(f"val * {name} AS {name}" for name in _PROBE_COLUMNS),
        "abs(val) * magnitude AS magnitude",
        "n_terms",
        "false AS claimed",
    )
    negated_actual = _multiply_by_probes(scale(product, -1.0), seed).withColumn(
        "claimed", F.lit(True)
    )
    residuals = (
        expected.unionByName(negated_actual)
        .groupBy("row_idx")
        .agg(*sum_exprs, F.bool_or("claimed").alias("claimed"))
    )
    max_residual = F.greatest(*(F.abs(name) for name in _PROBE_COLUMNS))
    tolerance = (
        _ROUNDING_MARGIN
        * sys.float_info.epsilon
        * F.sqrt("n_terms")
        * F.col("magnitude")
    )
    is_suspect = (max_residual > tolerance) | ~is_finite(max_residual)
    return residuals.filter("claimed").select("row_idx", is_suspect.alias("suspect"))
