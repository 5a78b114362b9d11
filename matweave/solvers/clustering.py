"""Markov clustering (van Dongen, 2000): expand, inflate and prune a transition matrix until it converges.

Every edge is included in the initial matrix. The pruning threshold applies to inflated values and
is relative to the row maximum, so a row of equal values is never pruned, regardless of its length.
"""

import sys
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matweave.operators.band_kernel import Cells
from matweave.operators.cells import (
    CELL_COLUMNS,
    CELL_SCHEMA,
    COORDINATES,
    canonical,
    drop_incomplete_cells,
    find_unused_index,
)
from matweave.operators.masked import expand_mask_by_row
from matweave.operators.product import mirrored, multiply
from matweave.operators.row_bands import choose_band_count, multiply_in_bands
from matweave.operators.tile_kernel import find_run_starts
from matweave.plans.load import choose_task_count
from matweave.plans.skew import lookup_join
from matweave.session import ScratchTables, stage
from matweave.solvers.iteration import ConvergenceError

# Pickle the pruning code by value, so that executors need numpy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows with at most this many cells are replicated in full and expanded within a single task.
SHORT_ROW = 256

# A row has converged when its maximum exceeds its sum of squares by less than this relative tolerance.
_SETTLED = 1e-3

_PRUNED_SCHEMA = (
    f"{CELL_SCHEMA}, is_faint boolean, n bigint, is_settled boolean, is_first boolean"
)


def _with_row_aggregate(
    cells: DataFrame, agg_expr: Column, n_rows: int | None = None
) -> DataFrame:
    """Join a per-row aggregate onto each cell. Unlike a window, this can split a long row across tasks."""
    return lookup_join(
        cells,
        cells.groupBy("row_idx").agg(agg_expr),
        ["row_idx"],
        ["col_idx"],
        n_records=n_rows,
    )


def _normalize_rows(cells: DataFrame, n_rows: int | None = None) -> DataFrame:
    return _with_row_aggregate(cells, F.sum("val").alias("total"), n_rows).selectExpr(
        *COORDINATES, "val / total AS val"
    )


def _build_initial_flow(cells: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Build the undirected graph's transition matrix, giving each node a self-loop of its maximum edge weight."""
    endpoints = F.least(*COORDINATES).alias("low"), F.greatest(*COORDINATES).alias(
        "high"
    )
    undirected_weight = F.expr(
        "abs(sum(if(row_idx < col_idx, val, 0))) + abs(sum(if(row_idx > col_idx, val, 0)))"
    )
    edges = mirrored(
        scratch.stage(
            drop_incomplete_cells(cells)
            .groupBy(*endpoints)
            .agg(undirected_weight)
            .toDF(*CELL_COLUMNS)
        )
    )
    loop_weight = "if(max(val) > 0, max(val), 1)"
    row_stats = scratch.stage(
        edges.groupBy("row_idx").agg(
            F.expr(f"{loop_weight} AS val"),
            F.expr(f"sum(val) + {loop_weight} AS total"),
        )
    )
    transitions = lookup_join(
        edges.filter("val > 0"), row_stats.drop("val"), ["row_idx"], ["col_idx"]
    )
    transitions = transitions.unionByName(
        row_stats.withColumn("col_idx", F.col("row_idx"))
    )
    return transitions.selectExpr(*COORDINATES, "val / total AS val")


def _aggregate_per_row(
    ufunc: np.ufunc, values: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Aggregate ``values`` by row and repeat the result for each cell in the row."""
    row_starts = find_run_starts(rows)[: len(rows)]
    return np.repeat(
        ufunc.reduceat(values, row_starts), np.diff(row_starts, append=len(rows))
    )


def _prune_and_inflate(
    expanded: Cells, cut: float, inflation: float, reserve_col: int | None
) -> pa.RecordBatch:
    """Prune, inflate and normalize complete expanded rows, appending the stats of ``_compute_row_stats``.

    A row with a cell in ``reserve_col`` is partial: any column may still increase by up to that
    value. Only cells that would stay below ``cut`` even then are pruned, and ``is_faint`` indicates
    that no new cell could reach ``cut``. All other rows are final and have a null ``is_faint``.
    """
    rows, cols, vals = expanded
    is_reserve = (
        np.zeros(len(cols), bool) if reserve_col is None else cols == reserve_col
    )
    is_partial = _aggregate_per_row(np.logical_or, is_reserve, rows)
    max_gain = _aggregate_per_row(np.add, np.where(is_reserve, vals, 0), rows)
    row_max = _aggregate_per_row(np.maximum, np.where(is_reserve, 0, vals), rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        keep_idx = np.flatnonzero(~(is_reserve | ((vals + max_gain) / row_max < cut)))
        keep_idx = keep_idx[np.lexsort((cols[keep_idx], rows[keep_idx]))]
        (rows, cols, vals), is_partial, max_gain, row_max = (
            expanded.at(keep_idx),
            is_partial[keep_idx],
            max_gain[keep_idx],
            row_max[keep_idx],
        )
        inflated = (vals / row_max) ** inflation
        vals = np.where(
            is_partial, vals, inflated / _aggregate_per_row(np.add, inflated, rows)
        )
        convergence_gap = (
            _aggregate_per_row(np.maximum, vals, rows)
            / _aggregate_per_row(np.add, vals * vals, rows)
            - 1
        )
    return (
        Cells(rows, cols, vals)
        .as_batch()
        .append_column("is_faint", pa.array(max_gain < cut * row_max, mask=~is_partial))
        .append_column(
            "n", pa.array(_aggregate_per_row(np.add, np.ones_like(rows), rows))
        )
        .append_column("is_settled", pa.array(convergence_gap < _SETTLED))
        .append_column(
            "is_first", pa.array(cols == _aggregate_per_row(np.minimum, cols, rows))
        )
    )


def _compute_row_stats(flow: DataFrame) -> DataFrame:
    """Return each row's cell count (``n``) and convergence flag (``is_settled``)."""
    convergence_gap = F.expr("max(val) / sum(val * val) - 1")
    return flow.groupBy("row_idx").agg(
        F.count("*").alias("n"), (convergence_gap < _SETTLED).alias("is_settled")
    )


@dataclass(frozen=True)
class _MclIteration:
    """One round of expansion, inflation and pruning, with two equivalent execution plans."""

    inflation: float
    least_share: float

    def _cut(self) -> float:
        """Return the pruning threshold before inflation, as a fraction of the row maximum."""
        return self.least_share ** (1 / self.inflation)

    def _in_bands(
        self,
        flow: DataFrame,
        n_cells: int,
        n_terms: float,
        reserve_col: int | None = None,
    ) -> DataFrame:
        postprocess = partial(
            _prune_and_inflate,
            cut=self._cut(),
            inflation=self.inflation,
            reserve_col=reserve_col,
        )
        n_bands = choose_band_count(flow.sparkSession, n_cells, n_terms)
        return multiply_in_bands(flow, flow, n_bands, postprocess, _PRUNED_SCHEMA)

    def in_place(self, flow: DataFrame, n_cells: int, n_terms: float) -> DataFrame:
        """Run one iteration on short rows. Each band fetches the rows it references once and prunes locally."""
        return self._in_bands(flow, n_cells, n_terms).drop("is_faint")

    def _finish_short(self, partial_sums: DataFrame, n_cells: int) -> DataFrame:
        """Sum, prune and inflate rows of bounded length in a single shuffle."""
        expanded = canonical(
            partial_sums.repartition(
                choose_task_count(partial_sums.sparkSession, n_cells), "row_idx"
            )
        )
        row_window = Window.partitionBy("row_idx")
        pruned = expanded.withColumn(
            "val", F.col("val") / F.max("val").over(row_window)
        ).filter(F.col("val") >= self._cut())
        inflated = F.pow("val", self.inflation)
        return pruned.withColumn("val", inflated / F.sum(inflated).over(row_window))

    def _finish_long(
        self, partial_sums: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Sum, prune and inflate rows of any length."""
        expanded = scratch.stage(canonical(partial_sums))
        row_maxima = scratch.stage(
            expanded.groupBy("row_idx").agg(F.max("val").alias("peak"))
        )
        n_rows = row_maxima.count()
        joined = lookup_join(
            expanded, row_maxima, ["row_idx"], ["col_idx"], n_records=n_rows
        )
        pruned = joined.selectExpr(*COORDINATES, "val / peak AS val").filter(
            F.col("val") >= self._cut()
        )
        return _normalize_rows(
            scratch.stage(pruned.withColumn("val", F.pow("val", self.inflation))),
            n_rows,
        )

    def spread_out(
        self, flow: DataFrame, n_rows: int, scratch: ScratchTables
    ) -> DataFrame:
        """Run one iteration on rows of any length, avoiding quadratic blowup at high-degree nodes.

        Transitions between short rows are summed in bands, and the rest with skew-safe joins.
        A transition through a wide row adds at most its probability times that row's maximum to any
        cell. If a row's total from such transitions is below the pruning threshold, they cannot
        create a cell that survives pruning, so they are added only to cells produced by the row's
        other transitions. The result is staged in ``scratch``.
        """
        row_stats = scratch.stage(
            flow.groupBy("row_idx").agg(
                F.max("val").alias("peak"), F.count("*").alias("n")
            )
        )
        is_wide = F.col("n") > SHORT_ROW
        n_wide, n_cells, n_terms = row_stats.agg(
            F.count_if(is_wide),
            F.sum("n"),
            F.sum(F.when(is_wide, 1).otherwise(F.pow("n", 2))),
        ).first()

        def join_wide_indices(cells: DataFrame, join_key: str, how: str) -> DataFrame:
            return lookup_join(
                cells,
                row_stats.filter(is_wide).select("row_idx").toDF(join_key),
                [join_key],
                COORDINATES,
                how,
                n_wide,
            )

        short, wide = (
            join_wide_indices(flow, "row_idx", how)
            for how in ("left_anti", "left_semi")
        )
        # In the banded product, replace each wide row with its maximum, stored in a sentinel column.
        reserve_col = find_unused_index(
            flow.select(F.explode(F.array(*COORDINATES)).alias("idx")), "idx"
        )
        upper_bounds = (
            row_stats.filter(is_wide)
            .select("row_idx", F.lit(reserve_col).cast("long"), "peak")
            .toDF(*CELL_COLUMNS)
        )
        banded = scratch.stage(
            self._in_bands(
                short.unionByName(upper_bounds), n_cells, n_terms, reserve_col
            )
        )

        weak_rows = scratch.stage(
            banded.filter("is_faint").select("row_idx", "is_faint").distinct()
        )
        into_wide = lookup_join(
            join_wide_indices(short, "col_idx", "left_semi"),
            weak_rows,
            ["row_idx"],
            ["col_idx"],
            "left",
        )
        into_wide = scratch.stage(
            into_wide.fillna({"is_faint": False}).select(*CELL_COLUMNS, "is_faint")
        )
        target_stats = row_stats.select(
            F.col("row_idx").alias("col_idx"), "peak", is_wide.alias("is_wide")
        )
        from_wide = scratch.stage(
            lookup_join(wide, target_stats, ["col_idx"], ["row_idx"], n_records=n_rows)
        )
        is_below_threshold = F.expr(
            "sum(if(is_wide, val * peak, 0))"
        ) < self._cut() * F.expr("max(val * peak)")
        from_wide = _with_row_aggregate(
            from_wide, is_below_threshold.alias("are_faint"), n_wide
        )
        from_wide = scratch.stage(
            from_wide.selectExpr(*CELL_COLUMNS, "is_wide AND are_faint AS is_faint")
        )

        def filter_cells(cells: DataFrame, condition: str) -> DataFrame:
            return cells.filter(condition).select(*CELL_COLUMNS)

        def add_weak_terms(expanded: DataFrame, transitions: DataFrame) -> DataFrame:
            if (weak_transitions := filter_cells(transitions, "is_faint")).isEmpty():
                return expanded
            return expanded.union(
                expand_mask_by_row(
                    expanded.select(*COORDINATES), weak_transitions, wide
                ).select(*CELL_COLUMNS)
            )

        strong_terms = multiply(
            filter_cells(into_wide.union(from_wide), "NOT is_faint"),
            flow,
            is_canonical=True,
        )
        long_rows = add_weak_terms(scratch.stage(strong_terms), from_wide).union(
            filter_cells(banded, "NOT is_faint")
        )
        candidates = filter_cells(banded, "is_faint")
        short_rows = self._finish_short(
            add_weak_terms(candidates, into_wide), candidates.count()
        )
        remaining_rows = scratch.stage(
            short_rows.unionByName(self._finish_long(long_rows, scratch))
        )
        return filter_cells(banded, "is_faint IS NULL").unionByName(remaining_rows)


def _assign_clusters(flow: DataFrame) -> DataFrame:
    """Assign each node to a cluster, ignoring cells below half the row maximum, which are still decaying."""
    attractor_edges = _with_row_aggregate(flow, F.max("val").alias("peak")).filter(
        "val >= peak / 2"
    )
    members = stage(
        attractor_edges.groupBy(F.expr("row_idx AS idx")).agg(
            F.expr("min(col_idx) AS cluster_id"),
            F.expr("bool_or(col_idx = row_idx) AS is_attractor"),
        )
    )
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return lookup_join(members, sizes, ["cluster_id"], ["idx"]).select(
        *members.columns, "cluster_size"
    )


def markov_clusters(
    cells: DataFrame,
    inflation: float = 2.0,
    least_share: float = 0.003,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster a graph and return ``cluster_id``, ``is_attractor`` and ``cluster_size`` for each ``idx``.

    A higher ``inflation`` gives smaller clusters. Inflated values below ``least_share`` times the
    row maximum are pruned. A cluster's ID is the smallest index among its attractors.
    """
    if inflation <= 1 or not 0 < least_share < 1:
        raise ValueError(
            "inflation must exceed 1 and least_share must lie between 0 and 1"
        )
    spark = cells.sparkSession
    step = _MclIteration(inflation, least_share)
    size_aggs = [
        F.expr(f"nvl({agg_sql}, 0)")
        for agg_sql in ("max(n)", "sum(n)", "sum(pow(n, 2))")
    ]
    with ExitStack() as stack:
        scratch = stack.enter_context(ScratchTables(spark, compact=True))
        flow = scratch.stage(_build_initial_flow(cells, scratch))
        row_stats, was_converged = _compute_row_stats(flow), False
        for _ in range(max_iterations):
            n_rows, n_converged, max_row_length, n_cells, n_terms = row_stats.agg(
                F.count("*"), F.count_if("is_settled"), *size_aggs
            ).first()
            # Uniform weights pass the convergence check from the start, so require two consecutive passes.
            if was_converged and n_converged == n_rows:
                return _assign_clusters(flow)
            was_converged = n_converged == n_rows
            # Drop the previous iteration's scratch tables as soon as the next flow matrix is staged.
            with stack.pop_all():
                scratch = stack.enter_context(ScratchTables(spark, compact=True))
                if max_row_length <= SHORT_ROW:
                    next_flow = scratch.stage(step.in_place(flow, n_cells, n_terms))
                    flow, row_stats = next_flow.select(*CELL_COLUMNS), next_flow.filter(
                        "is_first"
                    )
                else:
                    flow = step.spread_out(flow, n_rows, scratch)
                    row_stats = _compute_row_stats(flow)
    raise ConvergenceError(f"the flow still changes after {max_iterations} iterations")
