"""Iterative sparse matrix algorithms: power iteration, PageRank and breadth-first search."""

import itertools
import math
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.functions.numeric import sum_or_zero
from matweave.operators.cells import indices, abs_values, sparsity_pattern, transpose
from matweave.operators.operands import Operands
from matweave.plans.skew import lookup_join
from matweave.session import CheckpointManager, create_local_df, stage
from matweave.solvers.iteration import LinearOperator

# Number of BFS iterations between attempts to double the stride. The stride doubles only if
# squaring the adjacency matrix takes at most _SQUARING_BUDGET terms per cell of the original matrix.
_ITERATIONS_PER_STRIDE = 4
_SQUARING_BUDGET = 8
# Number of BFS level DataFrames at which they are compacted into one staged table.
_MAX_LEVEL_TABLES = 32


def compute_dominant_eigenvector(cells: DataFrame, iterations: int) -> DataFrame:
    """Run power iteration on the absolute values of a matrix, starting from an all-ones vector.

    Returns one row per ``idx``: ``val`` is its entry in the resulting unit vector, and ``growth``
    is the last norm, which approaches the dominant eigenvalue.
    """
    weights = stage(abs_values(cells))
    checkpoints = CheckpointManager(cells.sparkSession)
    vector = indices(weights).withColumn("x", F.lit(1.0))
    norm = 0.0
    with LinearOperator(weights) as matrix:
        for _ in range(iterations):
            product = checkpoints.save(matrix.times(vector))
            norm = math.sqrt(product.agg(sum_or_zero(F.expr("x * x"))).first()[0])
            vector = product.withColumn("x", F.col("x") / norm if norm else F.lit(0.0))
    full_vector = indices(weights).join(vector, "idx", "left")
    return full_vector.select(
        "idx", F.expr("nvl(x, 0) AS val"), F.lit(norm).alias("growth")
    )


def pagerank(cells: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of each ``idx``, treating cell (i, j) as an edge from i to j."""
    weights = stage(abs_values(cells))
    n_nodes = max(1, indices(weights).count())
    row_sums = stage(
        weights.groupBy("row_idx").agg(F.sum("val").alias("total")).filter("total > 0")
    )
    normalized = lookup_join(weights, row_sums, ["row_idx"], ["col_idx"]).withColumn(
        "val", F.expr("val / total")
    )
    checkpoints = CheckpointManager(cells.sparkSession)

    # A score is the sum of incoming contributions plus a uniform share of the teleport and dangling mass.
    contributions = create_local_df(cells.sparkSession, [], "idx bigint, x double")
    base_score = 1 / n_nodes
    agg_exprs = F.expr("sum(val * nvl(x, 0)) AS x"), F.expr("sum(val) AS ones")
    with LinearOperator(
        stage(transpose(normalized.drop("total")))
    ) as transition_matrix:
        for _ in range(iterations):
            by_target = transition_matrix.join(contributions, "left").groupBy(
                F.col("row_idx").alias("idx")
            )
            sums = checkpoints.save(by_target.agg(*agg_exprs))
            contributions = sums.select(
                "idx", (damping * (F.col("x") + base_score * F.col("ones"))).alias("x")
            )
            base_score = (1 - contributions.agg(sum_or_zero("x")).first()[0]) / n_nodes
    full_vector = indices(weights).join(contributions, "idx", "left")
    return full_vector.select("idx", (F.expr("nvl(x, 0)") + base_score).alias("score"))


def find_densest_column(cells: DataFrame) -> int | None:
    """Return the column with the most coordinates (lowest index on ties), or None if there are no cells."""
    column_counts = sparsity_pattern(cells).groupBy("col_idx").count()
    densest = column_counts.orderBy(F.desc("count"), "col_idx").first()
    return None if densest is None else densest.col_idx


def _square_adjacency(
    edges: DataFrame, visited: DataFrame, budget: int
) -> DataFrame | None:
    """Return the two-hop edges from unvisited indices, or None if that takes more than ``budget`` terms."""
    unvisited_edges = lookup_join(
        edges,
        visited.selectExpr("idx AS row_idx"),
        ["row_idx"],
        ["col_idx"],
        "left_anti",
    )
    operands = Operands(unvisited_edges, edges, is_canonical=True)
    return (
        stage(sparsity_pattern(operands.terms()))
        if operands.load.n_pairs <= budget
        else None
    )


def compute_hop_distances(cells: DataFrame, target: int | None) -> DataFrame:
    """Compute the minimum ``hops`` from each ``idx`` to ``target``, where cell (i, j) is an edge from i to j.

    Runs a reverse breadth-first search from the target. On sparse, high-diameter graphs it periodically
    squares the adjacency matrix to resolve several levels at once: an index whose distance lies in the
    next ``stride`` levels has a walk of exactly ``stride`` hops into the last ``stride`` levels.
    """
    edges = original_edges = stage(sparsity_pattern(cells))
    frontier = create_local_df(
        cells.sparkSession, [(target, 0)], "idx bigint, hops int"
    )
    levels = [frontier]
    visited = frontier
    stride = 1
    depth = 0
    with ExitStack() as stack:
        adjacency = stack.enter_context(LinearOperator(edges))
        budget = _SQUARING_BUDGET * adjacency.count
        for iteration in itertools.count(1):
            by_source = adjacency.join(frontier).groupBy(F.col("row_idx").alias("idx"))
            candidates = by_source.agg((F.min("hops") + stride).alias("hops"))
            frontier = stage(candidates.join(visited, "idx", "left_anti"))
            levels.append(frontier)
            visited, depth = reduce(DataFrame.union, levels), depth + stride
            if frontier.filter(F.col("hops") == depth).isEmpty():
                break
            if len(levels) == _MAX_LEVEL_TABLES:
                visited = stage(visited)
                levels = [visited]
            squared_edges = (
                None
                if iteration % _ITERATIONS_PER_STRIDE
                else _square_adjacency(edges, visited, budget)
            )
            if squared_edges is not None:
                stack.close()
                edges, stride = squared_edges, 2 * stride
                adjacency = stack.enter_context(LinearOperator(edges))
                frontier = visited.filter(F.col("hops") > depth - stride)
    return indices(original_edges).join(visited, "idx", "left")
