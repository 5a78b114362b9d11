"""Compute connected components from an edge list by iterative graph contraction.

Each round splits the edges into partitions of bounded size and contracts each partition locally.
Nodes that appear in several partitions connect their local roots, and those edges form the smaller
graph for the next round. Rounds are staged to shared storage, so losing an executor costs at most
one round.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.plans.skew import lookup_join
from matweave.session import ScratchTables, stage

LINKS_PER_TASK = 500_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[find_component_roots(len(nodes), left, right)],
            }
        )


def _partition_edges(links: DataFrame, tasks: int, seed: int) -> DataFrame:
    """Partition edges by their lower endpoint hash. Range partitioning splits high-degree nodes across tasks."""
    hashes = [F.xxhash64(F.lit(seed), endpoint) for endpoint in links.columns]
    return links.repartitionByRange(tasks, F.least(*hashes), F.greatest(*hashes))


def _find_roots(links: DataFrame, scratch: ScratchTables, depth: int) -> DataFrame:
    links = scratch.stage(links.toDF("a", "b").filter("a != b").distinct())
    n_partitions = math.ceil(links.count() / LINKS_PER_TASK)
    partitioned = (
        _partition_edges(links, n_partitions, depth)
        if n_partitions > 1
        else links.coalesce(1)
    )
    local_roots = scratch.stage(
        partitioned.mapInArrow(_contract_edges, "node bigint, root bigint")
    )
    if n_partitions <= 1:
        return local_roots
    # Each node has at most one row per partition, so this join has no hot keys.
    min_roots = scratch.stage(
        local_roots.groupBy("node").agg(F.min("root").alias("leader"))
    )
    global_roots = _find_roots(
        local_roots.join(min_roots, "node").select("root", "leader"), scratch, depth + 1
    )
    joined = lookup_join(
        min_roots,
        global_roots.withColumnRenamed("node", "leader"),
        ["leader"],
        ["node"],
        "left",
    )
    return scratch.stage(
        joined.select("node", F.coalesce("root", "leader").alias("root"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component.

    ``links`` is an edge list with two bigint columns. Self-loops and edges with a null endpoint are ignored.
    """
    with ScratchTables(links.sparkSession) as scratch:
        return stage(_find_roots(links, scratch, 0))


def with_components(members: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Label each row of ``members`` with the connected component of its ``node``.

    Adds ``component`` (the label), ``component_size`` (the member count) and ``component_id`` (the
    smallest member id). ``members`` is read more than once, so it should be staged.
    """
    with_roots = lookup_join(
        members, connected_components(links), ["node"], [id_column], "left"
    )
    labelled = with_roots.withColumn("component", F.coalesce("root", "node")).drop(
        "root"
    )
    stats = labelled.groupBy("component").agg(
        F.min(id_column).alias("component_id"), F.count("*").alias("component_size")
    )
    with_stats = lookup_join(
        labelled,
        stage(stats.filter("component_size > 1")),
        ["component"],
        [id_column],
        "left",
    )
    return with_stats.withColumns(
        {
            "component_id": F.coalesce("component_id", id_column),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )
