"""Find cliques of vectors that are guaranteed to be similar, without pairwise comparisons.

Angular distance obeys the triangle inequality, so all vectors within half the maximum allowed angle
of a centroid are pairwise connected, and their edges can be counted by subtraction.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matweave.plans.skew import lookup_join
from matweave.session import ScratchTables

# For norms in this range, the rounding error of a cosine is far below the _SLACK tolerance.
_SAFE_LENGTHS, _SLACK = (1e-100, 1e100), 1e-9


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _l2_norm(vector_column: str) -> Column:
    return F.sqrt(_dot(vector_column, vector_column))


def filter_clique_members(
    candidates: DataFrame, min_cosine: float, scratch: ScratchTables
) -> DataFrame:
    """Keep rows whose ``vector`` is close enough to its ``clique`` centroid that every pair meets ``min_cosine``."""
    with_norms = candidates.withColumn("length", _l2_norm("vector"))
    with_norms = scratch.stage(with_norms).filter(
        F.col("length").between(*_SAFE_LENGTHS)
    )
    coordinates = with_norms.select(
        "clique", "length", F.posexplode("vector").alias("at", "part")
    )
    sums = scratch.stage(
        coordinates.groupBy("clique", "at").agg(F.expr("sum(part / length) AS part"))
    )
    centroids = sums.groupBy("clique").agg(
        F.expr("sort_array(collect_list(struct(at, part))).part AS centre")
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _SLACK
    thresholds = centroids.withColumn(
        "limit", half_angle_cosine * _l2_norm("centre")
    ).filter(F.col("limit") > _SLACK)
    joined = lookup_join(
        with_norms, thresholds, ["clique"], ["node"], n_records=sums.count()
    )
    return joined.filter(
        _dot("vector", "centre") >= F.col("limit") * F.col("length")
    ).select(candidates.columns)


def summarize_clique_edges(members: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return ``n_links`` and ``root`` for each ``node``.

    ``n_links`` sums the ``copies`` of the other nodes in its ``clique``, and ``root`` is the clique's smallest node.
    """
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    with_totals = lookup_join(
        members.select("node", "copies", "clique"),
        scratch.stage(totals),
        ["clique"],
        ["node"],
    )
    return with_totals.selectExpr("node", "total - copies AS n_links", "root")
