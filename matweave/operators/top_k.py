"""Top-k cells per row, for a materialized matrix or a dense product too large to materialize."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matweave.operators.cells import CELL_SCHEMA
from matweave.plans.load import MAX_TASKS
from matweave.plans.skew import balanced_join, lookup_join
from matweave.session import ScratchTables, create_local_df, stage

# Maximum vector elements per band, and the side length of the score panel held in memory.
_BAND_NUMBERS = 8_000_000
_PANEL = 1500
# Relative tolerance: rounding can push an inner product above the product of the computed norms.
_ROUNDING = 1e-9


def top_k_per_row(cells: DataFrame, k: int) -> DataFrame:
    """Return each row's ``k`` largest cells with a 1-based ``rank_no``, breaking ties by lowest column.

    Spark also applies the limit before the shuffle, so a long row shuffles only ``k`` cells per partition.
    """
    row_window = Window.partitionBy("row_idx").orderBy(F.desc("val"), "col_idx")
    ranked = cells.select(
        "row_idx", F.row_number().over(row_window).alias("rank_no"), "col_idx", "val"
    )
    return ranked.filter(F.col("rank_no") <= k)


def _make_tile_top_k(k: int):
    """Build an Arrow UDF that multiplies two bands once and returns top-k candidates for the vectors of both."""

    def band_to_numpy(band: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        band = band.sort_by("idx")
        elements = (
            band["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        return band["idx"].to_numpy(), elements.reshape(len(band), -1)

    def iter_row_candidates(
        scores: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
    ):
        row = np.arange(len(scores))
        # Take k + 1, since the candidates may include a vector's inner product with itself.
        for _ in range(min(k + 1, len(col_ids))):
            col = scores.argmax(axis=1)
            yield row_ids, col_ids[col], scores[row, col]
            scores[row, col] = -np.inf

    def merge_candidates(candidates: list) -> list[np.ndarray]:
        rows, cols, vals = (
            np.concatenate(parts) for parts in zip(*candidates, strict=True)
        )
        order = np.lexsort((cols, -vals, rows))
        order = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) <= k
        ]
        return [rows[order], cols[order], vals[order]]

    def compute_tile_top_k(key: tuple, tile: pa.Table) -> pa.Table:
        (row_ids, left), (col_ids, right) = (
            band_to_numpy(tile.filter(pc.equal(tile["band"], band))) for band in key
        )
        candidates = []
        for rows in (
            slice(row_start, row_start + _PANEL)
            for row_start in range(0, len(left), _PANEL)
        ):
            for cols in (
                slice(col_start, col_start + _PANEL)
                for col_start in range(0, len(right), _PANEL)
            ):
                scores = left[rows] @ right[cols].T
                if key[0] != key[1]:
                    candidates += iter_row_candidates(
                        scores.T.copy(), col_ids[cols], row_ids[rows]
                    )
                candidates += iter_row_candidates(scores, row_ids[rows], col_ids[cols])
            candidates = [merge_candidates(candidates)]
        return pa.table(candidates[0], names=["row_idx", "col_idx", "val"])

    return compute_tile_top_k


def _scored(banded: DataFrame, tiles: DataFrame, k: int) -> DataFrame:
    """Return the off-diagonal top-k candidates of each tile, a pair of bands with ``low`` <= ``high``."""
    tile_bands = tiles.selectExpr(
        "*", "explode(array_distinct(array(low, high))) AS band"
    )
    joined = balanced_join(
        banded.drop("norm"),
        tile_bands.withColumn("use", F.expr("low + high")),
        ["band"],
        "idx",
        "use",
    )
    partitioned = joined.repartition(
        min(max(tiles.count(), 1), MAX_TASKS), "low", "high"
    )
    return (
        partitioned.groupBy("low", "high")
        .applyInArrow(_make_tile_top_k(k), CELL_SCHEMA)
        .filter("row_idx != col_idx")
    )


def find_candidate_tiles(
    banded: DataFrame, current_top_k: DataFrame, k: int
) -> DataFrame:
    """Return the tiles outside the first band and the diagonal that could improve ``current_top_k``.

    An inner product is bounded by the product of the norms (Cauchy-Schwarz), so each band only needs
    pairing with bands that reach a minimum norm. Bands are sorted by descending norm, so those come first.
    """
    thresholds = current_top_k.filter(F.col("rank_no") == k).selectExpr(
        "row_idx AS idx", "val AS floor"
    )
    required_norm = F.expr(
        f"min(nvl(try_divide(floor, norm), 0)) * {1 - _ROUNDING} AS least_norm"
    )
    per_band = lookup_join(
        banded.drop("vector"), thresholds, ["idx"], ["idx"], "left"
    ).groupBy("band")
    # Collects only one row per band to the driver.
    band_stats = (
        per_band.agg(F.max("norm").alias("norm"), required_norm)
        .toArrow()
        .sort_by("band")
    )
    band_ids, max_norms, required_norms = (
        column.to_numpy() for column in band_stats.columns
    )
    last_ids = band_ids[
        np.searchsorted(-max_norms, -required_norms, side="right").clip(1) - 1
    ]
    ranges = create_local_df(
        banded.sparkSession,
        zip(band_ids.tolist(), last_ids.tolist(), strict=True),
        "band int, last int",
    )
    pairs = ranges.selectExpr("band", "explode(sequence(0, last)) AS other").filter(
        "band != other"
    )
    return (
        pairs.selectExpr("least(band, other) AS low", "greatest(band, other) AS high")
        .filter("low > 0")
        .distinct()
    )


def top_inner_products(vectors: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` off-diagonal cells in each row of E * transpose(E).

    ``vectors`` has a unique ``idx`` and a fixed-length ``vector`` for each row of E. The rows are
    range-partitioned by descending norm into bands of bounded size. The first pass multiplies each
    band by itself and by the first band; the second covers only the pairs that the norm bound cannot
    prune. A task multiplies two bands once with BLAS and emits the top candidates for both, so the
    full product is never materialized or shuffled.
    """
    spark = vectors.sparkSession
    n_elements = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
    n_bands = math.ceil(
        max(
            math.sqrt(2 * spark.sparkContext.defaultParallelism),
            n_elements / _BAND_NUMBERS,
        )
    )
    norm = F.expr(
        "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)) AS norm"
    )
    partitioned = vectors.select("idx", "vector", norm).repartitionByRange(
        n_bands, F.desc("norm"), "idx"
    )
    with ScratchTables(spark) as scratch:
        banded = scratch.stage(partitioned.withColumn("band", F.spark_partition_id()))
        initial_tiles = banded.selectExpr(
            "explode(array(0, band)) AS low", "band AS high"
        ).distinct()
        first_pass = scratch.stage(
            top_k_per_row(_scored(banded, scratch.stage(initial_tiles), k), k)
        )
        second_pass = _scored(
            banded, scratch.stage(find_candidate_tiles(banded, first_pass, k)), k
        )
        return stage(
            top_k_per_row(first_pass.drop("rank_no").unionByName(second_pass), k)
        )
