"""Recommend a method and block size for each scenario, based on its typical cluster resources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.operators.cells import split_sides
from matweave.plans.advice import BLOCK_SIZES, MAX_TILE_CELLS, Tiling
from matweave.plans.workload import product_tilings

# Task memory per input cell for the block method, including working copies.
_BYTES_PER_TILE_CELL = 100
# Assumed concurrent tasks per executor, and default executor memory when there is no launch history.
_TASKS_PER_EXECUTOR = 4
_DEFAULT_MEMORY_MB = 4096


def _declared_tilings(catalog: DataFrame) -> DataFrame:
    """Estimate tilings from the declared size and density, assuming uniformly distributed cells."""
    return (
        catalog.filter(
            "n_rows > 0 AND n_cols > 0 AND density > 0 AND NOT isnan(density)"
        )
        .withColumn("block_size", F.explode(F.lit(list(BLOCK_SIZES))))
        .selectExpr(
            "*",
            "least(density, 1) * n_rows AS column_cells",
            "least(density, 1) * n_cols AS row_cells",
            "least(column_cells, ceil(n_rows / block_size)) AS column_strips",
            "least(row_cells, ceil(n_cols / block_size)) AS row_strips",
        )
        .selectExpr(
            "scenario",
            """struct(
                block_size,
                bigint(least(n_cols * column_cells, 9e18)) AS n_left,
                bigint(least(n_cols * row_cells, 9e18)) AS n_right,
                n_cols * column_cells * row_cells AS n_terms,
                double(n_rows) AS height,
                double(n_cols) AS width,
                n_cols * column_strips * row_strips AS n_strip_pairs,
                n_cols * (column_cells * row_strips + row_cells * column_strips) AS n_shipped,
                column_cells AS longest_left,
                row_cells AS longest_right
            ) AS tiling""",
        )
    )


def _median_cluster_resources(launches: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the median resources of successful launches per scenario, plus overall medians as a fallback."""
    medians = [
        F.percentile_approx(name, 0.5).alias(name) for name in ("cores", "memory_mb")
    ]
    successful_df = launches.filter("exit_code = 0 AND cores > 0 AND memory_mb > 0")
    cores, memory_mb = successful_df.agg(*medians).first()
    defaults = {
        "cores": cores or launches.sparkSession.sparkContext.defaultParallelism,
        "memory_mb": memory_mb or _DEFAULT_MEMORY_MB,
    }
    return successful_df.groupBy("scenario").agg(*medians), defaults


def tune_scenarios(
    cells: DataFrame, catalog: DataFrame, launches: DataFrame
) -> DataFrame:
    """Return the ``method`` and ``block_size`` that automatic planning would choose per scenario.

    ``basis`` is ``measured`` where ``cells`` has both matrices and ``declared`` where only the
    catalog's size and density are known. Scenarios with neither are omitted.
    """
    measured_tilings = product_tilings(*split_sides(cells), ["scenario"])
    tilings_df = (
        measured_tilings.filter("tiling.n_left > 0 AND tiling.n_right > 0")
        .withColumnRenamed("tiling", "measured")
        .unionByName(_declared_tilings(catalog), allowMissingColumns=True)
        .groupBy("scenario")
        .agg(
            F.expr("if(count(measured) > 0, 'measured', 'declared') AS basis"),
            F.expr(
                "if(count(measured) > 0, array_agg(measured), array_agg(tiling)) AS tilings"
            ),
        )
    )
    clusters, defaults = _median_cluster_resources(launches)
    candidates = (
        tilings_df.join(clusters, "scenario", "left")
        .fillna(defaults)
        .select("*", F.inline("tilings"))
    )

    tiling = Tiling(*map(F.col, Tiling._fields))
    max_cells_per_task = F.floor(
        F.col("memory_mb") * (2**20 / (_TASKS_PER_EXECUTOR * _BYTES_PER_TILE_CELL))
    )
    resources = F.col("cores"), F.least(F.lit(MAX_TILE_CELLS), max_cells_per_task)
    recommendation = F.struct(
        tiling.n_left.alias("n_cells_a"),
        tiling.n_right.alias("n_cells_b"),
        "n_terms",
        "cores",
        "memory_mb",
        tiling.best_method(*resources).alias("method"),
        "block_size",
    )
    best = F.min_by(recommendation, F.struct(*tiling.preference(*resources))).alias(
        "best"
    )
    return (
        candidates.groupBy("scenario", "basis")
        .agg(best)
        .select("scenario", "basis", "best.*")
    )
