"""Discover, read and stage scenarios: named pairs of text matrices to multiply."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.operators.cells import CELL_SCHEMA
from matweave.sources.files import HadoopFileSystem
from matweave.sources.folders import MATRIX_KEY, MatrixSource, find_matrices, read_lines
from matweave.sources.text import Dialect, parse_cells

SCENARIO_KEY = ["scenario"]


class Scenario(NamedTuple):
    """A named pair of matrix paths (text files or directories of them) with an optional declared size."""

    name: str
    left: str
    right: str
    n_rows: int | None = None
    n_cols: int | None = None

    def missing_inputs(self, fs: HadoopFileSystem) -> list[str]:
        return [path for path in (self.left, self.right) if not fs.exists(path)]


def find_scenarios(spark: SparkSession, root: str) -> list[Scenario]:
    """Return the scenarios that have both ``A_<name>`` and ``B_<name>`` in ``root``."""
    paths = {(name, side): path for name, side, path in find_matrices(spark, root)}
    return [
        Scenario(name, path, paths[name, "B"])
        for (name, side), path in paths.items()
        if side == "A" and (name, "B") in paths
    ]


def get_matrix_sources(scenarios: Sequence[Scenario]) -> list[MatrixSource]:
    return [
        MatrixSource(name, side, path)
        for name, left, right, *_ in scenarios
        for side, path in (("A", left), ("B", right))
    ]


def read_scenario_cells(
    spark: SparkSession,
    scenarios: Sequence[Scenario],
    dialect: Dialect = Dialect.STRICT,
) -> DataFrame:
    """Read the cells of all ``scenarios`` in one scan, with ``scenario`` and ``side`` columns.

    ``scenario`` holds the index into ``scenarios``, which is much cheaper to shuffle than the name.
    """
    indexed_scenarios = [
        scenario._replace(name=str(index)) for index, scenario in enumerate(scenarios)
    ]
    cells = parse_cells(
        read_lines(spark, get_matrix_sources(indexed_scenarios)), dialect
    )
    return cells.withColumn("scenario", F.col("scenario").cast("int"))


def stage_pairs(
    spark: SparkSession,
    scenarios: Sequence[Scenario],
    staging_dir: str,
    dialect: Dialect = Dialect.STRICT,
) -> dict[Scenario, list[DataFrame]]:
    """Parse ``scenarios`` in one job into Parquet partitioned by matrix, so each run scans only its own cells."""
    read_scenario_cells(spark, scenarios, dialect).write.partitionBy(
        *MATRIX_KEY
    ).parquet(staging_dir)
    fs = HadoopFileSystem(spark)

    def read_partition(index: int, side: str) -> DataFrame:
        existing_paths = filter(
            fs.exists, [f"{staging_dir}/scenario={index}/side={side}"]
        )
        return spark.read.schema(CELL_SCHEMA).parquet(*existing_paths)

    return {
        scenario: [read_partition(index, side) for side in "AB"]
        for index, scenario in enumerate(scenarios)
    }
