"""The declarative method: sum all cells of the product of two CSV matrices with a declared size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matweave.jobs.scenarios import SCENARIO_KEY, Scenario, get_matrix_sources
from matweave.operators.declared import (
    DEFAULT_SIZE,
    filter_to_declared_shape,
    is_within_declared_size,
    with_declared_size,
)
from matweave.operators.totals import product_total
from matweave.session import ScratchTables, create_local_df
from matweave.sources.folders import MalformedInputError
from matweave.sources.numeric_csv import read_csv_matrices


def sum_products(catalog: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Return the declared size, ``status`` and ``total`` of each scenario, computed in a single job.

    Cells outside the size in ``catalog`` are ignored. A malformed line fails only its own scenario.
    """
    spark = catalog.sparkSession
    cells, malformed_counts = read_csv_matrices(spark, get_matrix_sources(scenarios))
    names = create_local_df(
        spark, [[scenario.name] for scenario in scenarios], "scenario string"
    )
    failures = create_local_df(
        spark,
        {(name, "failed") for name, *_ in malformed_counts},
        "scenario string, status string",
    )
    return (
        with_declared_size(names, catalog, SCENARIO_KEY)
        .join(failures, SCENARIO_KEY, "left")
        .join(
            product_total(filter_to_declared_shape(cells, catalog), SCENARIO_KEY),
            SCENARIO_KEY,
            "left",
        )
        .selectExpr(
            "scenario",
            "n_rows",
            "n_cols",
            "nvl(status, 'done') AS status",
            "if(status IS NULL, nvl(total, 0), NULL) AS total",
        )
    )


def sum_product(spark: SparkSession, scenario: Scenario) -> float:
    """Sum the product of two CSV files or directories. Raise ``MalformedInputError`` on malformed lines."""
    n_rows, n_cols = (
        DEFAULT_SIZE if size is None else size
        for size in (scenario.n_rows, scenario.n_cols)
    )
    with ScratchTables(spark) as scratch:
        cells, malformed_counts = read_csv_matrices(
            spark, get_matrix_sources([scenario]), scratch.path()
        )
        if malformed_counts:
            raise MalformedInputError(
                ", ".join(
                    f"{side} has {n} malformed lines" for _, side, n in malformed_counts
                )
            )
        return (
            product_total(cells.filter(is_within_declared_size(n_rows, n_cols)))
            .first()
            .total
        )
