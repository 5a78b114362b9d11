"""Reconcile the catalog with the data files to catch experiments that would run on the wrong input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matweave.operators.cells import COORDINATES, is_within_bounds, sparsity_pattern
from matweave.plans.skew import lookup_join
from matweave.sources.folders import MATRIX_KEY
from matweave.sources.generate import (
    catalog_to_specs,
    build_matrix_requests,
    expected_cell_count,
)


def audit_catalog(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Compare expected and actual cell counts for both sides of every fully declared scenario.

    ``n_inside`` and ``n_outside`` count distinct coordinates inside and outside the declared dimensions.
    A matrix that was generated as declared has a ``share_of_expected`` close to 1.
    """
    requests = build_matrix_requests(catalog_to_specs(catalog)).filter(
        "regime IS NOT NULL"
    )
    expected = requests.withColumnRenamed("spec_name", "scenario").withColumn(
        "n_expected", expected_cell_count()
    )
    in_bounds = is_within_bounds(F.col("n_rows"), F.col("n_cols"))
    actual = (
        lookup_join(
            sparsity_pattern(cells, MATRIX_KEY), expected, MATRIX_KEY, COORDINATES
        )
        .groupBy(*MATRIX_KEY)
        .agg(
            F.count_if(in_bounds).alias("n_inside"),
            F.count_if(~in_bounds).alias("n_outside"),
        )
    )
    return (
        expected.select(*MATRIX_KEY, "regime", "n_expected")
        .join(actual, MATRIX_KEY, "left")
        .fillna(0, ["n_inside", "n_outside"])
        .withColumn("share_of_expected", F.try_divide("n_inside", "n_expected"))
    )
