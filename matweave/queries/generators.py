"""Generate the random matrices defined in a dataset's ``matrix_specs`` table."""

from pyspark.sql import DataFrame, SparkSession

from matweave.jobs.inputs import generate_inputs
from matweave.session import scratch_path
from matweave.sources.generate import generate_cells, build_matrix_requests
from matweave.sources.tables import read_table


def _generate_for_regime(spark: SparkSession, sf_dir: str, regime: str) -> DataFrame:
    requests = build_matrix_requests(read_table(spark, sf_dir, "matrix_specs"))
    return generate_cells(requests, regimes=[regime])


def gen_dense(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the requested dense matrices."""
    return _generate_for_regime(spark, sf_dir, "dense")


def gen_bernoulli(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the requested medium-density matrices, sampling each cell independently."""
    return _generate_for_regime(spark, sf_dir, "bernoulli")


def gen_exact_nnz(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the requested sparse matrices with an exact number of distinct cells."""
    return _generate_for_regime(spark, sf_dir, "exact")


def generate_scenario_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate every requested matrix pair as text and publish it as input folders for the runs."""
    output_dir = scratch_path(spark, "generated")
    specs = read_table(spark, sf_dir, "matrix_specs")
    return generate_inputs(specs, f"{output_dir}/store", f"{output_dir}/inputs")
