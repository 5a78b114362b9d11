"""Run an experiment end to end: generate random matrix pairs, multiply them from files, and record timings."""

from pyspark.sql import DataFrame

from matweave.jobs.inputs import generate_matrices
from matweave.jobs.runs import RUN_METHODS, ScenarioRunner
from matweave.jobs.scenarios import Scenario
from matweave.operators.operands import Operands
from matweave.operators.product import multiply_measured
from matweave.operators.totals import moments
from matweave.session import create_local_df
from matweave.sources.generate import DEFAULT_SEED
from matweave.sources.results import ResultsFile, RunRecord

_RESULT_SCHEMA = "spec_name string, a_cells bigint, b_cells bigint, n_terms bigint, nnz bigint, sum_squares double"


def _compute_product_stats(left: DataFrame, right: DataFrame) -> tuple:
    """Return the selected method, input cell counts, term count, and the product's nnz and sum of squares."""
    operands = Operands(left, right, is_canonical=True)
    method, cells = multiply_measured(operands)
    workload = operands.load
    stats = moments(cells, "nnz").first()
    return (
        method,
        workload.n_left,
        workload.n_right,
        int(workload.n_pairs),
        stats.nnz,
        stats.sum_squares,
    )


def run_experiment(
    specs: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return product statistics for each valid request in ``specs``, skipping invalid requests.

    Matrices are written to ``output_dir/inputs``, reusing any that are already complete. Each run is
    appended to ``output_dir/results.txt`` with its elapsed time and the method selected for it.
    """
    spark = specs.sparkSession
    sources = generate_matrices(specs, f"{output_dir}/inputs", seed)
    scenarios = [
        Scenario(a.scenario, a.path, b.path)
        for a, b in zip(sources[::2], sources[1::2], strict=True)
    ]
    results = ResultsFile(spark, f"{output_dir}/results.txt")
    rows = []
    results.start()
    with ScenarioRunner(spark, scenarios) as runner:
        for scenario in scenarios:
            stats, seconds = runner.timed(
                scenario, "auto", _compute_product_stats, *runner.pair(scenario)
            )
            method, *counts, nnz, sum_squares = stats
            results.append(
                [RunRecord(scenario.name, RUN_METHODS[method].label, seconds, nnz)]
            )
            # Round to 10 significant digits; the rest depend on task completion order.
            rows.append((scenario.name, *counts, nnz, float(f"{sum_squares:.10g}")))
    return create_local_df(spark, rows, _RESULT_SCHEMA)
