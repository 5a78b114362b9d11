"""Run a catalog's scenarios with several methods, writing one shared results file and a log per run.

A *plan* is a DataFrame with one row per run: ``scenario``, ``method_arg``, and optionally
``n_rows`` and ``n_cols`` to override the default size for declarative runs.
"""

import time
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.blocks import DEFAULT_BLOCK_SIZE
from matweave.history.records import SUM_METHOD
from matweave.jobs.runs import METHOD_NAMES, RUN_METHODS, ScenarioRunner
from matweave.jobs.scenarios import Scenario
from matweave.session import create_local_df
from matweave.sources.files import HadoopFileSystem
from matweave.sources.folders import find_matrices, folder_name, escape_file_name
from matweave.sources.results import HEADER, SUM_HEADER, ResultsFile, RunRecord
from matweave.sources.run_logs import RunLog

SWEEP_METHODS = ("naive", "broadcast", "block")
# Methods that process each term individually are skipped at this many rows or columns and above.
LARGE_SIZE = 20_000
TERMWISE_METHODS = ("naive", "broadcast")

_RESULTS_PREFIX = "experiment_results_"
_PARSE_BATCH_SIZE = 64
_RUN_KEY = ["scenario", "method_arg"]
_OUTCOME_SCHEMA = "scenario string, method_arg string, status string, cause string, nnz bigint, total double, n_records bigint"
_METHOD_BY_LABEL = {
    label: name
    for name, method in RUN_METHODS.items()
    for label in (method.label, method.label_without_b)
}


def plan_all_runs(
    catalog: DataFrame, methods: Sequence[str] = SWEEP_METHODS
) -> DataFrame:
    """Build a plan with every combination of scenario and method."""
    return catalog.withColumn("method_arg", F.explode(F.lit(list(methods))))


def plan_by_size(
    catalog: DataFrame,
    methods: Sequence[str] = SWEEP_METHODS,
    size_threshold: int = LARGE_SIZE,
) -> DataFrame:
    """Build a plan that skips termwise methods for large scenarios. An undeclared size counts as small."""
    is_small = F.greatest("n_rows", "n_cols", F.lit(0)) < size_threshold
    return plan_all_runs(catalog, methods).filter(
        is_small | ~F.col("method_arg").isin(*TERMWISE_METHODS)
    )


def _run_key(record: RunRecord) -> tuple[str, str]:
    return record.scenario, _METHOD_BY_LABEL.get(record.method, record.method)


class _Journal:
    """Manages a sweep's output directory. The results file is the source of truth for finished runs."""

    header = HEADER

    def __init__(self, spark: SparkSession, output_dir: str):
        existing = [
            name
            for name in HadoopFileSystem(spark).names(output_dir)
            if name.startswith(_RESULTS_PREFIX)
        ]
        name = max(
            existing, default=f"{_RESULTS_PREFIX}{datetime.now(UTC):%Y%m%d_%H%M%S}.txt"
        )
        self._spark, self._folder = spark, output_dir
        self._stamp = name.removeprefix(_RESULTS_PREFIX).removesuffix(".txt")
        self.results = ResultsFile(spark, f"{output_dir}/{name}")
        self.results.start(self.header)

    def _log(self, scenario: str, method: str) -> RunLog:
        return RunLog(
            self._spark,
            f"{self._folder}/logs/{escape_file_name(scenario)}_{method}_{self._stamp}.log",
        )

    def run(self, runner: ScenarioRunner, scenario: Scenario, method: str) -> RunRecord:
        return runner.run(scenario, method, self._log(scenario.name, method))

    def outcomes(self) -> Iterator[tuple]:
        """Yield the outcome of each recorded run, based on the results file and the run logs."""
        records = self.results.records()
        record_counts = Counter(map(_run_key, records))
        for key, record in {_run_key(record): record for record in records}.items():
            log_fields = self._log(*key).facts()
            if record.failed or "Failed" in log_fields:
                yield *key, "failed", log_fields.get(
                    "Failed", "no_log"
                ), None, None, record_counts[key]
            else:
                total = float(log_fields["Sum"]) if "Sum" in log_fields else None
                yield *key, "done", None, record.nnz, total, record_counts[key]


class _SumJournal(_Journal):
    """A journal with a three-column results file that records the elapsed time even for failed runs."""

    header = SUM_HEADER

    def run(self, runner: ScenarioRunner, scenario: Scenario, method: str) -> RunRecord:
        start_time = time.perf_counter()
        record = super().run(runner, scenario, method)
        return (
            record._replace(time_sec=time.perf_counter() - start_time)
            if record.failed
            else record
        )


def _get_pending_runs(
    plan: DataFrame, input_dir: str, finished: set[tuple[str, str]]
) -> dict[Scenario, list[str]]:
    """Return the planned methods not yet recorded for each scenario that has a directory for matrix A."""
    spark = plan.sparkSession
    if invalid_run := plan.filter(~F.col("method_arg").isin(*METHOD_NAMES)).first():
        raise ValueError(
            f"unknown method {invalid_run.method_arg!r}; choose from {', '.join(METHOD_NAMES)}"
        )
    paths = {(name, side): path for name, side, path in find_matrices(spark, input_dir)}
    with_left = create_local_df(
        spark, [[name] for name, side in paths if side == "A"], "scenario string"
    )
    # Collects at most one row per input directory and method.
    runs = (
        plan.dropna(subset=_RUN_KEY)
        .dropDuplicates(_RUN_KEY)
        .join(with_left, "scenario", "left_semi")
        .collect()
    )
    pending = defaultdict(list)
    for run in sorted(
        runs, key=lambda run: (run.scenario, METHOD_NAMES.index(run.method_arg))
    ):
        if (run.scenario, run.method_arg) not in finished:
            input_paths = (
                paths.get(
                    (run.scenario, side),
                    f"{input_dir}/{folder_name(run.scenario, side)}",
                )
                for side in "AB"
            )
            size = map(run.asDict().get, ("n_rows", "n_cols"))
            pending[Scenario(run.scenario, *input_paths, *size)].append(run.method_arg)
    return pending


def _execute_plan(
    plan: DataFrame, input_dir: str, journal: _Journal, block_size: int
) -> DataFrame:
    spark = plan.sparkSession
    pending = _get_pending_runs(
        plan, input_dir, set(map(_run_key, journal.results.records()))
    )
    for scenarios in batched(pending, _PARSE_BATCH_SIZE):
        with ScenarioRunner(spark, scenarios, block_size) as runner:
            for scenario in scenarios:
                for method in pending[scenario]:
                    journal.results.append([journal.run(runner, scenario, method)])
    outcomes = create_local_df(spark, journal.outcomes(), _OUTCOME_SCHEMA)
    return (
        plan.select(*_RUN_KEY)
        .join(outcomes, _RUN_KEY, "left")
        .fillna({"status": "skipped", "n_records": 0})
    )


def sweep(
    plan: DataFrame,
    input_dir: str,
    output_dir: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Execute only the runs listed in ``plan`` on the matrix directories in ``input_dir``.

    Returns each run's ``status``, ``nnz`` or ``total``, and ``n_records``. Scenarios missing matrix A
    are ``skipped``. A ``failed`` run does not stop the others, and its ``cause`` is read from its
    log. The results file and logs are written to ``output_dir``. Each record is appended when its
    run ends, so resuming an interrupted sweep in the same directory repeats at most one run.
    """
    return _execute_plan(
        plan, input_dir, _Journal(plan.sparkSession, output_dir), block_size
    )


def sweep_sums(catalog: DataFrame, input_dir: str, output_dir: str) -> DataFrame:
    """Like ``sweep`` for the declarative method alone, into a results file ``scenario,method,time_sec``."""
    plan = plan_all_runs(catalog, [SUM_METHOD])
    return _execute_plan(
        plan,
        input_dir,
        _SumJournal(catalog.sparkSession, output_dir),
        DEFAULT_BLOCK_SIZE,
    )
