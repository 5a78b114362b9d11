"""Benchmark runs: read two text matrices, multiply them, and record the time and output cell count."""

import logging
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.blocks import DEFAULT_BLOCK_SIZE
from matweave.history.event_logs import labelled_run
from matweave.history.records import SUM_METHOD
from matweave.jobs.declared_sum import sum_product
from matweave.jobs.scenarios import Scenario, stage_pairs
from matweave.operators.cells import drop_zeros
from matweave.operators.operands import Operands
from matweave.operators.product import multiply
from matweave.operators.tiled import TiledProduct
from matweave.session import ScratchTables
from matweave.sources.files import HadoopFileSystem
from matweave.sources.folders import MalformedInputError
from matweave.sources.generate import random_pair
from matweave.sources.results import FAILED_TIME, ResultsFile, RunRecord
from matweave.sources.run_logs import RunLog
from matweave.sources.text import Dialect

_log = logging.getLogger(__name__)

UNKNOWN_METHOD = "unknown"
# Raised by bad input or a failed Spark job. Any other exception is a setup error, not a run failure.
RUN_FAILURES = FileNotFoundError, MalformedInputError, Py4JJavaError, PySparkException


def _count_cells(cells: DataFrame) -> int:
    # Counting values rather than rows keeps the optimizer from skipping the arithmetic.
    return cells.agg(F.count("val")).first()[0]


def _count_naive_product(left: DataFrame, right: DataFrame, block_size: int) -> int:
    return _count_cells(multiply(left, right, "naive"))


def _count_broadcast_product(left: DataFrame, right: DataFrame, block_size: int) -> int:
    return _count_cells(drop_zeros(multiply(left, right, "broadcast")))


def _count_block_product(
    left: DataFrame, right: DataFrame, block_size: int, drop_zero_blocks=False
) -> int:
    operands = Operands(left, right, block_size=block_size)
    return (
        TiledProduct(operands, drop_zero_blocks, pack_thin_strips=False)
        .count()
        .first()
        .nnz
    )


class RunMethod(NamedTuple):
    """A multiplication method's input dialect, cell-counting function and result labels."""

    dialect: Dialect
    count: Callable[[DataFrame, DataFrame, int], int]
    label: str
    label_without_b: str | None = None


RUN_METHODS = {
    "naive": RunMethod(Dialect.STRICT, _count_naive_product, "naive"),
    "broadcast": RunMethod(
        Dialect.STRICT, _count_broadcast_product, "broadcast_csr", "broadcast_opt"
    ),
    "block": RunMethod(
        Dialect.STRICT,
        partial(_count_block_product, drop_zero_blocks=True),
        "block_sparse",
    ),
    "lenient_block": RunMethod(Dialect.LENIENT, _count_block_product, "block_best_v6"),
}
METHOD_NAMES = (*RUN_METHODS, SUM_METHOD)


def warm_up(spark: SparkSession, methods: Sequence[str]) -> None:
    """Run a small, unrecorded multiplication so that the first timed run excludes startup overhead."""
    matrix_spec = 1000, 1000, 0.05
    with ScratchTables(spark) as scratch:
        operands = [
            scratch.stage(cells)
            for cells in random_pair(spark, matrix_spec, matrix_spec)
        ]
        for name in RUN_METHODS.keys() & methods:
            RUN_METHODS[name].count(*operands, DEFAULT_BLOCK_SIZE // 10)


class ScenarioRunner(ScratchTables):
    """Runs scenarios sequentially and times each one separately.

    Inputs are parsed together before timing starts and stay staged until the ``with`` block exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        scenarios: Sequence[Scenario],
        block_size: int = DEFAULT_BLOCK_SIZE,
    ):
        super().__init__(spark)
        self._spark = spark
        self._scenarios = scenarios
        self._block_size = block_size
        self._files = HadoopFileSystem(spark)
        self._pairs: dict[Dialect, dict[Scenario, list[DataFrame]]] = {}

    def pair(
        self, scenario: Scenario, dialect: Dialect = Dialect.STRICT
    ) -> list[DataFrame]:
        """Return a scenario's staged matrices, parsing it individually if the batch parse fails."""
        if dialect not in self._pairs:
            self._pairs[dialect] = {}
            available = [
                candidate
                for candidate in self._scenarios
                if not candidate.missing_inputs(self._files)
            ]
            with suppress(*RUN_FAILURES):
                self._pairs[dialect] = stage_pairs(
                    self._spark, available, self.path(), dialect
                )
        if scenario not in self._pairs[dialect]:
            self._pairs[dialect] |= stage_pairs(
                self._spark, [scenario], self.path(), dialect
            )
        return self._pairs[dialect][scenario]

    def timed[T](
        self, scenario: Scenario, label: str, func: Callable[..., T], *args
    ) -> tuple[T, float]:
        """Return ``func``'s result and elapsed seconds, tagging its stages with this run in the event log."""
        start_time = time.perf_counter()
        with labelled_run(self._spark, scenario.name, label):
            return func(*args), time.perf_counter() - start_time

    def _measure(
        self, scenario: Scenario, method_name: str
    ) -> tuple[RunRecord, str, float]:
        """Execute a run and return its record, metric name and metric value."""
        if missing := scenario.missing_inputs(self._files):
            raise FileNotFoundError(", ".join(missing))
        if method_name == SUM_METHOD:
            total, seconds = self.timed(
                scenario, SUM_METHOD, sum_product, self._spark, scenario
            )
            return RunRecord(scenario.name, SUM_METHOD, seconds), "Sum", total
        method = RUN_METHODS[method_name]
        left, right = self.pair(scenario, method.dialect)
        label = (
            method.label_without_b
            if method.label_without_b and not right.inputFiles()
            else method.label
        )
        nnz, seconds = self.timed(
            scenario, label, method.count, left, right, self._block_size
        )
        return RunRecord(scenario.name, label, seconds, nnz), "Cells", nnz

    def run(
        self, scenario: Scenario, method_name: str, log: RunLog | None = None
    ) -> RunRecord:
        """Run a scenario and return its record, with time 0 for an unknown method and -1 on input or job failure."""
        if method_name not in METHOD_NAMES:
            return RunRecord(scenario.name, UNKNOWN_METHOD, 0.0, 0)
        if log:
            log.started(scenario.name, method_name, scenario.left, scenario.right)
        try:
            record, metric_name, metric_value = self._measure(scenario, method_name)
        except RUN_FAILURES as error:
            # Health check: raises if the session or shared directory is broken, so that nothing is recorded.
            self.stage(self._spark.range(1, numPartitions=1))
            _log.error("%s failed on %s: %s", method_name, scenario.name, error)
            if log:
                log.failed(error)
            if method_name == SUM_METHOD:
                return RunRecord(scenario.name, SUM_METHOD, FAILED_TIME)
            return RunRecord(
                scenario.name, RUN_METHODS[method_name].label, FAILED_TIME, 0
            )
        if log:
            log.finished(metric_name, metric_value, record.time_sec)
        return record


def run_scenarios(
    spark: SparkSession,
    scenarios: Sequence[Scenario],
    results_path: str,
    method: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> list[RunRecord]:
    """Run ``scenarios`` sequentially, appending each record to ``results_path`` as soon as its run ends."""
    results = ResultsFile(spark, results_path)
    records = []
    with ScenarioRunner(spark, scenarios, block_size) as runner:
        for scenario in scenarios:
            records.append(runner.run(scenario, method))
            results.append(records[-1:])
    return records


def run_scenario(
    spark: SparkSession,
    name: str,
    left: str,
    right: str,
    results_path: str,
    method: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
    size: tuple[int | None, int | None] = (None, None),
) -> RunRecord:
    """Multiply the text matrices ``left`` and ``right`` and append one record to ``results_path``.

    The methods differ in what they count. ``naive`` and ``lenient_block`` count every stored cell,
    ``broadcast`` those with a nonzero sum, and ``block`` those with a nonzero sum in at least one
    inner block. ``declarative`` only sums the product of CSV matrices of the declared ``size``, and
    its time includes reading them. An unknown method is recorded with time 0 and a failed run
    with time -1.
    """
    return run_scenarios(
        spark, [Scenario(name, left, right, *size)], results_path, method, block_size
    )[0]
