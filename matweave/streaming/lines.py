"""Streaming jobs that process raw matrix lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.numeric import is_finite, size_from_max_index
from matweave.operators.cells import CELL_SCHEMA
from matweave.operators.totals import inner_sums, total_from_inner_sums
from matweave.plans.skew import lookup_join
from matweave.sources.folders import MATRIX_KEY
from matweave.sources.merge_table import sum_by_key
from matweave.sources.text import select_valid_cells, with_parsed_cell
from matweave.streaming.base import StreamJob

_POSITION = "scenario string, side string, file_name string, line_no bigint"


def _tallies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MATRIX_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_parsed", "n_dropped")),
        *(F.max(name).alias(name) for name in ("last_row", "last_col")),
    )


class MatrixIngest(StreamJob):
    """Appends parsed cells to ``cells`` and all other lines to ``quarantine``, and counts both."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cells = self._table("cells", f"{_POSITION}, {CELL_SCHEMA}")
        self.quarantine = self._table("quarantine", f"{_POSITION}, line_text string")
        self._tallies = self._table(
            "tallies",
            "scenario string, side string, n_parsed bigint, n_dropped bigint, "
            "last_row bigint, last_col bigint",
            _tallies,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_parsed_cell(stream)

    def store(self, rows: DataFrame, batch_id: str) -> None:
        rows.persist()
        try:
            self.cells.merge(batch_id, select_valid_cells(rows))
            self.quarantine.merge(batch_id, rows.filter("val IS NULL"))
        finally:
            rows.unpersist()
        parsed = self.cells.batch(batch_id).selectExpr(
            *MATRIX_KEY,
            "1 AS n_parsed",
            "0 AS n_dropped",
            "row_idx AS last_row",
            "col_idx AS last_col",
        )
        dropped = self.quarantine.batch(batch_id).selectExpr(
            *MATRIX_KEY, "0", "1", "NULL", "NULL"
        )
        self._tallies.merge(batch_id, _tallies(parsed.union(dropped)))

    def result(self) -> DataFrame:
        """Return the ``n_parsed`` and ``n_dropped`` line counts and current dimensions of each matrix."""
        return self._tallies.read().select(
            *MATRIX_KEY,
            "n_parsed",
            "n_dropped",
            size_from_max_index(F.col("last_row")).alias("n_rows"),
            size_from_max_index(F.col("last_col")).alias("n_cols"),
        )


class RunningProductSum(StreamJob):
    """Publishes the sum of each scenario's matrix product after every batch.

    Stores only a count and a sum per inner index and side, not individual cells or terms. Each
    batch adds its own terms, plus its cross terms with previous sums, to the stored totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._sums = self._table(
            "inner_sums",
            "scenario string, inner_idx bigint, n_a bigint, sum_a double, n_b bigint, sum_b double",
            sum_by_key(["scenario", "inner_idx"]),
        )
        self._totals = self._table(
            "totals", "scenario string, n_terms bigint, total double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Keep unparsed and non-finite rows with a null value so their scenario still appears in the result.
        return with_parsed_cell(stream).withColumn(
            "val", F.when(is_finite(F.col("val")), F.col("val"))
        )

    def store(self, rows: DataFrame, batch_id: str) -> None:
        self._sums.merge(batch_id, inner_sums(rows, ["scenario"]))
        keys = ["scenario", "inner_idx"]
        batch_sums = self._sums.batch(batch_id)
        batch_lookup = batch_sums.select(
            *keys, F.struct("n_a", "sum_a", "n_b", "sum_b").alias("new")
        )
        # The delta is linear in the previous sums, so they do not need to be aggregated first.
        joined = lookup_join(
            self._sums.unmerged(before=batch_id), batch_lookup, keys, ["sum_a", "sum_b"]
        )
        cross_terms = joined.selectExpr(
            *keys,
            "stack(2, new.n_a, new.sum_a, n_b, sum_b, n_a, sum_a, new.n_b, new.sum_b)",
        )
        delta = total_from_inner_sums(batch_sums.union(cross_terms), ["scenario"])
        self._totals.replace(
            batch_id,
            sum_by_key(["scenario"])(self._totals.read(before=batch_id).union(delta)),
        )

    def result(self) -> DataFrame:
        """Return ``n_terms`` and ``total`` for every scenario seen so far."""
        return self._totals.read()
