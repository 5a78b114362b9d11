"""Load raw matrix files into a typed cell table, counting every line as parsed, ignored or rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.operators.cells import CELL_SCHEMA, canonical
from matweave.session import ScratchTables, stage
from matweave.sources.files import HadoopFileSystem
from matweave.sources.folders import (
    MATRIX_KEY,
    MatrixSource,
    folder_name,
    scan_matrices,
    decode_line_provenance,
)
from matweave.sources.numbering import number_lines, with_read_order
from matweave.sources.publish import repartition_by_folder, publish_folders
from matweave.sources.text import (
    is_blank_or_comment,
    select_valid_cells,
    with_parsed_cell,
)

_KEY_SCHEMA = "scenario string, side string"
_REJECTED_COLUMNS = [*MATRIX_KEY, "file_name", "line_no", "line_text"]


class CellStore:
    """A directory holding the ``cells`` and ``quarantine`` tables, each with one subdirectory per matrix."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def _read(self, table: str, data_schema: str) -> DataFrame:
        reader = self._spark.read.schema(f"{_KEY_SCHEMA}, {data_schema}")
        return reader.parquet(f"{self._path}/{table}", recursiveFileLookup=True)

    def _replace(
        self,
        table: str,
        df: DataFrame,
        lines: DataFrame,
        sources: Sequence[MatrixSource],
    ) -> None:
        """Overwrite the data for ``sources`` with ``df``, using ``lines`` as an upper bound on row counts."""
        root = f"{self._path}/{table}"
        reloaded_dirs = {folder_name(name, side) for name, side, _ in sources}
        stale_dirs = reloaded_dirs.intersection(
            HadoopFileSystem(self._spark).names(root)
        )
        line_counts = lines.groupBy(*MATRIX_KEY).count()
        partitioned = repartition_by_folder(df, line_counts).selectExpr(
            "*", "scenario AS of_scenario", "side AS of_side"
        )
        publish_folders(
            partitioned,
            ["of_scenario", "of_side"],
            folder_name,
            root,
            "parquet",
            stale_dirs,
        )

    def cells(self) -> DataFrame:
        """Return the canonical cells of all loaded matrices."""
        return self._read("cells", CELL_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file name, line number and text."""
        return self._read(
            "quarantine", "file_name string, line_no bigint, line_text string"
        )

    def _accounts(self, lines: DataFrame) -> DataFrame:
        line_counts = lines.groupBy(*MATRIX_KEY).agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(val IS NULL AND line_text IS NULL) AS n_ignored"),
            F.expr("count(val) AS n_parsed"),
            F.expr("count(line_text) AS n_rejected"),
        )
        cell_counts = (
            self.cells().groupBy(*MATRIX_KEY).agg(F.count("*").alias("n_cells"))
        )
        return line_counts.join(cell_counts, MATRIX_KEY, "left").fillna(0, ["n_cells"])

    def ingest(
        self, sources: Sequence[MatrixSource], is_bundled: bool = False
    ) -> DataFrame:
        """Load ``sources``, overwriting the stored data for these matrices only.

        Returns one row per matrix with the stored ``n_cells`` and ``n_lines``, broken down into
        ``n_ignored`` (blank lines and comments), ``n_parsed`` and ``n_rejected``. Rejected lines are
        quarantined with their file name and line number, decoded from the line itself if ``is_bundled``.
        """
        scan = scan_matrices(self._spark, sources)
        raw_lines = (
            decode_line_provenance(scan) if is_bundled else with_read_order(scan)
        )
        text = F.col("line_text")
        rejected_text = F.when(F.col("val").isNull() & ~is_blank_or_comment(text), text)
        with ScratchTables(self._spark) as scratch:
            lines = scratch.stage(
                with_parsed_cell(raw_lines).withColumn("line_text", rejected_text)
            )
            self._replace(
                "cells",
                canonical(select_valid_cells(lines), MATRIX_KEY),
                select_valid_cells(lines),
                sources,
            )
            rejected = (
                lines.filter(text.isNotNull())
                if is_bundled
                else number_lines(lines, text.isNotNull())
            )
            self._replace(
                "quarantine",
                rejected.select(*_REJECTED_COLUMNS),
                lines.filter(text.isNotNull()),
                sources,
            )
            return stage(self._accounts(lines))
