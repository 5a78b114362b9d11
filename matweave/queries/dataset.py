"""Load a dataset's tables as the matrices, files and streams that the library operates on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.numeric import is_finite
from matweave.operators.cells import (
    CELL_COLUMNS,
    drop_incomplete_cells,
    filter_finite_cells,
)
from matweave.session import scratch_path
from matweave.sources.files import escape_glob
from matweave.sources.folders import MATRIX_KEY, write_lines
from matweave.sources.tables import SCHEMAS, read_table, table_path
from matweave.sources.text import parse_cells, with_parsed_cell
from matweave.streaming.base import read_parquet_stream


def read_matrices(
    spark: SparkSession, sf_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read cell tables and drop incomplete rows. NaN and infinite values are kept."""
    return [
        drop_incomplete_cells(read_table(spark, sf_dir, name)) for name in table_names
    ]


def read_finite_matrix(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return filter_finite_cells(read_table(spark, sf_dir, table_name))


def pair(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Read the large sparse matrices A and B."""
    return read_matrices(spark, sf_dir, "cells_a", "cells_b")


def read_finite_pair(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return [filter_finite_cells(cells) for cells in pair(spark, sf_dir)]


def read_finite_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    entries = read_table(spark, sf_dir, "vector_cells")
    return entries.filter(F.col("row_idx").isNotNull() & is_finite(F.col("val")))


def read_scenario_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the cells from every scenario's matrix text, using strict parsing."""
    return parse_cells(
        read_table(spark, sf_dir, "matrix_lines").select(*MATRIX_KEY, "line_text")
    )


def read_scenario_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``read_scenario_cells``, but keep unparseable lines as null cells so that no matrix is dropped."""
    return with_parsed_cell(read_table(spark, sf_dir, "matrix_lines")).select(
        *MATRIX_KEY, *CELL_COLUMNS
    )


def extract_input_folders(spark: SparkSession, sf_dir: str) -> str:
    """Extract the archived matrix text into one folder per matrix and return the root path."""
    root = scratch_path(spark, "inputs")
    write_lines(read_table(spark, sf_dir, "matrix_lines"), root)
    return root


def read_table_stream(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a table's files as a stream."""
    # A streaming source path must be a directory or a glob. A glob also matches a single file.
    pattern = table_path(escape_glob(sf_dir), f"{{{table_name}}}")
    return read_parquet_stream(spark, pattern, SCHEMAS[table_name])
