"""Queries for parsing, ingesting and exporting matrix text files."""

from pyspark.sql import DataFrame, SparkSession

from matweave.jobs.ingest import CellStore
from matweave.queries import sql
from matweave.queries.dataset import extract_input_folders
from matweave.session import scratch_path
from matweave.sources.folders import (
    MATRIX_KEY,
    encode_line_provenance,
    find_matrices,
    write_lines,
)
from matweave.sources.numeric_csv import read_csv_matrices
from matweave.sources.tables import read_table
from matweave.sources.text import (
    Dialect,
    compare_dialects,
    parse_cells,
    read_text,
    write_text,
)

_MARKED_LINES = f"""(
    SELECT scenario, side, trim(line_text, {sql.WHITESPACE}) AS t, s.row_idx, s.col_idx,
           s.val IS NOT NULL AS by_strict, l.val IS NOT NULL AS by_lenient
    FROM matrix_lines
    LEFT JOIN {sql.STRICT_CELLS} s USING (scenario, side, file_name, line_no)
    LEFT JOIN {sql.LENIENT_CELLS} l USING (scenario, side, file_name, line_no))"""


def parse_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse cells with their source locations, allowing one delimiter type per line."""
    return parse_cells(read_table(spark, sf_dir, "matrix_lines"), Dialect.STRICT)


PARSE_STRICT_SQL = f"SELECT * FROM {sql.STRICT_CELLS}"


def parse_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse cells with their source locations, allowing mixed space, comma and tab delimiters."""
    return parse_cells(read_table(spark, sf_dir, "matrix_lines"), Dialect.LENIENT)


PARSE_LENIENT_SQL = f"SELECT * FROM {sql.LENIENT_CELLS}"


def parse_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse cells from numeric CSV files, excluding any matrix with a malformed line."""
    return read_csv_matrices(
        spark, find_matrices(spark, extract_input_folders(spark, sf_dir))
    ).cells


PARSE_CSV_SQL = f"""
    WITH {sql.CSV_CTES}
    SELECT scenario, side, row_idx, col_idx, val
    FROM csv_cells ANTI JOIN refused USING (scenario, side)"""


def parse_dialect_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each matrix's lines by the dialects that accept them, to find input differences across runs."""
    return compare_dialects(read_table(spark, sf_dir, "matrix_lines"), MATRIX_KEY)


PARSE_DIALECT_COUNTS_SQL = f"""
    SELECT scenario, side,
           count(*) FILTER (by_strict AND by_lenient) AS n_both,
           count(*) FILTER (by_strict AND NOT by_lenient) AS n_strict_only,
           count(*) FILTER (by_lenient AND NOT by_strict) AS n_lenient_only,
           count(*) FILTER (NOT by_strict AND NOT by_lenient) AS n_neither
    FROM {_MARKED_LINES} GROUP BY ALL"""


def ingest_matrix_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all matrix files into a cell table, quarantine invalid lines and return reconciliation counts."""
    input_dir = scratch_path(spark, "inputs")
    write_lines(
        encode_line_provenance(read_table(spark, sf_dir, "matrix_lines")), input_dir
    )
    return CellStore(spark, scratch_path(spark, "store")).ingest(
        find_matrices(spark, input_dir), is_bundled=True
    )


INGEST_MATRIX_FILES_SQL = f"""
    SELECT scenario, side, count(*) AS n_lines,
           count(*) FILTER (t IS NULL OR t = '' OR t LIKE '#%') AS n_ignored,
           count(row_idx) AS n_parsed,
           n_lines - n_ignored - n_parsed AS n_rejected,
           count(DISTINCT (row_idx, col_idx)) FILTER (by_strict) AS n_cells
    FROM {_MARKED_LINES} GROUP BY scenario, side"""


def export_text_triples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export A as text and read it back. The round trip is lossless."""
    export_dir = scratch_path(spark, "export")
    write_text(read_table(spark, sf_dir, "cells_a"), export_dir)
    return read_text(spark, export_dir)


EXPORT_TEXT_TRIPLES_SQL = """
    SELECT row_idx, col_idx, val FROM cells_a
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL"""
