"""Read and write matrices as text, with one cell per line: row index, column index and value."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.text import (
    DECIMAL_PATTERN,
    HEX_FLOAT_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
)
from matweave.operators.cells import drop_incomplete_cells
from matweave.sources.files import HadoopFileSystem
from matweave.sources.publish import SUCCESS_MARKER, publish_folders

IF_EXISTS_MODES = ("fail", "keep", "replace")

_PLAIN_VALUE_PATTERN = rf"(?:{DECIMAL_PATTERN}|[+-]?(?i:nan|inf|infinity))"
_JAVA_VALUE_PATTERN = (
    rf"(?:(?:{DECIMAL_PATTERN}|{HEX_FLOAT_PATTERN})[dDfF]?|[+-]?(?:NaN|Infinity))"
)


def _fields(delimiter_pattern: str, value_pattern: str) -> str:
    return delimiter_pattern.join((INTEGER_PATTERN, INTEGER_PATTERN, value_pattern))


_COMMA_DELIMITED_PATTERN = _fields(r"[\s&&[^ ]]*+,[\s&&[^ ]]*+", _PLAIN_VALUE_PATTERN)
_TAB_DELIMITED_PATTERN = _fields(
    r"[\s&&[^ \t]]*+\t[\s&&[^ \t]]*+", _PLAIN_VALUE_PATTERN
)
# Any run of whitespace is a delimiter, provided that the line has a space between two fields.
_SPACE_DELIMITED_PATTERN = r"(?=[^ ]*+ \s*+\S)" + _fields(r"\s++", _PLAIN_VALUE_PATTERN)
_MIXED_DELIMITER_PATTERN = _fields(r"[ ,\t]++", _JAVA_VALUE_PATTERN)
# Fast path for nearly all lines: this format is valid in both dialects and splits at half the cost.
_CANONICAL_LINE_PATTERN = r"\d++,\d++,-?\d++\.\d++\r?"


class Dialect(Enum):
    """Line formats accepted by the parser.

    ``STRICT`` allows one delimiter type per line: whitespace if the line contains a space, else
    commas, else tabs. Values are decimal, or nan, inf or infinity (case-insensitive).

    ``LENIENT`` allows any mix of spaces, commas and tabs. Values use Java syntax: decimal
    or hexadecimal with an optional type suffix, NaN or Infinity.
    """

    STRICT = rf"\s*+(?:{_COMMA_DELIMITED_PATTERN}|{_TAB_DELIMITED_PATTERN}|{_SPACE_DELIMITED_PATTERN})\s*+"
    LENIENT = rf"\s*+[ ,\t]*+{_MIXED_DELIMITER_PATTERN}[ ,\t]*+\s*+"


def with_parsed_cell(lines: DataFrame, dialect: Dialect = Dialect.STRICT) -> DataFrame:
    """Add ``row_idx``, ``col_idx`` and ``val`` parsed from ``line_text``; all are null if parsing fails."""
    text = F.col("line_text")
    fields = F.when(
        is_full_match(text, _CANONICAL_LINE_PATTERN), F.split(text, ",")
    ).when(
        is_full_match(text, dialect.value),
        F.regexp_extract_all(text, F.lit(r"[^\s,]+"), 0),
    )
    # A generator blocks pushdown, so each pattern and cast runs once per line rather than once
    # per reference. The casts fail only for an index that overflows 64 bits and for a signed NaN.
    typed = lines.withColumn("fields", F.stack(F.lit(1), fields)).selectExpr(
        "*",
        "stack(1, try_cast(fields[0] AS bigint), try_cast(fields[1] AS bigint), "
        "try_cast(fields[2] AS double)) AS (i, j, number)",
    )
    return typed.selectExpr(
        *lines.columns,
        "nvl2(j, i, NULL) AS row_idx",
        "nvl2(i, j, NULL) AS col_idx",
        "if(i IS NULL OR j IS NULL, NULL, nvl(number, double('NaN'))) AS val",
    )


def select_valid_cells(parsed: DataFrame) -> DataFrame:
    """Filter the output of ``with_parsed_cell`` to valid cells and drop ``line_text``."""
    return drop_incomplete_cells(parsed).drop("line_text")


def parse_cells(lines: DataFrame, dialect: Dialect = Dialect.STRICT) -> DataFrame:
    """Replace ``line_text`` with the parsed cell columns, dropping comments and malformed lines."""
    return select_valid_cells(with_parsed_cell(lines, dialect))


def compare_dialects(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the lines in each group accepted by both dialects, strict only, lenient only or neither."""
    strict_parsed = with_parsed_cell(lines, Dialect.STRICT).selectExpr(
        *by, "line_text", "val IS NOT NULL AS kept"
    )
    both_parsed = with_parsed_cell(strict_parsed, Dialect.LENIENT)
    strict_valid = F.col("kept")
    lenient_valid = F.col("val").isNotNull()
    return both_parsed.groupBy(*by).agg(
        F.count_if(strict_valid & lenient_valid).alias("n_both"),
        F.count_if(strict_valid & ~lenient_valid).alias("n_strict_only"),
        F.count_if(~strict_valid & lenient_valid).alias("n_lenient_only"),
        F.count_if(~strict_valid & ~lenient_valid).alias("n_neither"),
    )


def is_blank_or_comment(text: Column) -> Column:
    return text.isNull() | text.rlike(r"\A\s*+(?:#|\z)")


def format_cell_line() -> Column:
    """The line ``row,col,value``. Both dialects read back exactly the same double from it."""
    return F.concat_ws(",", "row_idx", "col_idx", F.col("val").cast("string")).alias(
        "line_text"
    )


def write_text(cells: DataFrame, path: str, existing: str = "fail") -> None:
    """Write cells to a folder of text files, skipping incomplete cells.

    ``existing`` sets the behavior when the folder already exists: ``fail``, ``keep`` it
    unchanged, or ``replace`` it once the new output is fully written (see ``publish_folders``).
    """
    if existing not in IF_EXISTS_MODES:
        raise ValueError(
            f"existing must be one of {', '.join(IF_EXISTS_MODES)}, not {existing!r}"
        )
    if existing == "replace" or not HadoopFileSystem(cells.sparkSession).exists(path):
        parent, separator, name = path.rstrip("/").rpartition("/")
        lines = drop_incomplete_cells(cells).select(format_cell_line())
        publish_folders(
            lines,
            [],
            lambda: name,
            parent if separator else ".",
            "text",
            [name],
            SUCCESS_MARKER,
        )
    elif existing == "fail":
        raise FileExistsError(path)


def read_text(
    spark: SparkSession, path: str, dialect: Dialect = Dialect.STRICT
) -> DataFrame:
    """Read cells from a text file or from all files in a folder."""
    return parse_cells(spark.read.text(path, lineSep="\n").toDF("line_text"), dialect)
