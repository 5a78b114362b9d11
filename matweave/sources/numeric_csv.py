"""Read matrices from headerless numeric CSV, rejecting any matrix that has a malformed line."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.numeric import is_finite
from matweave.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, is_full_match
from matweave.operators.cells import CELL_COLUMNS, CELL_SCHEMA
from matweave.plans.skew import lookup_join
from matweave.session import create_local_df, stage
from matweave.sources.folders import MATRIX_KEY, MatrixSource, read_lines

_log = logging.getLogger(__name__)

_NUMERIC_LINE_PATTERN = ",".join(
    rf"\s*+{field}\s*+" for field in (INTEGER_PATTERN, INTEGER_PATTERN, DECIMAL_PATTERN)
)
_CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}


class CsvMatrices(NamedTuple):
    """``cells`` holds the valid matrices; ``refused`` lists (scenario, side, malformed line count) for the rest."""

    cells: DataFrame
    refused: list[tuple[str, str, int]]


def read_csv_matrices(
    spark: SparkSession,
    sources: Sequence[MatrixSource],
    staging_path: str | None = None,
) -> CsvMatrices:
    """Read matrices whose lines are two 64-bit integers and a finite decimal number.

    Blank lines are ignored. Any other line, including a header or comment, causes its whole matrix to be
    rejected with a logged warning. The parsed lines are staged, at ``staging_path`` if given.
    """
    text = F.col("line_text")
    # Validate lines before passing them to Spark's CSV parser, which would accept values such as 3d and
    # non-ASCII digits, and fail the whole job on a line with thousands of fields.
    cell = F.from_csv(
        F.when(is_full_match(text, _NUMERIC_LINE_PATTERN), text),
        CELL_SCHEMA,
        _CSV_OPTIONS,
    )
    lines = read_lines(spark, sources).filter(text.rlike(r"\S"))
    parsed_df = stage(lines.select(*MATRIX_KEY, F.inline(F.array(cell))), staging_path)

    is_malformed = F.expr(
        "row_idx IS NULL OR col_idx IS NULL OR val IS NULL"
    ) | ~is_finite(F.col("val"))
    # Collects at most one row per source.
    rejects = sorted(
        parsed_df.filter(is_malformed).groupBy(*MATRIX_KEY).count().collect()
    )
    for scenario, side, n_malformed in rejects:
        _log.warning(
            "refused matrix %s of %s: %d malformed lines", side, scenario, n_malformed
        )
    rejects_df = create_local_df(
        spark, rejects, "scenario string, side string, n_malformed bigint"
    )
    return CsvMatrices(
        lookup_join(
            parsed_df, rejects_df, MATRIX_KEY, CELL_COLUMNS, "left_anti", len(rejects)
        ),
        rejects,
    )
