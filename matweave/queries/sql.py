"""DuckDB SQL fragments shared by the reference queries."""

WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
INTEGER_PATTERN = "[+-]?[0-9]+"
UNSIGNED_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = f"[+-]?{UNSIGNED_PATTERN}"
HEXADECIMAL_PATTERN = (
    r"[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
)


def canonical_cells(table: str, condition: str = "isfinite(val)") -> str:
    """Build a subquery that drops null indices, filters on ``condition`` and sums duplicate cells."""
    return f"""(
        SELECT row_idx, col_idx, sum(val) AS val FROM {table}
        WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND {condition} GROUP BY ALL)"""


def times(left: str, right: str) -> str:
    return f"""(
        SELECT l.row_idx, r.col_idx, sum(l.val * r.val) AS val, count(*) AS n_terms
        FROM {left} l JOIN {right} r ON l.col_idx = r.row_idx GROUP BY ALL)"""


def transposed(matrix: str) -> str:
    return f"(SELECT col_idx AS row_idx, row_idx AS col_idx, val FROM {matrix})"


def offset(index: str, block_size: int | str = 1000) -> str:
    return f"(({index} % {block_size} + {block_size}) % {block_size})"


def block(index: str, block_size: int | str = 1000) -> str:
    return f"(({index} - {offset(index, block_size)}) // {block_size})"


def _build_pair_ctes(condition: str) -> str:
    return f"""
        a AS {canonical_cells("cells_a", condition)},
        b AS {canonical_cells("cells_b", condition)},
        ab AS {times("a", "b")}"""


# CTEs for a, b and their product ab, with and without non-finite values.
PAIR_CTES = _build_pair_ctes("val IS NOT NULL")
FINITE_PAIR_CTES = _build_pair_ctes("isfinite(val)")


def _parse_cells_sql(fields_expr: str, value_pattern: str, value_expr: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT scenario, side, file_name, line_no, try_cast(f[1] AS BIGINT) AS row_idx,
                   try_cast(f[2] AS BIGINT) AS col_idx, {value_expr} AS val
            FROM (SELECT *, {fields_expr} AS f
                  FROM (SELECT *, trim(line_text, {WHITESPACE}) AS t FROM matrix_lines))
            WHERE len(f) = 3 AND regexp_full_match(f[1], '{INTEGER_PATTERN}')
              AND regexp_full_match(f[2], '{INTEGER_PATTERN}')
              AND regexp_full_match(f[3], '{value_pattern}'))
        WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL)"""


_HEXADECIMAL_VALUE = r"""
    if(f[3] LIKE '-%', -1, 1)
    * try_cast('0x' || replace(regexp_extract(f[3], '[xX](.*)[pP]', 1), '.', '') AS UBIGINT)
    * pow(2, try_cast(regexp_extract(f[3], '[pP]([+-]?[0-9]+)', 1) AS INT)
             - 4 * len(regexp_extract(f[3], '\.(.*)[pP]', 1)))"""

STRICT_CELLS = _parse_cells_sql(
    f"""list_transform(
            CASE WHEN contains(t, ' ') THEN regexp_split_to_array(t, '[[:space:]]+')
                 WHEN contains(t, ',') THEN string_split(t, ',')
                 ELSE string_split(t, chr(9)) END,
            lambda x: trim(x, {WHITESPACE}))""",
    f"{DECIMAL_PATTERN}|[+-]?(?i:nan|inf|infinity)",
    "try_cast(f[3] AS DOUBLE)",
)
LENIENT_CELLS = _parse_cells_sql(
    r"list_filter(regexp_split_to_array(t, '[ ,\t]'), lambda x: x <> '')",
    f"({DECIMAL_PATTERN}|{HEXADECIMAL_PATTERN})[dDfF]?|[+-]?(NaN|Infinity)",
    f"coalesce({_HEXADECIMAL_VALUE}, try_cast(rtrim(f[3], 'dDfF') AS DOUBLE))",
)
_CSV_CELLS = _parse_cells_sql(
    f"list_transform(string_split(t, ','), lambda x: trim(x, {WHITESPACE}))",
    DECIMAL_PATTERN,
    "if(isfinite(try_cast(f[3] AS DOUBLE)), try_cast(f[3] AS DOUBLE), NULL)",
)

# CTEs for parsed cells (csv_cells) and matrices rejected for malformed lines (refused).
CSV_CTES = f"""
    csv_cells AS {_CSV_CELLS},
    refused AS (
        SELECT DISTINCT scenario, side
        FROM matrix_lines ANTI JOIN csv_cells USING (scenario, side, file_name, line_no)
        WHERE trim(line_text, {WHITESPACE}) <> '')"""

# CTEs for each scenario's canonical cells and partial products (terms).
SCENARIO_CTES = f"""
    cells AS (
        SELECT scenario, side, row_idx, col_idx, sum(val) AS val, count(*) AS n_entries
        FROM {STRICT_CELLS} GROUP BY ALL),
    terms AS (
        SELECT a.scenario, a.row_idx, a.col_idx AS k, b.col_idx, a.val * b.val AS val,
               a.n_entries * b.n_entries AS n_raw
        FROM cells a JOIN cells b ON a.scenario = b.scenario AND a.col_idx = b.row_idx
        WHERE a.side = 'A' AND b.side = 'B')"""

ALL_SCENARIOS = "(SELECT DISTINCT scenario FROM matrix_lines)"
PAIRED_SCENARIOS = """(
    SELECT scenario FROM matrix_lines GROUP BY ALL HAVING bool_or(side = 'A') AND bool_or(side = 'B'))"""
DECLARED_SIZES = f"""(
    SELECT scenario, coalesce(n_rows, 2000) AS n_rows, coalesce(n_cols, 2000) AS n_cols
    FROM {ALL_SCENARIOS} LEFT JOIN scenarios USING (scenario))"""
WITHIN_DECLARED_SHAPE = """
    side IN ('A', 'B') AND row_idx >= 0 AND row_idx < if(side = 'A', n_rows, n_cols)
    AND col_idx >= 0 AND col_idx < n_cols"""

RUN_RECORDS = f"""(
    SELECT file_name, line_no, f[1] AS scenario, f[2] AS method,
           try_cast(f[3] AS DOUBLE) AS time_sec, try_cast(f[4] AS BIGINT) AS nnz, written_at
    FROM (SELECT DISTINCT *, string_split(trim(line_text, {WHITESPACE}), ',') AS f FROM run_lines)
    WHERE f[1] <> '' AND f[1] NOT LIKE '#%' AND f[2] <> '' AND regexp_full_match(f[3], '{DECIMAL_PATTERN}')
      AND (len(f) = 3 OR len(f) = 4 AND regexp_full_match(f[4], '{INTEGER_PATTERN}') AND nnz IS NOT NULL))"""

LATEST_CHANGES = """(
    SELECT side, row_idx, col_idx, change_id, if(change_kind = 'set', val, NULL) AS val
    FROM cell_changes c
    WHERE side IN ('A', 'B') AND row_idx IS NOT NULL AND col_idx IS NOT NULL
      AND changed_at IS NOT NULL
      AND (change_kind = 'delete' OR change_kind = 'set' AND isfinite(c.val))
    QUALIFY row_number() OVER (
        PARTITION BY side, row_idx, col_idx ORDER BY changed_at DESC, change_id DESC) = 1)"""
