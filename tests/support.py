"""Simple, unoptimized reference implementations and helpers for comparing library output against them."""

import os
import uuid
from collections import defaultdict
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matweave.operators.cells import CELL_SCHEMA
from matweave.session import create_local_df
from matweave.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


def dataset(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def write_rows(path: Path, rows, schema: str) -> None:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(struct)), path)


def write_dataset(data_dir: Path, **tables) -> str:
    """Write a Parquet dataset with the given rows and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual_col == expected_col, name


def make_matrix(spark, cells) -> DataFrame:
    return create_local_df(spark, cells, CELL_SCHEMA)


def array_to_cells(array: np.ndarray) -> list[tuple[int, int, float]]:
    """Convert an array to (row, column, value) cells, treating NaN entries as missing."""
    return [
        (i, j, float(val)) for (i, j), val in np.ndenumerate(array) if not np.isnan(val)
    ]


def random_cells(seed: int, n_cells: int, rows, cols) -> list[tuple[int, int, float]]:
    """Generate cells with small integer values so sums are exact. Zeros and duplicate coordinates can occur."""
    rng = np.random.default_rng(seed)
    samples = (
        rng.choice(rows, n_cells),
        rng.choice(cols, n_cells),
        rng.integers(-3, 4, n_cells) * 1.0,
    )
    return list(zip(*(sample.tolist() for sample in samples), strict=True))


def sum_by_coordinate(cells) -> dict[tuple[int, int], float]:
    sums = defaultdict(float)
    for row, col, val in cells:
        if None not in (row, col, val):
            sums[row, col] += val
    return dict(sums)


def expected_product_terms(left, right) -> list[tuple[int, int, int, float]]:
    right_by_row = defaultdict(list)
    for (k, j), val in sum_by_coordinate(right).items():
        right_by_row[k].append((j, val))
    return [
        (i, k, j, a * b)
        for (i, k), a in sum_by_coordinate(left).items()
        for j, b in right_by_row[k]
    ]


def expected_product(left, right) -> dict[tuple[int, int], float]:
    return sum_by_coordinate(
        (i, j, val) for i, _, j, val in expected_product_terms(left, right)
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_cells(df: DataFrame, expected: dict) -> None:
    rows = collect_rows(df.select("row_idx", "col_idx", "val"))
    assert len(rows) == len(expected)
    assert {row[:2]: row[2] for row in rows} == pytest.approx(
        expected, rel=1e-12, nan_ok=True
    )


def read_finite_cells(data_dir: str, table: str) -> list[tuple]:
    rows = zip(
        *pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().values(), strict=True
    )
    return [row for row in rows if None not in row and np.isfinite(row[-1])]


def dense(cells, square: bool = False) -> tuple[list[int], list[int], np.ndarray]:
    """Return the row and column indices present in ``cells`` and the dense array over those indices.

    If ``square`` is true, both axes use the union of the row and column indices.
    """
    sums = sum_by_coordinate(cells)
    rows, cols = ({key[axis] for key in sums} for axis in (0, 1))
    rows, cols = (
        sorted(rows | cols if square else indices) for indices in (rows, cols)
    )
    row_positions, col_positions = (
        {index: pos for pos, index in enumerate(indices)} for indices in (rows, cols)
    )
    array = np.zeros((len(rows), len(cols)))
    for (row, col), val in sums.items():
        array[row_positions[row], col_positions[col]] = val
    return rows, cols, array


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the metrics of every Spark stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Above 1,000 stages Spark retains only 900, evicting skipped stages first and then the oldest.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    stages += map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)
    assert 0 < len(stages) < 900


def bytes_to_driver(stages) -> int:
    """Return the task result bytes sent to the driver, excluding a 15 KB allowance per task for metrics."""
    return sum(
        max(0, stage.resultSize() - 15_000 * stage.numCompleteTasks())
        for stage in stages
    )


def write_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines))
    return str(path)


def snapshot(directory: Path) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def setting(spark, key: str, value: str):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


class SimulatedInterrupt(BaseException):
    """Raised to simulate external termination of the process."""


@contextmanager
def stopped_at(
    target, attr_name: str, call: int, expected_exception=SimulatedInterrupt
):
    """Patch an attribute of ``target`` to raise ``SimulatedInterrupt`` on call number ``call`` (1-based).

    The block must raise ``expected_exception``.
    """
    original = getattr(target, attr_name)
    call_counter = count(1)

    def call_or_interrupt(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedInterrupt
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(expected_exception):
        patch.setattr(target, attr_name, call_or_interrupt)
        yield
