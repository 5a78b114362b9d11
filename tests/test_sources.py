"""Tests for text I/O, matrix folders, random matrix generation and persisted tables."""

import math
import struct
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from matweave import Dialect, random_matrix, random_pair, read_text, stage, write_text
from matweave.plans import load
from matweave.queries import generators
from matweave.session import create_local_df, work_folder
from matweave.sources.folders import (
    MatrixSource,
    find_matrices,
    read_lines,
    write_lines,
)
from matweave.sources.generate import (
    catalog_to_specs,
    build_matrix_requests,
    expected_cell_count,
    build_standard_catalog,
)
from matweave.sources.merge_table import MergeTable, sum_by_key
from matweave.sources.numbering import read_numbered_lines
from matweave.sources.numeric_csv import read_csv_matrices
from tests.support import (
    INF,
    NAN,
    dataset,
    make_matrix,
    get_executed_plan,
    collect_rows,
    run_sql,
    setting,
    write_file,
)

LINES_SCHEMA = "scenario string, side string, line_text string"


@pytest.mark.parametrize("dialect", Dialect)
def test_text_round_trip_is_bit_exact(spark, tmp_path, dialect):
    doubles = np.random.default_rng(1).integers(0, 2**64, 3000, np.uint64).view(float)
    values = [
        0.0,
        -0.0,
        NAN,
        INF,
        -INF,
        5e-324,
        1e23,
        *doubles[np.isfinite(doubles)].tolist(),
    ]
    cells = [(-(2**63), 2**63 - 1, val) for val in values] + [(1, 2, 0.1)] * 2
    write_text(make_matrix(spark, [*cells, (1, None, 1.0)]), str(tmp_path / "m"))

    def count_bit_patterns(rows):
        return Counter(struct.pack("qqd", *row) for row in rows)

    assert count_bit_patterns(
        collect_rows(read_text(spark, str(tmp_path / "m"), dialect))
    ) == count_bit_patterns(cells)


def test_write_modes_for_existing_folder(spark, tmp_path):
    folder = str(tmp_path / "m")
    old_cells = [(0, 0, 1.0)]
    new_cells = [(5, 5, 2.0)]
    write_text(make_matrix(spark, old_cells), folder, "keep")
    with pytest.raises(FileExistsError):
        write_text(make_matrix(spark, new_cells), folder)
    write_text(make_matrix(spark, new_cells), folder, "keep")
    assert collect_rows(read_text(spark, folder)) == old_cells
    write_text(make_matrix(spark, new_cells), folder, "replace")
    assert collect_rows(read_text(spark, folder)) == new_cells
    write_text(read_text(spark, folder), folder, "replace")
    assert collect_rows(read_text(spark, folder)) == new_cells


def test_folder_names_round_trip_special_characters(spark, tmp_path):
    names = ["Dense_500", "", "größe", "a/b c", "50%~41", "*[x]{y}", "_hidden", ".."]
    lines = [
        (name, side, f"{side}|{name}") for name in names for side in ("A", "", "_x.y")
    ]
    root = str(tmp_path / "with space [1]")
    write_lines(create_local_df(spark, lines, LINES_SCHEMA), root)
    assert Path(root, "A_Dense_500").is_dir()
    assert sorted(
        collect_rows(read_lines(spark, find_matrices(spark, root)))
    ) == sorted(lines)


def test_multiple_matrices_can_share_source_file(spark, tmp_path):
    first_file = write_file(tmp_path / "m/part-0", "x")
    write_file(tmp_path / "m/part-1", "y")
    folder = str(tmp_path / "m")
    sources = [
        MatrixSource("s", "A", folder),
        MatrixSource("s", "B", folder + "/"),
        MatrixSource("t", "A", first_file),
    ]
    assert sorted(map("".join, collect_rows(read_lines(spark, sources)))) == [
        "sAx",
        "sAy",
        "sBx",
        "sBy",
        "tAx",
    ]


def test_overwrite_preserves_data_on_failure_and_creates_backup_on_success(
    spark, tmp_path
):
    root = str(tmp_path)
    lines = stage(create_local_df(spark, [("s", "A", "old")], LINES_SCHEMA))
    write_lines(lines, root)
    with pytest.raises(Exception, match="made-up failure"):
        write_lines(
            lines.withColumn("line_text", F.raise_error("made-up failure")), root
        )
    assert [path.name for path in tmp_path.iterdir()] == ["A_s"]
    assert collect_rows(read_lines(spark, find_matrices(spark, root))) == [
        ("s", "A", "old")
    ]

    write_lines(lines.withColumn("line_text", F.lit("new")), root)
    assert collect_rows(read_lines(spark, find_matrices(spark, root))) == [
        ("s", "A", "new")
    ]
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/A_s/part*")] == [
        "old\n"
    ]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name in ("a b+c.txt", "d.txt"):
        write_file(
            tmp_path / name, *(f"{name} {line_number}" for line_number in range(1, 501))
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "900"):
        rows = collect_rows(read_numbered_lines(spark, str(tmp_path)))
    assert len(rows) == 1000
    assert all(text == f"{name} {line_number}" for text, name, line_number in rows)


def test_rejected_csv_matrix_is_reported(spark, tmp_path, caplog):
    valid_source = MatrixSource(
        "s", "A", write_file(tmp_path / "a", "1,2,3", "", "1,2,3")
    )
    invalid_source = MatrixSource(
        "s", "B", write_file(tmp_path / "b", "row,col,value", "1,2,3", "1," * 50_000)
    )
    cells, rejected = read_csv_matrices(spark, [valid_source, invalid_source])
    assert collect_rows(cells) == [("s", "A", 1, 2, 3.0)] * 2
    assert rejected == [("s", "B", 2)]
    assert "refused matrix B of s" in caplog.text


@pytest.mark.parametrize(
    "query, densities",
    [
        (generators.gen_dense, "d >= 0.999999"),
        (generators.gen_bernoulli, "d >= 0.3 AND d < 0.999999"),
        (generators.gen_exact_nnz, "d < 0.3 AND n_rows::DOUBLE * n_cols * d >= 1"),
    ],
)
def test_generated_matrices_have_expected_size_and_distribution(
    spark, query, densities
):
    folder = dataset("sf0.01")
    requests = run_sql(
        folder,
        f"""SELECT * FROM (
                SELECT spec_name, unnest(['A', 'B']), unnest([a_rows, b_rows]) AS n_rows,
                       unnest([a_cols, b_cols]) AS n_cols, unnest([a_density, b_density]) AS d
                FROM matrix_specs
                WHERE a_cols = b_rows AND a_rows > 0 AND a_cols > 0 AND b_cols > 0
                  AND isfinite(a_density + b_density))
            WHERE {densities}""",
    )
    generated = dict(
        list(query(spark, folder).toArrow().to_pandas().groupby(["spec_name", "side"]))
    )
    assert len(generated) == requests.num_rows
    for name, side, n_rows, n_cols, density in zip(
        *requests.to_pydict().values(), strict=True
    ):
        cells, size = generated[name, side], n_rows * n_cols
        n = len(cells)
        if query is generators.gen_bernoulli:
            assert abs(n - size * density) <= 5 * math.sqrt(
                size * density * (1 - density)
            )
        else:
            assert n == (size if query is generators.gen_dense else int(size * density))
        assert not cells.duplicated(["row_idx", "col_idx"]).any()
        for indices, length in ((cells.row_idx, n_rows), (cells.col_idx, n_cols)):
            assert indices.between(0, length - 1).all()
            for cutoff in (length // 10, length // 2):
                assert abs(
                    (indices < cutoff).sum() - n * cutoff / length
                ) <= 2.5 * math.sqrt(n)
        if n >= 100:
            assert abs(cells.val.mean()) <= 5 / math.sqrt(n)
            assert abs(cells.val.var() - 1) <= 8 / math.sqrt(n)
    values = np.concatenate([cells.val for cells in generated.values()])
    assert len(set(values)) == len(values)


@pytest.mark.parametrize("shape", [(1, 100_000), (100_000, 1), (6 * 10**9, 7 * 10**9)])
def test_exact_nnz_sampling_is_uniform_for_extreme_shapes(spark, shape):
    density = 29_000.5 / math.prod(shape)
    cells = np.array(
        [row[:2] for row in collect_rows(random_matrix(spark, *shape, density))]
    )
    assert len(np.unique(cells, axis=0)) == len(cells) == 29_000
    for indices, length in zip(cells.T, shape, strict=True):
        if length > 1:
            assert np.abs(np.histogram(indices, 10, (0, length))[0] - 2900).max() < 250


def test_exact_nnz_row_lengths_have_poisson_variance(spark):
    lengths = np.bincount(
        [row for row, *_ in collect_rows(random_matrix(spark, 2000, 2000, 0.005))]
    )
    assert lengths.var() == pytest.approx(lengths.mean(), rel=0.15)


def test_generated_cells_depend_on_seed_not_partitioning(spark, monkeypatch):
    baseline = set(collect_rows(random_matrix(spark, 500, 500, 0.2)))
    monkeypatch.setattr(load, "SMALLEST_SHARE", 5)
    assert set(collect_rows(random_matrix(spark, 500, 500, 0.2))) == baseline
    assert not baseline & set(collect_rows(random_matrix(spark, 500, 500, 0.2, seed=1)))


def test_filter_does_not_recompute_generated_cells(spark):
    cells = random_matrix(spark, 200, 200, 0.01)
    assert get_executed_plan(cells.where("row_idx < col_idx")).count(
        "xxhash64"
    ) == get_executed_plan(cells).count("xxhash64")


def test_standard_catalog_has_expected_cell_counts(spark):
    requests = build_matrix_requests(catalog_to_specs(build_standard_catalog(spark)))
    sizes = dict(
        collect_rows(requests.select("spec_name", expected_cell_count()).distinct())
    )
    assert len(sizes) == 10
    assert (sizes["Dense_2000"], sizes["Scale_0.01_50000"]) == (4_000_000, 25_000_000)
    assert sizes["Sparsity_0.001_5000"] == 25_000


def test_random_pair_rejects_incompatible_shapes(spark):
    with pytest.raises(ValueError):
        random_pair(spark, (3, 4, 1.0), (5, 6, 1.0))


def test_merge_is_idempotent_and_ignores_partial_writes(spark, tmp_path):
    def open_table():
        return MergeTable(
            spark, str(tmp_path), "key int, n bigint", sum_by_key(["key"])
        )

    batch_df = create_local_df(spark, [(7, 1)], "key int, n bigint")
    # Simulate a partial file left by an interrupted writer.
    write_file(tmp_path / "0000000001-batch-0/part-0.parquet", "cut off")
    for batch_id in [*range(10), 3, 8, 9]:
        open_table().merge(str(batch_id), batch_df)
    table = open_table()
    assert collect_rows(table.read()) == [(7, 10)]
    assert collect_rows(table.read(before="4")) == [(7, 4)]
    assert table.unmerged().count() == 2
    with pytest.raises(ValueError):
        table.merge("../elsewhere", batch_df)


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(sparkContext=context, conf={}))
