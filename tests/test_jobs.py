"""Integration tests for batch job output and restart behavior, using real files."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest

from matweave import read_text, session
from matweave.cli import main
from matweave.history.records import pivot_best_times, parse_records
from matweave.jobs import inputs, products, runs
from matweave.jobs.banded import BandedProduct
from matweave.jobs.corrections import VersionedMatrixPair
from matweave.jobs.experiment import run_experiment
from matweave.jobs.ingest import CellStore
from matweave.jobs.maintained import MatrixAccumulator, IncrementalProduct
from matweave.jobs.runs import ScenarioRunner, run_scenario, run_scenarios
from matweave.jobs.scenarios import Scenario, find_scenarios
from matweave.jobs.sweep import plan_by_size, plan_all_runs, sweep, sweep_sums
from matweave.operators.tiled import TiledProduct
from matweave.queries import text
from matweave.session import create_local_df
from matweave.sources.files import HadoopFileSystem
from matweave.sources.folders import find_matrices
from matweave.sources.merge_table import MergeTable
from matweave.sources.numbering import read_numbered_lines
from matweave.sources.tables import SCHEMAS
from tests import awkward
from tests.support import (
    assert_cells,
    bytes_to_driver,
    dataset,
    make_matrix,
    get_executed_plan,
    expected_product,
    random_cells,
    recorded_stages,
    collect_rows,
    snapshot,
    stopped_at,
    sum_by_coordinate,
    write_dataset,
    write_file,
    write_rows,
)

# With block size 1000, row 0 cancels across inner blocks, row 1 within a block, and row 2 does not cancel.
LEFT = ["0,1,1", "0,1001,1", "1,1,1", "1,2,1", "2 1 5", "3, 1, 1"]
RIGHT = ["1,0,1", "1001,0,-1", "2,0,-1"]


@pytest.fixture
def root(tmp_path):
    matrices = {
        "A_one": LEFT,
        "B_one": RIGHT,
        "A_two": ["0,0,2"],
        "B_two": ["0,0,3"],
        "A_half": LEFT,
    }
    for name, lines in matrices.items():
        write_file(tmp_path / "inputs" / name / "part-0", *lines[:2])
        write_file(tmp_path / "inputs" / name / "part-1", *lines[2:])
    return tmp_path / "inputs"


def read_with_masked_times(path) -> list[str]:
    return re.sub(r",\d+\.\d{4},", ",t,", path.read_text()).splitlines()


def make_changes(spark, *rows):
    """Each row is (change_id, side, row, col, value or None for a delete, day)."""
    return create_local_df(
        spark,
        [
            (
                *row[:4],
                "delete" if row[4] is None else "set",
                row[4],
                *[datetime(2025, 1, row[5])] * 2,
            )
            for row in rows
        ],
        SCHEMAS["cell_changes"],
    )


def test_each_run_appends_a_result_record(spark, root, tmp_path):
    results_path = tmp_path / "results.txt"
    write_file(results_path, "earlier,naive,1.0000,5")
    args = ["run", "one", str(root / "A_one"), str(root / "B_one"), str(results_path)]
    for method in ("naive", "broadcast", "block", "lenient_block", "quick"):
        assert main([*args, method]) == 0
    main([*args, "block", "--block-size", "2000", "--warm-up"])
    assert read_with_masked_times(results_path) == [
        "earlier,naive,t,5",
        "one,naive,t,3",
        "one,broadcast_csr,t,1",
        "one,block_sparse,t,2",
        "one,block_best_v6,t,4",
        "one,unknown,t,0",
        "one,block_sparse,t,1",
    ]
    assert "one,unknown,0.0000,0" in results_path.read_text()


def test_missing_arguments_exit_with_code_1():
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "scenario", "a", "b"])
    assert exc_info.value.code == 1


def test_failures_are_isolated_per_scenario(spark, root, tmp_path):
    valid = Scenario("good", str(root / "A_two"), str(root / "B_two/part-0"))
    results_path = tmp_path / "results.txt"
    run_scenarios(
        spark,
        [valid, Scenario("bad", valid.left, str(root / "gone"))],
        str(results_path),
        "naive",
    )
    assert read_with_masked_times(results_path) == [
        "good,naive,t,1",
        "bad,naive,-1.0000,0",
    ]


def test_scenarios_are_timed_independently(spark, root, tmp_path, monkeypatch):
    monkeypatch.setattr(
        runs, "time", SimpleNamespace(perf_counter=iter([10, 11, 20, 25]).__next__)
    )
    run_scenarios(
        spark, find_scenarios(spark, str(root)), str(tmp_path / "results.txt"), "naive"
    )
    assert (
        tmp_path / "results.txt"
    ).read_text() == "one,naive,1.0000,3\ntwo,naive,5.0000,1\n"


def test_corrupt_input_does_not_fail_other_scenarios_in_batch(spark, root, tmp_path):
    # A deliberately corrupted archive.
    write_file(root / "A_one/part-2.gz", "not compressed")
    run_scenarios(
        spark, find_scenarios(spark, str(root)), str(tmp_path / "results.txt"), "naive"
    )
    assert read_with_masked_times(tmp_path / "results.txt") == [
        "one,naive,-1.0000,0",
        "two,naive,t,1",
    ]


def test_configuration_errors_are_raised_and_not_recorded(
    spark, root, tmp_path, monkeypatch
):
    args = (
        spark,
        find_scenarios(spark, str(root)),
        str(tmp_path / "results.txt"),
        "block",
    )
    with pytest.raises(ValueError):
        run_scenarios(*args, block_size=0)
    monkeypatch.setattr(
        session, "work_folder", lambda _: write_file(tmp_path / "not a folder")
    )
    with pytest.raises(runs.RUN_FAILURES):
        run_scenarios(*args)
    assert not (tmp_path / "results.txt").exists()


def test_sum_respects_declared_dimensions(spark, tmp_path, capsys):
    left = write_file(tmp_path / "a", "0,0,2", "0,0,1", "1,1,10", "2000,0,100")
    right = write_file(tmp_path / "b", "0,0,1", "0,1,1", "1,1,1")
    main(["sum", left, right])
    main(["sum", left, right, "--rows", "1", "--cols", "1"])
    assert capsys.readouterr().out.split() == ["16.0", "3.0"]
    with pytest.raises(ValueError):
        main(["sum", left, write_file(tmp_path / "c", "# comment")])


def test_sweep_resumes_without_reruns_or_duplicate_records(spark, root, tmp_path):
    catalog = create_local_df(
        spark, [["one"], ["two"], ["half"], ["absent"]], "scenario string"
    )

    def run_sweep():
        return sweep(
            plan_all_runs(catalog, ["naive", "broadcast"]),
            str(root),
            str(tmp_path / "sweep"),
        )

    with stopped_at(ScenarioRunner, "timed", call=2):
        run_sweep()
    (results_path,) = (tmp_path / "sweep").glob("*.txt")
    assert re.fullmatch(r"experiment_results_\d{8}_\d{6}\.txt", results_path.name)
    partial_results = results_path.read_text()
    assert read_with_masked_times(results_path)[-1] == "one,naive,t,3"

    outcomes = {row[:2]: (row.status, row.nnz) for row in run_sweep().collect()}
    assert results_path.read_text().startswith(partial_results)
    assert read_with_masked_times(results_path) == [
        "# scenario,method,time_sec,nnz",
        *("half,naive,-1.0000,0", "half,broadcast_csr,-1.0000,0"),
        *(
            "one,naive,t,3",
            "one,broadcast_csr,t,1",
            "two,naive,t,1",
            "two,broadcast_csr,t,1",
        ),
    ]
    assert [outcomes[name, "naive"] for name in ("one", "half", "absent")] == [
        ("done", 3),
        ("failed", None),
        ("skipped", None),
    ]


def test_sweep_follows_plan_and_logs_every_run(spark, root, tmp_path):
    sizes = [("one", 20_000, 1), ("two", 19_999, None), ("half", None, 20_000)]
    catalog = create_local_df(
        spark, sizes, "scenario string, n_rows bigint, n_cols bigint"
    )
    outcomes = sweep(
        plan_by_size(catalog, ["naive", "declarative"]), str(root), str(tmp_path)
    )
    assert sorted(collect_rows(outcomes)) == [
        ("half", "declarative", "failed", "missing_input", None, None, 1),
        ("one", "declarative", "failed", "malformed_input", None, None, 1),
        ("two", "declarative", "done", None, None, 6.0, 1),
        ("two", "naive", "done", None, 1, None, 1),
    ]
    logs = {
        re.sub(r"_\d{8}_\d{6}\.log", "", path.name): path.read_text()
        for path in tmp_path.glob("logs/*")
    }
    assert sorted(logs) == [
        "half_declarative",
        "one_declarative",
        "two_declarative",
        "two_naive",
    ]
    assert (
        "B_half" in logs["half_declarative"]
        and "A has 1 malformed" in logs["one_declarative"]
    )

    best_times = pivot_best_times(
        parse_records(read_numbered_lines(spark, f"{tmp_path}/*.txt"))
    ).collect()
    (seconds,) = [row.declarative_sec for row in best_times if row.declarative_sec]
    assert (
        f"Sum: 6.0\nTotal execution time: {seconds:.4f} sec." in logs["two_declarative"]
    )


def test_sweep_does_not_collect_large_matrices_to_driver(spark, tmp_path):
    n = 60_000
    band_lines = [
        f"{row},{(row + offset) % n},1" for row in range(n) for offset in (0, 1)
    ]
    for side in "AB":
        write_file(tmp_path / "inputs" / f"{side}_band" / "part-0", *band_lines)
    plan = plan_all_runs(create_local_df(spark, [["band"]], "scenario string"))
    with recorded_stages(spark) as stages:
        outcomes = sweep(plan, str(tmp_path / "inputs"), str(tmp_path / "sweep"))
        assert collect_rows(outcomes.select("status", "nnz")) == [("done", 3 * n)] * 3
    assert bytes_to_driver(stages) < n


def test_sweep_sums_writes_three_columns_and_records_failed_run_durations(
    spark, root, tmp_path
):
    catalog = create_local_df(spark, [["half"], ["two"]], "scenario string")
    first, second = (
        sorted(collect_rows(sweep_sums(catalog, str(root), str(tmp_path))))
        for _ in range(2)
    )
    assert first == second and [row[2] for row in first] == ["failed", "done"]
    (results_path,) = tmp_path.glob("*.txt")
    expected_pattern = (
        r"scenario,method,time_sec\nhalf,declarative,[\d.]+\ntwo,declarative,[\d.]+\n"
    )
    assert re.fullmatch(expected_pattern, results_path.read_text())


def test_printed_and_written_reports_are_not_truncated(spark, root, tmp_path, capsys):
    write_rows(
        tmp_path / "catalog",
        [(f"s{n}", None, 1, 1, 1.0) for n in range(75)],
        SCHEMAS["scenarios"],
    )
    args = [
        "sweep",
        str(root),
        str(tmp_path / "sweep"),
        "--catalog",
        str(tmp_path / "catalog"),
    ]
    main(args)
    main([*args, "--output", str(tmp_path / "report")])
    assert (
        capsys.readouterr().out.count(",skipped,")
        == spark.read.parquet(f"{tmp_path}/report").count()
        == 225
    )


def test_inputs_are_generated_once_and_published_atomically(spark, tmp_path):
    rows = [
        ("p", 4, 5, 5, 6, 1.0, 0.1),
        ("q", 3, 3, 3, 3, 0.0, 1.0),
        ("bad", 1, 2, 3, 4, 1.0, 1.0),
    ]
    specs = create_local_df(spark, rows, SCHEMAS["matrix_specs"])
    store_dir = tmp_path / "store"
    publish_dir = tmp_path / "inputs"
    write_file(publish_dir / "A_p/stale", "99,99,1")

    with stopped_at(HadoopFileSystem, "rename", call=2):
        inputs.generate_inputs(specs, str(store_dir), str(publish_dir))
    assert [path.name for path in store_dir.iterdir()] == ["A_p"]
    partial_snapshot = snapshot(store_dir)

    assert sorted(
        collect_rows(inputs.generate_inputs(specs, str(store_dir), str(publish_dir)))
    ) == [
        ("bad", "A", "rejected", None, None),
        ("bad", "B", "rejected", None, None),
        ("p", "A", "published", "dense", 20),
        ("p", "B", "published", "exact", 3),
        ("q", "A", "published", "exact", 0),
        ("q", "B", "published", "dense", 9),
    ]
    assert partial_snapshot.items() <= snapshot(store_dir).items()
    assert {path.name for path in publish_dir.glob("[AB]_*")} == {
        "A_p",
        "B_p",
        "A_q",
        "B_q",
    }

    published_snapshot = snapshot(publish_dir)
    inputs.generate_inputs(specs, str(store_dir), str(publish_dir))
    assert snapshot(publish_dir) == published_snapshot
    write_file(publish_dir / "B_q/stale", "99,99,1")
    inputs.generate_inputs(specs, str(store_dir), str(publish_dir))
    assert {
        path.parent.name
        for path in published_snapshot.keys() - snapshot(publish_dir).keys()
    } == {"B_q"}


def test_experiment_multiplies_generated_inputs(spark, tmp_path):
    rows = [
        ("p", 4, 5, 5, 6, 1.0, 0.2),
        ("hollow", 3, 3, 3, 3, 0.0, 1.0),
        ("bad", 1, 2, 3, 4, 1.0, 1.0),
    ]
    specs = create_local_df(spark, rows, SCHEMAS["matrix_specs"])
    empty_stats, nonempty_stats = collect_rows(run_experiment(specs, str(tmp_path)))
    product = expected_product(
        *(
            collect_rows(read_text(spark, f"{tmp_path}/inputs/{side}_p"))
            for side in "AB"
        )
    )
    assert empty_stats == ("hollow", 0, 9, 0, 0, 0.0)
    assert nonempty_stats == (
        "p",
        20,
        6,
        24,
        len(product),
        pytest.approx(sum(val**2 for val in product.values())),
    )
    assert read_with_masked_times(tmp_path / "results.txt")[2:] == [
        f"p,naive,t,{len(product)}"
    ]

    input_snapshot = snapshot(tmp_path / "inputs")
    assert collect_rows(run_experiment(specs, str(tmp_path))) == [
        empty_stats,
        nonempty_stats,
    ]
    assert snapshot(tmp_path / "inputs") == input_snapshot and not any(
        "bad" in path.parent.name for path in input_snapshot
    )


def test_publish_products_resumes_and_output_is_reusable_as_input(
    spark, root, tmp_path
):
    output_dir = tmp_path / "products"

    def publish(version: str):
        return sorted(
            collect_rows(
                products.publish_products(spark, str(root), str(output_dir), version, 1)
            )
        )

    with stopped_at(products, "write_lines", call=2):
        publish("first")
    assert [path.name for path in output_dir.iterdir()] == ["C_one"]
    partial_snapshot = snapshot(output_dir)
    assert publish("first")[-2:] == [("one", 2, 0, 5.0), ("two", 0, 0, 6.0)]
    assert partial_snapshot.items() <= snapshot(output_dir).items()

    write_file(root / "B_two/part-1", "0,0,1")
    assert publish("second")[-2:] == [("one", 2, 0, 5.0), ("two", 0, 0, 8.0)]
    product_dirs = str(output_dir / "C_one"), str(output_dir / "C_two")
    assert (
        run_scenario(
            spark, "next", *product_dirs, str(tmp_path / "results.txt"), "naive"
        ).nnz
        == 3
    )


def test_reingesting_matrix_overwrites_only_its_cells_and_quarantined_rows(
    spark, root, tmp_path
):
    store = CellStore(spark, str(tmp_path / "store"))
    sources = find_matrices(spark, str(root))
    store.ingest(sources)
    initial_cells = set(collect_rows(store.cells()))
    rejected = [(name, "A", "part-1", 4, "3, 1, 1") for name in ("half", "one")]
    assert sorted(collect_rows(store.quarantine())) == rejected

    write_file(root / "A_one/part-1", "# corrected", "0,1,2")
    report = store.ingest([source for source in sources if source[:2] == ("one", "A")])
    assert collect_rows(report) == [("one", "A", 4, 1, 3, 0, 2)]
    unchanged_cells = {cell for cell in initial_cells if cell[:2] != ("one", "A")}
    reloaded_cells = {("one", "A", 0, 1, 3.0), ("one", "A", 0, 1001, 1.0)}
    assert sorted(collect_rows(store.cells())) == sorted(
        unchanged_cells | reloaded_cells
    )
    assert collect_rows(store.quarantine()) == rejected[:1]


def test_quarantined_archive_lines_preserve_source_file_and_line_number(
    spark, tmp_path, monkeypatch
):
    lines = awkward.tables()["matrix_lines"]
    monkeypatch.setattr(text, "scratch_path", lambda _, label: str(tmp_path / label))
    report = text.ingest_matrix_files(
        spark, write_dataset(tmp_path / "tables", matrix_lines=lines)
    ).collect()
    quarantined = collect_rows(CellStore(spark, str(tmp_path / "store")).quarantine())
    assert (
        set(quarantined) <= set(lines)
        and len(set(quarantined)) == sum(row.n_rejected for row in report) > 30
    )


def test_banded_product_recomputes_only_unfinished_bands(spark, tmp_path):
    left = random_cells(1, 90, range(-6000, 6000, 500), range(9))
    right = random_cells(2, 40, range(9), range(9))
    operands = (make_matrix(spark, left), make_matrix(spark, right))
    table = BandedProduct(spark, str(tmp_path))
    assert table.write(*operands, waves=3, stop_after=1) == 1
    partial_snapshot = snapshot(tmp_path)
    assert 0 < table.finished_bands().count() < 12
    # Simulate uncommitted output from an interrupted batch of bands.
    write_rows(
        tmp_path / "wave-stopped/cells/part-0.parquet",
        [(0, 0, 9.0)],
        SCHEMAS["cells_a"],
    )

    table.write(*operands, waves=2)
    assert_cells(table.cells(), expected_product(left, right))
    final_snapshot = snapshot(tmp_path)
    assert partial_snapshot.items() <= final_snapshot.items()
    assert table.write(*operands) == 0
    assert snapshot(tmp_path) == final_snapshot


def test_accumulator_steps_are_idempotent(spark, tmp_path):
    identity = make_matrix(spark, [(0, 0, 1.0)])
    for step_id in ("a", "a", "b", "a"):
        accumulator = MatrixAccumulator(spark, str(tmp_path))
        accumulator.load(make_matrix(spark, [(0, 0, 8.0), (1, 1, 4.0)]))
        accumulator.multiply_add(step_id, identity, identity, alpha=3.0, beta=0.5)
    assert_cells(accumulator.cells(), {(0, 0): 6.5, (1, 1): 1.0})


def test_late_arriving_change_does_not_overwrite_newer_change(spark, tmp_path):
    matrices = VersionedMatrixPair(spark, str(tmp_path))
    matrices.load(
        make_matrix(spark, [(0, 0, 1.0), (1, 1, 1.0)]),
        make_matrix(spark, [(0, 0, 2.0)]),
    )
    newer = make_changes(
        spark, (1, "A", 0, 0, None, 5), (2, "B", 4, 4, 0.0, 5), (3, "C", 0, 0, 1.0, 5)
    )
    for batch_id, changes in (
        ("1", newer),
        ("2", make_changes(spark, (9, "A", 0, 0, 7.0, 4))),
        ("3", newer),
    ):
        matrices.apply(changes, batch_id)
    assert sorted(collect_rows(matrices.cells())) == [
        ("A", 1, 1, 1.0, None),
        ("B", 0, 0, 2.0, None),
        ("B", 4, 4, 0.0, 2),
    ]
    assert [row[0] for row in collect_rows(matrices.quarantine.read())] == [3]


def test_incremental_product_matches_full_recompute(spark, tmp_path):
    left = random_cells(3, 20, range(6), range(6)) + [
        (7, 7, 1e20),
        (7, 8, 1.0),
        (9, 9, 1.0),
    ]
    right = random_cells(4, 20, range(6), range(6)) + [
        (7, 7, 1.0),
        (8, 7, 1.0),
        (9, 9, 1.0),
    ]
    changes = make_changes(
        spark,
        (1, "A", 7, 7, 2.0, 1),
        (2, "A", 9, 9, None, 1),
        (3, "B", 9, 9, None, 1),
        (4, "B", 8, 8, 5.0, 1),
    )
    IncrementalProduct(spark, str(tmp_path)).load(
        make_matrix(spark, left), make_matrix(spark, right)
    )
    with stopped_at(MergeTable, "merge", call=3):
        IncrementalProduct(spark, str(tmp_path)).refresh(changes, "1")

    product = IncrementalProduct(spark, str(tmp_path))
    report = sorted(collect_rows(product.refresh(changes, "1")))
    assert report == [
        (7, 7, "update", 1e20, 3.0),
        (7, 8, "insert", None, 5.0),
        (9, 9, "delete", 1.0, None),
    ]
    expected = expected_product(left[:20], right[:20]) | sum_by_coordinate(
        [(7, 7, 3.0), (7, 8, 5.0)]
    )
    assert_cells(product.cells(), expected)

    refreshed_snapshot = snapshot(tmp_path)
    assert sorted(collect_rows(product.refresh(changes, "1"))) == report
    assert snapshot(tmp_path) == refreshed_snapshot
    assert collect_rows(product.refresh(changes, "again")) == []
    reinserts = make_changes(spark, (5, "A", 9, 9, 2.0, 2), (6, "B", 9, 9, 3.0, 2))
    assert collect_rows(product.refresh(reinserts, "2")) == [
        (9, 9, "insert", None, 6.0)
    ]


def test_cli_generate_multiply_and_query(spark, tmp_path):
    a, b, c, dims_path = (str(tmp_path / name) for name in ("a", "b", "c", "sizes"))
    main(["generate", "8", "9", "0.5", a])
    main(["generate", "9", "7", "0.2", b, "--seed", "3"])
    main(["multiply", a, b, c, "--method", "block"])
    assert_cells(
        read_text(spark, c),
        expected_product(*(collect_rows(read_text(spark, path)) for path in (a, b))),
    )
    main(["query", "infer_dims", dataset("sf0.001"), "--output", dims_path])
    assert spark.read.parquet(dims_path).columns == [
        "scenario",
        "side",
        "n_rows",
        "n_cols",
    ]


@pytest.mark.parametrize(
    ("method", "n_cancelled"), [("lenient_block", 2), ("block", 1)]
)
def test_block_run_skips_packing_for_single_cell_strips(
    spark, monkeypatch, method, n_cancelled
):
    count_dfs, original_count = [], TiledProduct.count
    monkeypatch.setattr(
        TiledProduct,
        "count",
        lambda tiled: count_dfs.append(original_count(tiled)) or count_dfs[-1],
    )
    sparse_indices = range(5000, 400_000, 2000)
    left, right = (
        [
            (i, j, 1.0)
            for i, j, _ in random_cells(seed, 400, sparse_indices, sparse_indices)
        ]
        for seed in (1, 2)
    )
    expected = len(expected_product(left, right)) + n_cancelled
    # Row 0 cancels across inner blocks and row 1 cancels within a block.
    left += [(0, 1, 1.0), (0, 1001, 1.0), (1, 1, 1.0), (1, 2, 1.0)]
    right += [(1, 0, 1.0), (2, 0, -1.0), (1001, 0, -1.0)]
    assert (
        runs.RUN_METHODS[method].count(
            make_matrix(spark, left), make_matrix(spark, right), 1000
        )
        == expected
    )
    plan = get_executed_plan(*count_dfs)
    assert "collect_list" not in plan and "MapInArrow" not in plan and "sum(val" in plan
