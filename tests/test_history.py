"""Tests for results file and log processing, and for model accuracy on held-out launches."""

import json
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from matweave.cli import main
from matweave.history.event_logs import (
    labelled_run,
    read_event_logs,
    summarize_run_metrics,
)
from matweave.history.launches import join_catalog
from matweave.history.models import fit_failure_risk
from matweave.queries import history
from matweave.solvers.iteration import ConvergenceError
from matweave.sources.tables import SCHEMAS, read_table
from tests.support import dataset, collect_rows, write_dataset, write_file, write_rows

EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 11, 1)


def make_launch(
    launch_id, scenario, method, started_at, duration_sec, exit_code=0, cores=8
):
    ended_at = (
        None if duration_sec is None else started_at + timedelta(seconds=duration_sec)
    )
    return (
        launch_id,
        scenario,
        method,
        started_at,
        ended_at,
        exit_code,
        cores,
        4096,
        None,
        None,
    )


def test_reloading_appended_results_file_loads_each_line_once(spark, tmp_path):
    lines = [
        "# scenario,method,time_sec,nnz",
        "s,naive,1.5000,3",
        "s,naive,1.5000,3",
        "s,declarative,2",
    ]
    for n_lines in (2, 4, 4):
        write_file(tmp_path / "results/r.txt", *lines[:n_lines])
        main(["records", str(tmp_path / "results"), str(tmp_path / "table")])
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path / "table")))) == [
        ("r.txt", 2, "s", "naive", 1.5, 3, False),
        ("r.txt", 3, "s", "naive", 1.5, 3, False),
        ("r.txt", 4, "s", "declarative", 2.0, None, False),
    ]


def test_times_command_converts_logs_to_results_csv(spark, tmp_path):
    launches = [
        make_launch(n, f"s{n}", "declarative", EARLY, secs)
        for n, secs in enumerate([9, 1.23459, None])
    ]
    write_rows(tmp_path / "launches.parquet", launches, SCHEMAS["launches"])
    write_file(
        tmp_path / "logs/0.log",
        "Total execution time: 1 sec.",
        "",
        "Total execution time:\t7.25sec",
    )
    main(
        [
            "times",
            *(str(tmp_path / name) for name in ("launches.parquet", "logs", "out")),
        ]
    )
    parts = [path.read_text().splitlines() for path in tmp_path.glob("out/*.csv")]
    assert {lines[0] for lines in parts} == {"scenario,method,time_sec"}
    records = sorted(line for lines in parts for line in lines[1:])
    assert records == ["s0,declarative,7.25", "s1,declarative,1.2345"]


def test_task_metrics_are_aggregated_per_labelled_run(spark, tmp_path):
    def make_stage_event(stage_id):
        keys = ["matweave.scenario", "matweave.method"]
        properties = {key: spark.sparkContext.getLocalProperty(key) for key in keys}
        stage_info = {"Stage ID": stage_id}
        return {
            "Event": "SparkListenerStageSubmitted",
            "Stage Info": stage_info,
            "Properties": properties,
        }

    def make_task_event(stage_id, run_time_ms):
        metrics = {
            "Executor Run Time": run_time_ms,
            "Shuffle Read Metrics": {"Remote Bytes Read": 10, "Local Bytes Read": 1},
            "Shuffle Write Metrics": {"Shuffle Bytes Written": 100},
        }
        return {
            "Event": "SparkListenerTaskEnd",
            "Stage ID": stage_id,
            "Task Metrics": metrics,
        }

    # Synthetic event logs with overlapping stage IDs: a two-file rolling log and a single-file log.
    with labelled_run(spark, "s", "naive"):
        events = [
            make_stage_event(0),
            make_task_event(0, 500),
            make_stage_event(0),
            make_task_event(0, 1500),
        ]
    events = [
        json.dumps(event)
        for event in (*events, make_stage_event(1), make_task_event(1, 9000))
    ]
    write_file(tmp_path / "eventlog_v2_app-1/events_1_app-1", *events[:1])
    write_file(tmp_path / "eventlog_v2_app-1/events_2_app-1", *events[1:])
    write_file(tmp_path / "app-2", *events[:2], "{cut off")
    assert sorted(
        collect_rows(summarize_run_metrics(read_event_logs(spark, str(tmp_path))))
    ) == [
        ("app-1", "s", "naive", 2, 2.0, 1.5, 22, 200),
        ("app-2", "s", "naive", 1, 0.5, 0.5, 11, 100),
    ]


def test_runtime_model_beats_per_method_median_baseline(spark):
    data_dir = dataset("sf0.01")
    launches = pd.read_parquet(f"{data_dir}/launches.parquet")
    launches["seconds"] = (launches.ended_at - launches.started_at).dt.total_seconds()
    training = launches.query(
        "exit_code == 0 and seconds > 0 and started_at < '2025-10-01'"
    )
    predictions = (
        history.runtime_model(spark, data_dir).toArrow().to_pandas().merge(launches)
    )
    baseline = predictions.method_name.map(
        training.groupby("method_name").seconds.median()
    )
    assert len(predictions) > 100 and (predictions.started_at >= "2025-10-01").all()
    np.testing.assert_allclose(predictions.actual_sec, predictions.seconds)

    def mean_abs_log_error(predicted):
        return np.abs(np.log(predicted / predictions.actual_sec)).mean()

    assert mean_abs_log_error(predictions.predicted_sec) < 0.25 * mean_abs_log_error(
        baseline
    )


def test_failure_model_has_high_auc_and_is_deterministic(spark):
    first, second = (
        sorted(collect_rows(history.failure_model(spark, dataset("sf0.01"))))
        for _ in range(2)
    )
    _, failed, risk = map(np.array, zip(*first, strict=True))
    assert 0 <= risk.min() and risk.max() <= 1
    assert (risk[failed][:, None] > risk[~failed]).mean() > 0.85
    assert first == second


def test_models_predict_a_constant_with_insufficient_training_data(spark, tmp_path):
    launches = [
        make_launch(0, "s", "naive", EARLY, 5, exit_code=1),
        make_launch(1, "s", "naive", LATE, 5),
        make_launch(2, "s", "new", LATE, 9),
    ]
    data_dir = write_dataset(
        tmp_path, launches=launches, scenarios=[("s", None, None, None, None)]
    )
    assert sorted(collect_rows(history.runtime_model(spark, data_dir))) == [
        (1, 5.0, 1.0),
        (2, 9.0, 1.0),
    ]
    assert (
        len({risk for *_, risk in collect_rows(history.failure_model(spark, data_dir))})
        == 1
    )


def test_recommender_avoids_fast_method_with_high_failure_risk(spark, tmp_path):
    sizes = [100, 200, 400, 800, 3200, 6400, 12_800]
    catalog = [(f"n{size}", "Dense", size, size, 1.0) for size in [*sizes, 150, 9000]]
    runs = [
        (
            f"n{size}",
            method,
            EARLY,
            factor * size / cores,
            int(method == "naive" and size > 1000),
            cores,
        )
        for size in sizes * 8
        for method, factor in (("naive", 1), ("block_sparse", 3), ("declarative", 0.1))
        for cores in (4, 16)
    ]
    launches = [make_launch(launch_id, *run) for launch_id, run in enumerate(runs)]
    data_dir = write_dataset(tmp_path, launches=launches, scenarios=catalog)
    recommendations = {
        row.scenario: row
        for row in history.method_recommender(spark, data_dir).collect()
    }
    small = recommendations["n150"]
    large = recommendations["n9000"]
    assert (small.method_name, small.cores, small.n_past_launches) == ("naive", 16, 0)
    assert (large.method_name, large.cores, large.is_safe) == ("block_sparse", 16, True)
    assert large.predicted_sec == pytest.approx(3 * 9000 / 16, rel=0.2)


def test_recommender_distinguishes_similar_configurations(spark, tmp_path):
    launches = [
        make_launch(n, "s", "naive", EARLY, 10 * cores, cores=cores)
        for n, cores in enumerate([8, 12] * 9)
    ]
    data_dir = write_dataset(
        tmp_path, launches=launches, scenarios=[("s", "Dense", 100, 100, 1.0)]
    )
    assert history.method_recommender(spark, data_dir).first().cores == 8


def test_failure_model_raises_when_not_converged(spark):
    tables = (
        read_table(spark, dataset("sf0.01"), name) for name in ("launches", "scenarios")
    )
    with pytest.raises(ConvergenceError):
        fit_failure_risk(join_catalog(*tables), max_iterations=2)
