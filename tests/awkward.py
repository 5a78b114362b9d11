"""A small synthetic test dataset in which nearly every row is an edge case."""

import json
from datetime import datetime, timedelta

import numpy as np

from tests.support import INF, NAN, random_cells

_INDICES = [-2001, -1000, -1, 0, 1, 2, 3, 5, 999, 1000, 1001, 4000, 2**41]
_INVALID_CELLS = [
    (None, 1, 1.0),
    (1, None, 1.0),
    (1, 1, None),
    (5, 999, NAN),
    (3, 1000, INF),
    (3, 1000, -INF),
]
_START_TIME = datetime(2025, 9, 28, 23, 59, 58)

# Deliberately malformed or unusual matrix lines.
EDGE_CASE_LINES = [
    *(
        None,
        "",
        " \t ",
        "\r",
        "# 1,2,3",
        "#1,2,3",
        "row,col,value",
        "1,2",
        "1,2,3,4",
        "1,2,3,",
    ),
    *(
        "1,2,3",
        "1 2 3",
        "1\t2\t3",
        "1, 2, 3",
        "1,,2,3",
        ",1,2,3",
        "1\t2,3",
        "1\t\t2\t3",
        "1,\t2,3",
    ),
    *(
        "1 2\t3",
        "1\t2\t3 ",
        "1\t\t2\t3 ",
        "1\x0b2 3",
        "1\x0b2\x0c3",
        "1\r\t2\t3",
        " 1,2,3\r",
        "1,2,3\r,",
    ),
    *(
        "+1,02,.5",
        "-1,-0,-2.",
        "1.0,2,3",
        "1_0,2,3",
        "1,2,1_0",
        "1,2,1e",
        "1,2,1E-3",
        "1,2,.",
    ),
    *(
        "1,2,3d",
        "1,2,3F",
        "1,2,0x1p3",
        "1,2,-0X1.8P-1d",
        "1,2,0x1",
        "4,4,1e999",
        '"1","2","3"',
    ),
    *(
        "4,5,inf",
        "4,5,-INF",
        "4,5,+Infinity",
        "4,5,nan",
        "4,5,-NaN",
        "4,5,+nan",
        "4,5,NaNd",
    ),
    *(
        "1\xa02\xa03",
        "1，2，3",
        "١,2,3",
        "1,2,−3",
        "9223372036854775808,2,3",
        "4294967296,2,3",
    ),
    "1,2," + "3," * 4000,
]


def _make_matrix_lines() -> list[tuple]:
    def make_random_lines(seed: int) -> list[str]:
        return [
            f"{i},{j},{val}" for i, j, val in random_cells(seed, 70, _INDICES, _INDICES)
        ]

    matrices = {
        ("damaged", "A"): EDGE_CASE_LINES,
        ("damaged", "B"): ["2,1,2", "5,0,1", "2 7 -1", "0, 3, 1"],
        ("clean", "A"): [*make_random_lines(1), None, " ", " 1 , 2 ,3\r"],
        ("clean", "B"): make_random_lines(2),
        ("clean", "_c.d"): ["1,1,1", "oops"],
        ("Clean", "A"): ["0,1,1", "0,1001,1", "1,1,1", "1,2,1"],
        ("Clean", "B"): ["1,0,1", "1001,0,-1", "2,0,-1"],
        ("größe 1/2 *[x]~41%20+=", "A"): ["0,0,2", "1999,0,1", "2000,0,1"],
        ("größe 1/2 *[x]~41%20+=", "B"): ["0,0,3"],
        ("no_cells", "A"): ["0,0,1"],
        ("no_cells", "B"): [None],
        ("marked", "A"): ["\ufeff0,0,1", "1,0,1"],
        ("marked", "B"): ["0,0,1", "0,1,1", "\ufeff0,2,1"],
        ("left_only", "A"): ["0,0,1"],
        ("right_only", "B"): ["-3,-4,1"],
    }
    # Give each kind of invalid line its own matrix, alongside a valid line.
    for idx, line in enumerate(
        ["1,2,3,", "1,2,nan", "1,2,1e999", "1,2,3d", ",,", "1,2", "#"]
    ):
        matrices[f"csv_{idx}", "A"] = ["1,2,3", line]
    return [
        (scenario, side, f"part\t+%{idx % 2}", idx + 1, line)
        for (scenario, side), lines in matrices.items()
        for idx, line in enumerate(lines)
    ]


def _make_cell_changes() -> list[tuple]:
    rng = np.random.default_rng(7)
    sides = ["A"] * 4 + ["B"] * 4 + ["a", None]
    change_types = ["set"] * 5 + ["delete"] * 4 + ["SET", None]
    changes = []
    for idx, cell in enumerate(
        random_cells(8, 90, _INDICES[2:9], _INDICES[2:9]) + _INVALID_CELLS
    ):
        changed_at = (
            _START_TIME + timedelta(seconds=int(rng.integers(3))) if idx % 17 else None
        )
        changes.append(
            (
                idx,
                rng.choice(sides),
                *cell[:2],
                rng.choice(change_types),
                cell[2],
                changed_at,
                _START_TIME,
            )
        )
    return changes + changes[:9]


def _make_launches() -> list[tuple]:
    rng = np.random.default_rng(9)
    notes = [
        "1.5GB / 900 kb",
        "2 MB",
        "n/a",
        None,
        "0B/0B",
        ".5 tb/1e3 B ",
        "3 KB/2KB",
        "~1MB/1MB",
        "7b/8mb",
    ]
    launches = []
    for launch_id in range(150):
        started_at = _START_TIME + timedelta(hours=launch_id)
        ended_at = (
            started_at + timedelta(microseconds=int(rng.integers(-(10**6), 10**7)))
            if launch_id % 11
            else None
        )
        scenario = rng.choice(["clean", "damaged", "untried_size", "unlisted", None])
        method = rng.choice(["naive", "declarative", "block_sparse", "other"])
        exit_code = rng.choice([0, 0, 0, 0, 1, 137, None])
        cores = rng.choice([4, 8, 0, None])
        launches.append(
            (
                launch_id,
                scenario,
                str(method),
                started_at,
                ended_at,
                exit_code,
                cores,
                2048,
                None,
                rng.choice(notes),
            )
        )
    return launches


def _make_log_lines() -> list[tuple]:
    rng = np.random.default_rng(10)
    texts = [
        *(
            "Total execution time:\t\t2.5 sec.",
            "  Total execution time: 3sec",
            "Total execution time: n/a",
        ),
        *(
            "INFO Total execution time: 6 sec",
            "total execution time: 7",
            "Total execution time: -1",
        ),
        *(
            "Total execution time:",
            "OutOfMemoryError",
            "Futures TIMED OUT",
            "timeout",
            "fine",
            "",
            None,
        ),
    ]
    lines = [(int(rng.integers(160)), idx + 1, rng.choice(texts)) for idx in range(400)]
    return lines + lines[:20]


def make_task_end_event(
    launch_time, finish_time, stage_id=0, reason="Success", **metrics
) -> str:
    event = {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage_id,
        "Stage Attempt ID": 0,
        "Task End Reason": {"Reason": reason},
        "Task Info": {"Launch Time": launch_time, "Finish Time": finish_time},
        "Task Metrics": {
            name.replace("_", " "): value for name, value in metrics.items()
        }
        or None,
    }
    return json.dumps(event)


def _make_event_lines() -> list[tuple]:
    event = make_task_end_event(
        5, 30_000, Executor_Run_Time=2**40, Shuffle_Read_Metrics={"Local Bytes Read": 3}
    )
    texts = [
        None,
        "",
        "no JSON",
        "7",
        "{}",
        event,
        f" {event}\r",
        event[:-1],
        event + "x",
        event * 2,
        f"[{event}]",
    ]
    texts += [
        f"{event},{event}",
        event.replace('"', "'"),
        event.replace("TaskEnd", "Task\\u0045nd"),
        json.dumps(event),
    ]
    texts += [
        event.replace("TaskEnd", "TaskEnded"),
        '{"Event": "SparkListenerTaskEnd"}',
    ]
    texts += [
        make_task_end_event(0, 9),
        make_task_end_event(9, 9),
        make_task_end_event(30_000, 30_001, None, None),
    ]
    texts += [
        make_task_end_event("1", 2.5, 1, "Killed", Executor_Run_Time="9", JVM_GC_Time=4)
    ]
    texts += [
        make_task_end_event(
            7000 * n, 7000 * n + 3000 * (n % 5), n % 2, Executor_Run_Time=n
        )
        for n in range(40)
    ]
    lines = [
        (launch_id, idx + 1, text)
        for launch_id in (1, 2, 999)
        for idx, text in enumerate(texts[: 31 * launch_id])
    ]
    return [*lines, *lines[:9], (3, 1, None)]


def _make_run_lines() -> list[tuple]:
    texts = [
        *(
            "# scenario,method,time_sec,nnz",
            "scenario,method,time_sec",
            None,
            "",
            "s,naive",
            ",naive,1,1",
        ),
        *(
            "s,,1,1",
            "s,naive,1,",
            "s,naive, 1,1",
            "s,naive,1,1.0",
            "s,naive,1,9223372036854775808",
        ),
        *(
            " #s,naive,1,1",
            "s,naive,1,2,3",
            "s,naive,nan,1",
            "s ,Naive,1e1,+7",
            "t,unknown,0.0000,0",
        ),
        *(
            "s,naive,4,10",
            " s,naive,2.,11\r",
            "s,naive,-1.0000,0",
            "s,block_sparse,.5,11",
            "s,naive,2,10",
        ),
        *(
            "s,naive,9,12",
            "s,block_best_v6,0.5,9",
            "s,declarative,0.5",
            "u,broadcast_csr,3,1",
        ),
    ]
    timestamps = [
        None,
        *(_START_TIME + timedelta(seconds=seconds % 4) for seconds in range(6)),
    ]
    lines = [
        (f"results_{idx % 3}.txt", idx + 1, text, timestamps[idx % 7])
        for idx, text in enumerate(texts)
    ]
    return lines + lines[-5:]


def _make_embeddings() -> list[tuple]:
    vectors = np.random.default_rng(11).integers(-2, 3, (25, 64)).astype(float).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 63 + [None],
        [NAN] * 64,
        [INF] * 64,
    ]
    return list(
        enumerate(vectors + [vectors[0]] * 8 + [[0.0] * 64] + invalid_vectors, -3)
    )


def tables() -> dict[str, list[tuple]]:
    return {
        "cells_a": random_cells(3, 80, _INDICES, _INDICES) + _INVALID_CELLS,
        "cells_b": random_cells(4, 80, _INDICES, _INDICES)
        + _INVALID_CELLS[:4]
        + [(0, 2, INF)],
        "tall_cells": random_cells(5, 60, _INDICES[1:], range(4)) + _INVALID_CELLS,
        "small_cells": random_cells(6, 12, range(1, 6), range(3)) + _INVALID_CELLS[:3],
        "vector_cells": [
            (i, val)
            for i, _, val in random_cells(7, 16, _INDICES, [0]) + _INVALID_CELLS
        ],
        "lineitem": random_cells(12, 40, range(5), range(9)) + _INVALID_CELLS,
        "matrix_lines": _make_matrix_lines(),
        "scenarios": [
            ("clean", "Scale", 1000, 1001, 0.1),
            ("damaged", "Scale", 5, 6, 1.0),
            ("Clean", None, None, 2, None),
            ("no_cells", "Dense", 0, -1, NAN),
            ("left_only", "Dense", 1, 1, 1.0),
            ("right_only", "Dense", 1, 1, 1.0),
            ("untried_size", "Stress", 2 * 10**9, 2 * 10**9, 1e-12),
        ],
        "matrix_specs": [
            ("full", 3, 4, 4, 2, 1.0, 7.0),
            ("half / thin", 10, 10, 10, 10, 0.3, 0.29),
            ("hollow", 5, 5, 5, 5, 0.0, 0.01),
            ("mismatched", 3, 4, 5, 2, 1.0, 1.0),
            ("unsized", None, 4, 4, 2, 1.0, 1.0),
            ("endless", 3, 4, 4, 2, 1.0, INF),
        ],
        "cell_changes": _make_cell_changes(),
        "launches": _make_launches(),
        "log_lines": _make_log_lines(),
        "event_lines": _make_event_lines(),
        "run_lines": _make_run_lines(),
        "embeddings": _make_embeddings(),
    }
