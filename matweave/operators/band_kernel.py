"""Executor-side Arrow kernels for matrix multiplication partitioned into bands of rows.

A *packed record* holds many cells for one band, with each column compressed separately.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from matweave.operators.tile_kernel import find_run_starts, sum_terms

# Ship this module with the tasks, so that executors need numpy and pyarrow but not the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_CELLS_SCHEMA = (
    "band bigint, kind string, n bigint, rows binary, cols binary, vals binary"
)

_CELL_BUFFER_SIZE = 1_000_000
_CHUNK_TERMS = 100_000

Batches = Iterable[pa.RecordBatch]


class Cells(NamedTuple):
    """Matrix cells in coordinate (COO) format, stored as three parallel arrays."""

    rows: np.ndarray
    cols: np.ndarray
    vals: np.ndarray

    def at(self, selection) -> "Cells":
        return Cells(*(column[selection] for column in self))

    def in_order(self) -> "Cells":
        return self.at(np.lexsort((self.cols, self.rows)))

    def as_batch(self) -> pa.RecordBatch:
        return pa.record_batch(list(self), ["row_idx", "col_idx", "val"])


def _concat_cells(parts: Iterable[Cells]) -> Cells:
    return Cells(*map(np.concatenate, zip(*parts, strict=True)))


def _buffer_cells(batches: Batches) -> Iterator[Cells]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(Cells(*(column.to_numpy() for column in batch.columns)))
        if (n_buffered := n_buffered + len(batch)) >= _CELL_BUFFER_SIZE:
            yield _concat_cells(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _concat_cells(buffer)


def _pack_cells(band: int, kind: str, cells: Cells) -> pa.RecordBatch:
    """Pack cells losslessly: delta-encode the indices, then byte-shuffle and compress each column."""
    columns = np.diff(cells.rows, prepend=0), np.diff(cells.cols, prepend=0), cells.vals
    byte_planes = (
        column.view(np.uint8).reshape(-1, 8).T.tobytes() for column in columns
    )
    packed = {
        name: [pa.compress(data, "zstd", asbytes=True)]
        for name, data in zip(Cells._fields, byte_planes, strict=True)
    }
    return pa.record_batch(
        {"band": [int(band)], "kind": [kind], "n": [len(cells.rows)], **packed}
    )


def _unpack_cells(records: list[dict]) -> Cells:
    """Decode packed ``records`` and concatenate their cells in order."""
    bounds = np.cumsum([0, *(record["n"] for record in records)])
    cells = Cells(
        *(np.empty(bounds[-1], dtype) for dtype in (np.int64, np.int64, np.float64))
    )
    for record, (start, stop) in zip(records, pairwise(bounds), strict=True):
        part = cells.at(slice(start, stop))
        for name, column in part._asdict().items():
            byte_planes = np.frombuffer(
                pa.decompress(record[name], column.nbytes, "zstd"), np.uint8
            )
            column.view(np.uint8).reshape(-1, 8)[:] = byte_planes.reshape(8, -1).T
        for index in (part.rows, part.cols):
            np.cumsum(index, out=index)
    return cells


def _group_by_kind(batches: Batches) -> dict[str, list[dict]]:
    records = defaultdict(list)
    for batch in batches:
        for record in batch.to_pylist():
            records[record["kind"]].append(record)
    return records


def _iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    return (slice(*run) for run in pairwise([*find_run_starts(values), len(values)]))


def _partition_by_band(
    cells: Cells, bands: np.ndarray, kind: str
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(bands, kind="stable")
    for run in _iter_run_slices(bands[order]):
        yield _pack_cells(bands[order[run.start]], kind, cells.at(order[run]))


def _deduplicate_cells(cells: Cells) -> Cells:
    cells = cells.in_order()
    return cells.at(
        np.append(True, (np.diff(cells.rows) != 0) | (np.diff(cells.cols) != 0))
    )


def _find_row_spans(
    rows: np.ndarray, requested_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each requested row. Equal values in ``rows`` must be contiguous."""
    starts = find_run_starts(rows)
    order = np.argsort(rows[starts], kind="stable")
    run_indices = order[
        np.minimum(np.searchsorted(rows[starts[order]], requested_rows), len(order) - 1)
    ]
    lengths = np.diff(starts, append=len(rows))
    return starts[run_indices], np.where(
        rows[starts[run_indices]] == requested_rows, lengths[run_indices], 0
    )


def _expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def deal_rows(batches: Batches, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Range-partition cells into bands by row index."""
    for cells in map(Cells.in_order, _buffer_cells(batches)):
        yield from _partition_by_band(cells, np.searchsorted(bounds, cells.rows), "own")


def request_rows(
    batches: Batches, left_bounds: np.ndarray, right_bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Request right-matrix rows from the bands that own them, encoded as (left band, inner index) cells."""
    for cells in _buffer_cells(batches):
        requests = _deduplicate_cells(
            Cells(
                np.searchsorted(left_bounds, cells.rows),
                cells.cols,
                np.zeros_like(cells.vals),
            )
        )
        yield from _partition_by_band(
            requests, np.searchsorted(right_bounds, requests.cols), "request"
        )


def copy_rows(
    batches: Batches, is_square: bool, floors: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Replicate one band's rows to the bands that requested them.

    If ``floors`` is given, band b receives only column indices greater than ``floors[b - 1]``.
    """
    records = _group_by_kind(batches)
    if not records["own"]:
        return
    source_band = records["own"][0]["band"]
    cells = _unpack_cells(records.pop("own")).in_order()
    if is_square:
        yield _pack_cells(source_band, "own", cells)
    if not records["request"]:
        return
    bands, requested_rows, _ = _deduplicate_cells(_unpack_cells(records.pop("request")))
    starts, lengths = _find_row_spans(cells.rows, requested_rows)
    for run in _iter_run_slices(bands):
        if (band := bands[run.start]) == source_band and is_square:
            continue
        selection = _expand_spans(starts[run], lengths[run])
        if floors is not None and band:
            selection = selection[cells.cols[selection] > floors[band - 1]]
        if len(selection):
            yield _pack_cells(band, "copy", cells.at(selection))


def sum_rows(
    batches: Batches, is_square: bool, finish: Callable[[Cells], pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Multiply one band by the rows replicated to it, applying ``finish`` to each chunk of complete output rows."""
    records = _group_by_kind(batches)
    if is_square:
        records["copy"] += records["own"]
    if not (records["own"] and records["copy"]):
        return
    left = _unpack_cells(records.pop("own")).in_order()
    right_rows, right_cols, right_vals = _unpack_cells(records.pop("copy"))
    starts, lengths = _find_row_spans(right_rows, left.cols)
    encoded_cols = pa.array(right_cols).dictionary_encode()
    col_codes = encoded_cols.indices.to_numpy()
    unique_cols = encoded_cols.dictionary.to_numpy()
    del right_rows, right_cols

    row_starts = find_run_starts(left.rows)
    row_codes = np.repeat(
        np.arange(len(row_starts)), np.diff(row_starts, append=len(lengths))
    )
    for chunk in _iter_run_slices(
        ((np.cumsum(lengths) - lengths)[row_starts] // _CHUNK_TERMS)[row_codes]
    ):
        fan_out = lengths[chunk]
        first_row = row_codes[chunk.start]
        last_row = row_codes[chunk.stop - 1]
        if len(right_indices := _expand_spans(starts[chunk], fan_out)):
            keys = np.repeat(
                (row_codes[chunk] - first_row) * len(unique_cols), fan_out
            ) + col_codes.take(right_indices)
            with np.errstate(over="ignore", invalid="ignore"):
                terms = np.repeat(left.vals[chunk], fan_out) * right_vals.take(
                    right_indices
                )
                keys, sums = sum_terms(
                    keys, terms, (last_row + 1 - first_row) * len(unique_cols)
                )
            row, col = np.divmod(keys, len(unique_cols))
            yield finish(
                Cells(left.rows[row_starts[first_row + row]], unique_cols[col], sums)
            )
