"""NumPy kernel for the block method, run by each task on its Arrow batches of strip pairs."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors need numpy and pyarrow but not matweave.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# BLAS is about 250 times faster per multiplication than sparse indexing.
_DENSE_FILL = 0.004
_DENSE_MIN_TERMS = 20_000
_DENSE_MAX_CELLS = 16_000_000
_PANEL_CELLS = 2_000_000
# Terms expanded per chunk, sized to fit in the CPU cache.
_CHUNK_TERMS = 200_000


class _Strips:
    """One side of a batch of strip pairs, stored as flat arrays."""

    def __init__(self, pairs: pa.RecordBatch, side: str):
        offsets = pairs[f"{side}_offsets"]
        self.lengths = offsets.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))
        self.offsets = offsets.flatten().to_numpy()
        self.vals = pairs[f"{side}_vals"].flatten().to_numpy()
        self.extent = int(self.offsets.max()) + 1

    def panel(self, start: int, stop: int, as_pattern: bool) -> np.ndarray:
        """Return strips ``start`` to ``stop`` (exclusive) as the rows of a dense array."""
        cell_range = slice(self.starts[start], self.starts[stop])
        strip_ids = np.repeat(np.arange(stop - start), self.lengths[start:stop])
        panel = np.zeros(
            (stop - start, self.extent), np.float32 if as_pattern else np.float64
        )
        panel[strip_ids, self.offsets[cell_range]] = (
            1 if as_pattern else self.vals[cell_range]
        )
        return panel


def find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def _assign_tile_ids(batch: pa.RecordBatch, tile_key: Sequence[str]) -> np.ndarray:
    column_changes = [
        pc.not_equal(batch[name][1:], batch[name][:-1]) for name in tile_key
    ]
    is_new_tile = np.any(
        [change.to_numpy(zero_copy_only=False) for change in column_changes], axis=0
    )
    return np.concatenate(([0], np.cumsum(is_new_tile)))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch], tile_key: Sequence[str]):
    """Rebatch input sorted by ``tile_key`` so that no tile spans multiple batches."""
    buffer = []
    for batch in filter(len, batches):
        last_tile_start = find_run_starts(_assign_tile_ids(batch, tile_key))[-1]
        if last_tile_start or (
            buffer and buffer[0].select(tile_key)[:1] != batch.select(tile_key)[:1]
        ):
            complete_tiles = pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
            yield complete_tiles
        buffer.append(batch[last_tile_start:])
    if buffer:
        complete_tiles = pa.concat_batches(buffer)
        buffer = []
        yield complete_tiles


def sum_terms(keys: np.ndarray, terms: np.ndarray, n_keys: int):
    """Return the distinct keys in ascending order and the sum of the terms for each key."""
    if n_keys > 16 * len(keys):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(inverse, terms)
    is_present = np.zeros(n_keys, bool)
    is_present[keys] = True
    unique_keys = np.flatnonzero(is_present)
    return unique_keys, np.bincount(keys, terms).take(unique_keys)


def _pack_strips(labels: pa.RecordBatch, width: int, cell_ids, vals) -> pa.RecordBatch:
    """Build one strip per label from ascending cell IDs of the form ``strip * width + offset``."""
    starts = pa.array(
        np.searchsorted(cell_ids, np.arange(len(labels) + 1) * width), pa.int32()
    )
    offsets = (cell_ids - cell_ids // width * width).astype(np.int16)
    with_offsets = labels.append_column(
        "offsets", pa.ListArray.from_arrays(starts, offsets)
    )
    return with_offsets.append_column("vals", pa.ListArray.from_arrays(starts, vals))


def _build_row_labels(
    pairs: pa.RecordBatch, labels: Sequence[str], pair_ids, row_offsets
) -> pa.RecordBatch:
    return (
        pairs.select(labels)
        .take(pair_ids)
        .append_column("row_offset", pa.array(row_offsets, pa.int16()))
    )


def _multiply_dense_tile(
    pairs: pa.RecordBatch, labels: Sequence[str], drop_zero_blocks: bool
):
    left = _Strips(pairs, "left")
    right = _Strips(pairs, "right")

    def multiply_panels(starts, as_pattern=False):
        for start, stop in pairwise([*starts, len(pairs)]):
            yield left.panel(start, stop, as_pattern).T @ right.panel(
                start, stop, as_pattern
            )

    panel_starts = range(0, len(pairs), _PANEL_CELLS // max(left.extent, right.extent))
    sums = sum(multiply_panels(panel_starts))
    keep_mask = sums != 0
    if not keep_mask.all():
        block_starts = find_run_starts(pairs["block_inner"].to_numpy())
        for product in (
            multiply_panels(block_starts)
            if drop_zero_blocks
            else multiply_panels(panel_starts, True)
        ):
            keep_mask |= product != 0
    rows_per_chunk = max(1, _CHUNK_TERMS // right.extent)
    for start_row in range(0, left.extent, rows_per_chunk):
        row_offsets = np.arange(start_row, min(start_row + rows_per_chunk, left.extent))
        cell_ids = np.flatnonzero(keep_mask[row_offsets])
        row_labels = _build_row_labels(
            pairs, labels, np.zeros_like(row_offsets), row_offsets
        )
        yield _pack_strips(
            row_labels, right.extent, cell_ids, sums[row_offsets].ravel()[cell_ids]
        )


def _nonzero_in_some_block(cell_ids, sums, keys, terms, block_ids) -> np.ndarray:
    """Return a mask of the cells whose partial sum is nonzero in at least one inner block.

    Only cells whose total is zero need to be checked block by block.
    """
    zero_sum_idx = np.flatnonzero(np.isin(keys, cell_ids[sums == 0]))
    zero_sum_idx = zero_sum_idx[np.argsort(keys[zero_sum_idx], kind="stable")]
    group_starts = np.union1d(
        find_run_starts(keys[zero_sum_idx]), find_run_starts(block_ids[zero_sum_idx])
    )
    is_nonzero = np.add.reduceat(terms[zero_sum_idx], group_starts) != 0
    return (sums != 0) | np.isin(cell_ids, keys[zero_sum_idx[group_starts[is_nonzero]]])


def _multiply_sparse_tiles(
    pairs: pa.RecordBatch, tile_ids, labels: Sequence[str], drop_zero_blocks: bool
):
    """Multiply tiles row-wise using only stored cells, in chunks of rows that may span multiple tiles."""
    left = _Strips(pairs, "left")
    right = _Strips(pairs, "right")
    pair_ids = np.repeat(np.arange(len(pairs)), left.lengths)
    order = np.lexsort((left.offsets, tile_ids[pair_ids]))
    pair_ids = pair_ids[order]
    row_offsets = left.offsets[order]
    vals = left.vals[order]
    strip_starts = np.append(
        find_run_starts(tile_ids[pair_ids] * left.extent + row_offsets), len(pair_ids)
    )
    fan_out = right.lengths[pair_ids]
    term_starts = np.cumsum(fan_out) - fan_out
    chunk_starts = find_run_starts(term_starts[strip_starts[:-1]] // _CHUNK_TERMS)

    for start, stop in pairwise([*chunk_starts, len(strip_starts) - 1]):
        row_starts = strip_starts[start:stop]
        chunk = slice(strip_starts[start], strip_starts[stop])
        chunk_fan_out = fan_out[chunk]
        shift = right.starts[pair_ids[chunk]] - (
            term_starts[chunk] - term_starts[chunk.start]
        )
        right_idx = np.repeat(shift, chunk_fan_out) + np.arange(chunk_fan_out.sum())
        strip_ids = np.repeat(
            np.arange(stop - start), np.diff(strip_starts[start : stop + 1])
        )
        keys = np.repeat(strip_ids * right.extent, chunk_fan_out) + right.offsets.take(
            right_idx
        )
        terms = np.repeat(vals[chunk], chunk_fan_out) * right.vals.take(right_idx)
        cell_ids, sums = sum_terms(keys, terms, (stop - start) * right.extent)
        if drop_zero_blocks and not sums.all():
            block_ids = np.repeat(
                pairs["block_inner"].to_numpy()[pair_ids[chunk]], chunk_fan_out
            )
            keep_mask = _nonzero_in_some_block(cell_ids, sums, keys, terms, block_ids)
            cell_ids = cell_ids[keep_mask]
            sums = sums[keep_mask]
        row_labels = _build_row_labels(
            pairs, labels, pair_ids[row_starts], row_offsets[row_starts]
        )
        yield _pack_strips(row_labels, right.extent, cell_ids, sums)


def _is_blas_eligible(pairs: pa.RecordBatch, tile_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the tiles that meet the size and density limits for BLAS and have only finite values.

    Multiplying a non-finite value by a missing cell's implicit 0 would produce NaN.
    """
    left = _Strips(pairs, "left")
    right = _Strips(pairs, "right")
    n_terms = np.add.reduceat(left.lengths * right.lengths, tile_starts)
    area = np.ones(len(tile_starts))
    is_eligible = n_terms >= _DENSE_MIN_TERMS
    for side in (left, right):
        area *= np.maximum.reduceat(side.offsets, side.starts[tile_starts]) + 1.0
        is_eligible &= np.logical_and.reduceat(
            np.isfinite(side.vals), side.starts[tile_starts]
        )
    n_pairs = np.diff(tile_starts, append=len(pairs))
    return (
        is_eligible
        & (area <= _DENSE_MAX_CELLS)
        & (n_terms >= _DENSE_FILL * area * n_pairs)
    )


def multiply_tiles(
    batches: Iterable[pa.RecordBatch],
    tile_key: Sequence[str],
    labels: Sequence[str],
    drop_zero_blocks: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the row strips of every tile: ``labels``, ``row_offset``, ``offsets`` and ``vals``.

    Each input row pairs a column strip of A with the row strip of B at the same inner index. Rows
    must be sorted by tile and ``block_inner``. A tile is the sum of its pairs' outer products.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        for pairs in _rebatch_by_tile(batches, tile_key):
            tile_ids = _assign_tile_ids(pairs, tile_key)
            bounds = np.append(find_run_starts(tile_ids), len(pairs))
            is_dense = _is_blas_eligible(pairs, bounds[:-1])
            for start, stop in zip(
                bounds[:-1][is_dense], bounds[1:][is_dense], strict=True
            ):
                yield from _multiply_dense_tile(
                    pairs[start:stop], labels, drop_zero_blocks
                )
            if is_dense.any():
                pairs, tile_ids = (
                    pairs.filter(~is_dense[tile_ids]),
                    tile_ids[~is_dense[tile_ids]],
                )
            if len(pairs):
                yield from _multiply_sparse_tiles(
                    pairs, tile_ids, labels, drop_zero_blocks
                )
