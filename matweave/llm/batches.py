"""Helpers for Python kernels that work on Arrow arrays within a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# A kernel's memory usage scales with the slice size, regardless of the session's Arrow batch size.
SLICE_SIZE = 2 << 20


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_size`` string bytes or list elements, without splitting rows."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    start = 0
    while start < len(values):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + slice_size, side="right")
        )
        yield values[start:stop]
        start = stop


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to bounded slices of a string or array column.

    The UDF is marked nondeterministic only to stop Catalyst from inlining it into filters or into
    each reference to its result, which would run the kernel several times.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch, slice_size))

    return F.arrow_udf(apply, return_type).asNondeterministic()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, whose ``split`` and ``lower`` are ASCII-only. Nulls become empty bytes."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64).view(np.int64)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flat(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Inverse of ``to_list_array``."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)
