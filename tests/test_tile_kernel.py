"""Test the tile kernel against a naive reference implementation across Arrow batch sizes."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matweave.operators.tile_kernel import multiply_tiles
from tests.support import INF, NAN

SCHEMA = pa.schema(
    [("tile", pa.string()), ("block_inner", pa.int64())]
    + [
        (f"{side}_{suffix}", pa.list_(dtype))
        for side in ("left", "right")
        for suffix, dtype in (("offsets", pa.int16()), ("vals", pa.float64()))
    ]
)
TILES = st.lists(
    st.tuples(
        st.integers(1, 30),
        st.sampled_from([(3, 3), (2, 3000), (45, 45), (40, 70)]),
        st.sampled_from([[1.0, -1.0], [0.0, 1.0, 2.0], [1.0] * 60 + [INF, NAN]]),
    ),
    max_size=4,
)


def random_pairs(rng, tile_specs) -> list[dict]:
    pairs = []
    for tile_id, (inner_size, (n_entries, extent), values) in enumerate(tile_specs):
        for inner_idx in range(inner_size):
            pair = {"tile": f"tile {tile_id}", "block_inner": inner_idx // 4}
            for side in ("left", "right"):
                pair[f"{side}_offsets"] = rng.choice(
                    extent, n_entries, replace=False
                ).tolist()
                pair[f"{side}_vals"] = rng.choice(values, n_entries).tolist()
            pairs.append(pair)
    return pairs


def expected_tile_product(pairs, drop_zero_blocks: bool) -> dict:
    partial_sums = defaultdict(lambda: defaultdict(float))
    for pair in pairs:
        for row, a in zip(pair["left_offsets"], pair["left_vals"], strict=True):
            for col, b in zip(pair["right_offsets"], pair["right_vals"], strict=True):
                partial_sums[pair["tile"], row, col][pair["block_inner"]] += a * b
    return {
        cell: sum(block_sums.values())
        for cell, block_sums in partial_sums.items()
        if any(block_sums.values()) or not drop_zero_blocks
    }


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(TILES, st.integers(0, 99), st.integers(1, 40), st.booleans())
def test_kernel_matches_reference_implementation(
    tile_specs, seed, batch_size, drop_zero_blocks
):
    pairs = random_pairs(np.random.default_rng(seed), tile_specs)
    batches = pa.Table.from_pylist(pairs, SCHEMA).to_batches(batch_size)
    cells = [
        ((tile_row["tile"], tile_row["row_offset"], col), val)
        for batch in multiply_tiles(batches, ["tile"], ["tile"], drop_zero_blocks)
        for tile_row in batch.to_pylist()
        for col, val in zip(tile_row["offsets"], tile_row["vals"], strict=True)
    ]
    expected = expected_tile_product(pairs, drop_zero_blocks)
    assert len(cells) == len(expected)
    assert dict(cells) == pytest.approx(expected, nan_ok=True)
