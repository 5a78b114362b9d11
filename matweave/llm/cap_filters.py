"""Locality-sensitive filters for unit vectors, based on a random product code (Becker et al., 2016).

Each filter is a direction, and a vector passes every filter in a spherical cap around it, so similar
vectors are likely to share a filter. The cap covers all directions that score within ``margin`` of
the vector's best direction. With a fixed global threshold, some vectors would pass no filters and
others hundreds, and reaching the same recall took five to fourteen times as many filters.

The space is randomly rotated and split into blocks. Each block has its own random codewords, and a
direction concatenates one codeword from each block. This gives a very large number of directions,
yet those that a vector passes can be enumerated from its dot products with the codewords alone.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

MAX_DIRECTIONS = 2**44

# With this many directions per vector, most filters that a vector passes contain no unrelated vectors.
_DIRECTIONS_PER_VECTOR = 300
_MAX_WORDS = 4096
_MAX_MEAN_FILTER_COUNT = 128
_N_PROBES = 2000
_SCORE_BATCH_SIZE = 100_000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, nonzero rows to unit L2 norm in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class ProductCode:
    """A random product code.

    ``rotation[block]`` projects a vector into a block, and ``words[block]`` holds one codeword per column.
    """

    rotation: np.ndarray
    words: np.ndarray
    margin: float = 0.0

    @classmethod
    def random(
        cls, dimension: int, n_directions: int, rng: np.random.Generator
    ) -> "ProductCode":
        """Generate a code with about ``n_directions`` directions, in the fewest blocks that keep decoding cheap."""
        n_blocks = max(2, math.ceil(math.log(n_directions, _MAX_WORDS)))
        block_dim = max(2, math.ceil(dimension / n_blocks))
        rotation = np.linalg.qr(rng.normal(size=(n_blocks * block_dim, dimension))).Q
        codewords = rng.normal(
            size=(n_blocks, block_dim, int(n_directions ** (1 / n_blocks)))
        )
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            n_blocks
        )
        return cls(
            rotation.reshape(n_blocks, block_dim, dimension).transpose(0, 2, 1),
            codewords,
        )

    def _parts(self, n_vectors: int) -> list[slice]:
        batch_size = max(1, _SCORE_BATCH_SIZE // self.words.shape[2])
        return [
            slice(start, start + batch_size)
            for start in range(0, n_vectors, batch_size)
        ]

    def shortfalls(self, vectors: np.ndarray) -> np.ndarray:
        """Return each codeword's dot product gap to the best codeword, indexed by (block, vector, codeword)."""
        scores = vectors @ self.rotation @ self.words
        return np.subtract(scores.max(axis=2, keepdims=True), scores, out=scores)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter that each vector passes, in sorted order.

        Candidate directions are extended block by block and pruned once their total gap exceeds the margin.
        """
        matches = []
        for batch in self._parts(len(vectors)):
            rows = np.arange(len(vectors[batch]))
            filter_ids, gap_sums = np.zeros_like(rows), np.zeros(len(rows))
            for block_gaps in self.shortfalls(vectors[batch]):
                codeword_rows, codeword_ids = np.nonzero(block_gaps <= self.margin)
                starts = np.searchsorted(codeword_rows, rows)
                counts = np.bincount(codeword_rows)[rows]
                parents = np.repeat(np.arange(len(rows)), counts)
                codeword_ids = codeword_ids[
                    np.arange(len(parents))
                    + (starts - np.cumsum(counts) + counts)[parents]
                ]
                rows, filter_ids = (
                    rows[parents],
                    filter_ids[parents] * block_gaps.shape[1] + codeword_ids,
                )
                gap_sums = gap_sums[parents] + block_gaps[rows, codeword_ids]
                rows, filter_ids, gap_sums = (
                    arr[gap_sums <= self.margin] for arr in (rows, filter_ids, gap_sums)
                )
            matches.append(np.stack([rows + batch.start, filter_ids]))
        return tuple(np.hstack(matches))

    def needed_margins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of rows, a margin large enough to guarantee that they share a filter."""
        margins = []
        for batch in self._parts(len(left)):
            gap_sums = np.zeros((2, len(left[batch]), 1))
            for pair_gaps in np.stack(
                [self.shortfalls(left[batch]), self.shortfalls(right[batch])], axis=1
            ):
                n_candidates = min(4, pair_gaps.shape[2])
                candidates = np.argpartition(pair_gaps.sum(axis=0), n_candidates - 1)[
                    None, :, :n_candidates
                ]
                gap_sums = (
                    gap_sums[..., None]
                    + np.take_along_axis(pair_gaps, candidates, axis=2)[:, :, None, :]
                )
                gap_sums = gap_sums.reshape(2, pair_gaps.shape[1], -1)
            margins.append(gap_sums.max(axis=0).min(axis=1))
        return np.concatenate(margins)


def sample_pairs_at_cosine(
    cosine: float, n_pairs: int, dimension: int, rng: np.random.Generator
):
    """Sample pairs of unit vectors with the given cosine similarity. In one dimension, both vectors are equal."""
    left, other = (
        normalize_rows(rng.normal(size=(n_pairs, dimension))) for _ in range(2)
    )
    if dimension == 1:
        return left, left
    orthogonal = normalize_rows(
        other - left * (left * other).sum(axis=1, keepdims=True)
    )
    return left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal


def build_product_code(
    dimension: int, n_vectors: int, cosine: float, recall: float, seed: int
) -> ProductCode:
    """Build a code in which a pair with similarity exactly ``cosine`` shares a filter with probability ``recall``.

    The margin is calibrated on random pairs, which are representative because the code is randomly
    rotated. The code shrinks until vectors pass few filters on average, which is needed in low dimensions.
    """
    rng = np.random.default_rng([seed, dimension])
    left, right = sample_pairs_at_cosine(cosine, _N_PROBES, dimension, rng)
    n_directions = min(
        _DIRECTIONS_PER_VECTOR * max(n_vectors, 1), MAX_DIRECTIONS, 16 * 2**dimension
    )
    while True:
        code = ProductCode.random(dimension, n_directions, rng)
        code = replace(
            code, margin=np.quantile(code.needed_margins(left, right), recall) + 1e-9
        )
        sample = left[: _N_PROBES // 20]
        if len(code.decode(sample)[0]) <= _MAX_MEAN_FILTER_COUNT * len(sample):
            return code
        n_directions //= 4
