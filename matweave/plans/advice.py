"""Cost model that selects a multiplication method and block size from a product's statistics.

The rules are plain arithmetic, so they accept either scalars for one product or Spark columns for many.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum cells in a single broadcast: about 60 MB as a hash table.
MAX_BROADCAST_CELLS = 1_000_000
# Maximum input cells that a task processes at a time in the block method.
MAX_TILE_CELLS = 8_000_000
# A matrix this small cannot overload a task, regardless of skew.
SMALL_INPUT_CELLS = 500_000
BLOCK_SIZES = (250, 500, 1000, 2000, 4000, 8000, 16000)

# Broadcasting is worthwhile when one matrix is this many times smaller than the other.
_SIZE_IMBALANCE_RATIO = 8
_TILES_PER_CORE = 2
_THIN_TERMS_PER_PAIR = 2
_THIN_TERMS_PER_CELL = 8
# Measured costs, relative to shuffling and aggregating one row in Spark.
_COMBINED_TERM_COST = 0.15
_PACKED_CELL_COST = 1.0
_STRIP_PAIR_COST = 4.0
_TRANSFERRED_CELL_COST = 0.1
_SPARSE_TERM_COST = 0.04
_DENSE_TERM_COST = 0.0001
_UNPACKED_CELL_COST = 0.03
_PYTHON_STARTUP_COST_PER_CORE = 200_000.0
# Estimated cost in the same units: transferring and compressing one cell, plus one sparse term.
_BANDED_TERM_COST = 0.2


def _dispatch_scalar_or_column(scalar_fn: Callable, column_fn: Callable) -> Callable:
    def dispatch(*values):
        has_column = any(isinstance(value, Column) for value in values)
        return column_fn(*map(F.lit, values)) if has_column else scalar_fn(*values)

    return dispatch


_least = _dispatch_scalar_or_column(min, F.least)
_greatest = _dispatch_scalar_or_column(max, F.greatest)
_ceil = _dispatch_scalar_or_column(
    math.ceil, lambda value: F.ceil(value).cast("double")
)
_if = _dispatch_scalar_or_column(
    lambda cond, x, y: x if cond else y, lambda cond, x, y: F.when(cond, x).otherwise(y)
)


class Tiling(NamedTuple):
    """Statistics of a ``height`` x ``width`` product at one block size, including strip pairs and cells shuffled.

    ``longest_left`` and ``longest_right`` are each side's maximum cell count per inner index.
    """

    block_size: int
    n_left: int = 0
    n_right: int = 0
    n_terms: float = 0.0
    height: float = 1.0
    width: float = 1.0
    n_strip_pairs: float = 0.0
    n_shipped: float = 0.0
    longest_left: float = 0.0
    longest_right: float = 0.0

    def bands(self) -> tuple[int, int]:
        """Return the number of tile rows and tile columns in the product."""
        return _ceil(self.height / self.block_size), _ceil(self.width / self.block_size)

    def tile_load(self, left_cells: float, right_cells: float) -> float:
        """Return the maximum cells a tile receives from bands of these sizes; only cells with a join match count."""
        from_left = _least(
            left_cells, right_cells * _least(self.longest_left, self.block_size)
        )
        return from_left + _least(
            right_cells, left_cells * _least(self.longest_right, self.block_size)
        )

    def layers(self, max_tile_cells: int) -> int:
        """Return the number of layers per tile, assuming cells are uniformly distributed over rows and columns."""
        rows, cols = (
            _greatest(1.0, extent / self.block_size)
            for extent in (self.height, self.width)
        )
        return _greatest(
            1,
            _ceil(
                self.tile_load(self.n_left / rows, self.n_right / cols) / max_tile_cells
            ),
        )

    def fits(self, max_tile_cells: int) -> bool:
        """Return whether a block is not oversized for the product and two blocks fit in one task."""
        is_size_useful = self.block_size < 2 * _greatest(self.height, self.width)
        return is_size_useful & (
            self.block_size * self.n_shipped <= max_tile_cells * self.n_strip_pairs
        )

    def has_thin_strips(self) -> bool:
        """Return whether most strips would contain a single cell.

        The pair count is only an estimate, so the term count must also be low.
        """
        max_terms = _THIN_TERMS_PER_CELL * (self.n_left + self.n_right)
        return self.n_terms <= _least(
            _THIN_TERMS_PER_PAIR * self.n_strip_pairs, max_terms
        )

    def _packing_work(self, cores: int) -> float:
        return (
            _PACKED_CELL_COST * self.n_left
            + _PACKED_CELL_COST * self.n_right
            + _PYTHON_STARTUP_COST_PER_CORE * cores
        )

    def pairing_work(self) -> float:
        """Estimate the cost of joining the strips and shuffling the pairs to their tiles."""
        return (
            _STRIP_PAIR_COST * self.n_strip_pairs
            + _TRANSFERRED_CELL_COST * self.n_shipped
        )

    def tile_work(self, max_tile_cells: int = MAX_TILE_CELLS) -> float:
        """Estimate the compute and output cost. The output is shuffled if tiles have multiple layers."""
        tile_area = _least(self.block_size, self.height) * _least(
            self.block_size, self.width
        )
        compute_cost = _least(
            _SPARSE_TERM_COST * self.n_terms,
            _DENSE_TERM_COST * self.n_strip_pairs * tile_area,
        )
        n_layers = self.layers(max_tile_cells)
        n_output_cells = _least(self.n_terms, self.height * self.width * n_layers)
        return compute_cost + n_output_cells * _if(
            n_layers > 1, 1.0, _UNPACKED_CELL_COST
        )

    def cost(self, cores: int, max_tile_cells: int) -> float:
        """Estimate the total cost of the block method, with a penalty when too few tiles leave cores idle."""
        n_tiles = math.prod(self.bands()) * self.layers(max_tile_cells)
        multiply_cost = self.tile_work(max_tile_cells) * _greatest(
            1, _TILES_PER_CORE / n_tiles * cores
        )
        return self._packing_work(cores) + self.pairing_work() + multiply_cost

    def preference(self, cores: int, max_tile_cells: int) -> tuple[float, int]:
        """Return a sort key that prefers the cheapest tiling that fits, or the smallest block size if none does.

        Larger blocks replicate fewer cells; smaller ones use more cores and need no final shuffle.
        """
        return (
            _if(self.fits(max_tile_cells), self.cost(cores, max_tile_cells), math.inf),
            self.block_size,
        )

    def is_lopsided(self) -> bool:
        return (
            _least(self.n_left, self.n_right)
            <= _greatest(self.n_left, self.n_right) / _SIZE_IMBALANCE_RATIO
        )

    def _can_broadcast(self) -> bool:
        return (
            _least(self.n_left, self.n_right) <= MAX_BROADCAST_CELLS
        ) & self.is_lopsided()

    def _termwise_cost(self, cores: int) -> float:
        """Estimate the cost of termwise multiplication in the JVM, where terms are shuffled unless combined map-side."""
        n_partial_sums = _least(self.n_terms, self.height * self.width * cores)
        n_shuffled = _if(
            self._can_broadcast(), _greatest(self.n_left, self.n_right), n_partial_sums
        )
        return _COMBINED_TERM_COST * self.n_terms + n_shuffled

    def suits_tiles(self, cores: int, max_tile_cells: int) -> bool:
        """Return whether tiled multiplication is cheaper than termwise multiplication."""
        return self.cost(cores, max_tile_cells) < self._termwise_cost(cores)

    def suits_bands(self, cores: int, max_tile_cells: int = MAX_TILE_CELLS) -> bool:
        """Return whether bands of whole rows are cheaper than both tiled and termwise multiplication.

        This is typical when cells are heavily reused but too scattered to fill strips.
        """
        banded_cost = self._packing_work(cores) + _BANDED_TERM_COST * self.n_terms
        return banded_cost < _least(
            self.cost(cores, max_tile_cells), self._termwise_cost(cores)
        )

    def best_method(self, cores: int, max_tile_cells: int) -> str:
        return _if(
            self._can_broadcast(),
            "broadcast",
            _if(self.suits_tiles(cores, max_tile_cells), "block", "naive"),
        )


class PlanRecommendation(NamedTuple):
    """The recommended ``method`` and ``tiling``, and whether tiled multiplication is cheaper than termwise."""

    method: str
    suits_tiles: bool
    tiling: Tiling


def recommend_plan(
    tilings: Sequence[Tiling], cores: int, max_tile_cells: int = MAX_TILE_CELLS
) -> PlanRecommendation:
    """Select the best of a product's ``tilings`` and its multiplication method for the given core count."""
    best = min(tilings, key=lambda tiling: tiling.preference(cores, max_tile_cells))
    return PlanRecommendation(
        best.best_method(cores, max_tile_cells),
        best.suits_tiles(cores, max_tile_cells),
        best,
    )
