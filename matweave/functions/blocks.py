"""Conversion between a global index and its block index and offset. Supports negative indices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1000


def block_index(index: str, block_size: int | str) -> Column:
    """Return floor(index / block_size), exact beyond 2^53. ``block_size`` may be a column name."""
    return F.expr(f"{index} div {block_size} - if({index} % {block_size} < 0, 1, 0)")


def block_offset(index: str, block_size: int) -> Column:
    """Return the offset of an index within its block, from 0 to ``block_size - 1``."""
    return F.pmod(F.col(index), F.lit(block_size)).cast("int")


def global_index(block: Column, offset: Column, block_size: int) -> Column:
    """Return the global index for ``offset`` within ``block``."""
    # The lowest block starts below the 64-bit range, so index negative blocks from their end to avoid overflow.
    from_end = (block + 1) * block_size + (offset - block_size)
    return F.when(block < 0, from_end).otherwise(block * block_size + offset)
