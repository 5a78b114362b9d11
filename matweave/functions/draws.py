"""Deterministic pseudorandom numbers generated by hashing a key.

``rand`` and ``randn`` depend on how rows are partitioned. These functions depend only on the key,
so results are reproducible across task retries and cluster sizes.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from matweave.functions.numeric import integer_divide

_FRACTION_BITS = 52


def choice(n: Column | int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom integer from 0 to ``n - 1``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(n))


def random_round_robin(
    n_buckets: Column | int, index: Column, *key_cols: Column | str
) -> Column:
    """Assign consecutive indices to buckets round-robin, starting each cycle at a random bucket.

    This stays balanced for small inputs (unlike ``choice``) and strided indices (unlike plain modulo).
    """
    return F.pmod(
        F.pmod(index, n_buckets)
        + choice(n_buckets, integer_divide(index, n_buckets), *key_cols),
        n_buckets,
    )


def uniform(*key_cols: Column | str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - _FRACTION_BITS)
    return (bits + 0.5) * 2.0**-_FRACTION_BITS


def normal(*key_cols: Column | str) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(*key_cols, F.lit(1))))
    return radius * F.cos(2.0 * math.pi * uniform(*key_cols, F.lit(2)))
