"""Arithmetic helpers that handle NaN, infinities and the full 64-bit index range."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < float("inf")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Unlike ``/``, this is exact beyond 2^53."""
    return F.call_function("div", dividend, F.lit(divisor))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def size_from_max_index(max_index: Column) -> Column:
    """Return the length of a 0-based axis ending at ``max_index``, or null on 64-bit overflow."""
    return F.try_add(max_index, F.lit(1))
