"""Multiplication of large sparse and dense matrices stored as Spark DataFrames of cells."""

from matweave.operators.cells import as_cells, canonical, drop_zeros, transpose
from matweave.session import build_session, stage
from matweave.sources.generate import random_matrix, random_pair
from matweave.sources.text import Dialect, read_text, write_text

__all__ = [
    "Dialect",
    "as_cells",
    "build_session",
    "canonical",
    "drop_zeros",
    "random_matrix",
    "random_pair",
    "read_text",
    "stage",
    "transpose",
    "write_text",
]
