"""Iterative solvers built on matrix multiplication: graph algorithms, regression and factorization.

Inputs must be finite; use ``operators.cells.filter_finite_cells`` to drop non-finite values.
"""
