"""Discover the built-in queries and look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matweave import queries

_SUPPORT_MODULES = {"catalog", "dataset", "sql"}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = {
        module.name for module in pkgutil.iter_modules(queries.__path__)
    } - _SUPPORT_MODULES
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}")
        for name in sorted(module_names)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(all_queries()[name]), f"{name.upper()}_SQL", None)
