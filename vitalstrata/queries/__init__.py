"""Predefined queries. Each takes a SparkSession and an input folder, and returns a DataFrame.

Queries that write tables use a new lake in the session's checkpoint directory. To persist a lake across
runs, call the underlying jobs directly or use the CLI.

The `*_sql` modules contain independent reference implementations in DuckDB SQL, used by the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

_MODULES = ("loads", "layers", "operations", "analyses", "streams", "models")


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_queries() -> dict[str, str]:
    """Return the reference SQL of each query that has one, looked up by uppercase name in the matching `*_sql` module."""
    statements = {}
    for name, function in get_queries().items():
        sql_module_name = f"{function.__module__}_sql"
        if find_spec(sql_module_name) and (
            statement := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            statements[name] = statement
    return statements
