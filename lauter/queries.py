"""Query registry: every job is a function that takes a SparkSession and a data directory.

Each package defines its queries in its ``queries`` module. A query reads the input tables described
in ``lauter.sources.catalog``, writes only to the session's shared directory, and returns a
DataFrame.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "history",
    "quality",
    "reports",
    "maps",
    "matching",
    "learning",
    "streaming",
)


def get_query_registry() -> dict[str, Query]:
    """Return the queries of all packages, keyed by name."""
    modules = [
        importlib.import_module(f"lauter.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
