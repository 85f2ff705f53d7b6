"""Every ready-made query by name. Each takes a session and a folder of Parquet tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "streaming",
    "charts",
    "quality",
    "messages",
    "snapshots",
    "indexes",
    "monitoring",
    "films",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """The public functions that the `queries` module of each package defines."""
    modules = [
        import_module(f"recordflow.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
