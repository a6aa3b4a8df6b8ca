"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "loading",
    "changes",
    "quality",
    "maintenance",
    "catalog",
    "derived",
    "reports",
    "analytics",
    "network",
    "streaming",
    "sketches",
    "models",
)


def ready_made_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module. Each takes (spark, data_dir)."""
    modules = (import_module(f"peerlake.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
