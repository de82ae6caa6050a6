"""Catalog of built-in queries: public functions in `queries` modules whose first parameters are `spark, data_dir`."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "models",
    "quality",
    "runlog",
    "analytics",
    "streaming",
    "learning",
)


def get_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries in the given packages (all by default), keyed by function name."""
    modules = (
        import_module(f"tallyhouse.{package}.queries")
        for package in packages or PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
