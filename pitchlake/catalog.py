"""All ready-made queries by name. Each takes a session and a folder of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "sources",
    "traffic",
    "extract",
    "reports",
    "streaming",
    "analytics",
    "models",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of one package's ``queries`` module."""
    module = import_module(f"pitchlake.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The queries of every package."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
