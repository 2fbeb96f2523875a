"""Catalog of named queries. Each takes a session and the table directory."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "jobs",
    "operators",
    "sources",
    "lookup",
    "quality",
    "analytics",
    "spatial",
    "matching",
    "models",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in a ``queries`` module, keyed by name."""
    modules = [import_module(f"platelens.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
