"""Discover queries and look up their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, util

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "readings",
    "stations",
    "building",
    "upkeep",
    "quality",
    "climate",
    "features",
    "models",
    "scores",
    "live",
    "streams",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the topic modules that take `(spark, folder)`, keyed by name."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "folder"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if its result is approximate or depends on a fitted model."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if util.find_spec(module_name)
        else None
    )
