"""Query registry. A query is a function that takes a Spark session and a directory of raw inputs."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.tables import store

_QUERY_PACKAGES = (
    "cleaning",
    "warehouse",
    "quality",
    "reports",
    "changes",
    "network",
    "models",
    "plans",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"reelmart.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    raw_location: str,
    report_location: str | None = None,
) -> DataFrame:
    """Run a query directly on the raw inputs and save the result if ``report_location`` is given."""
    result = discover_queries()[name](spark, raw_location)
    return store(result, report_location, name) if report_location else result
