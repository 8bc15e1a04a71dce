"""Catalog of named queries: all ``query_<name>(spark, data_dir)`` functions over loads, tasks and metrics."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("eventlog", "ingest", "metrics", "models", "plans", "reports", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return a mapping of query names to query functions, sorted by name."""
    queries = {}
    for package in (
        importlib.import_module(f"{__package__}.{name}") for name in _PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name)).items()
            queries |= {
                name.removeprefix("query_"): value
                for name, value in members
                if name.startswith("query_")
            }
    return dict(sorted(queries.items()))
