"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertide.queries import (
    database,
    estimates,
    loads,
    log,
    lookups,
    metrics,
    quality,
    recovery,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    database,
    estimates,
    loads,
    log,
    lookups,
    metrics,
    quality,
    recovery,
    reports,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
