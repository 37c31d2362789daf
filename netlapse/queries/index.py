"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from netlapse.queries import (
    audits,
    coverage,
    estimates,
    loading,
    metrics,
    models,
    outages,
    publishing,
    quality,
    streams,
)

_QUERY_MODULES = (
    publishing,
    loading,
    metrics,
    outages,
    streams,
    coverage,
    quality,
    audits,
    estimates,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
