"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stancetide.plans import (
    audience,
    collection,
    dashboard,
    hourly,
    labels,
    learning,
    messages,
    streams,
    threads,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    collection,
    messages,
    labels,
    hourly,
    streams,
    dashboard,
    audience,
    words,
    threads,
    learning,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
