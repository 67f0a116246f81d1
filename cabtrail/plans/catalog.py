"""Registry of named queries: the public functions of the modules in this package."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabtrail.plans import (
    exports,
    ingest,
    learning,
    passengers,
    places,
    quality,
    stores,
    streams,
    traffic,
    trajectories,
)

MODULES = (
    ingest,
    stores,
    exports,
    streams,
    quality,
    places,
    trajectories,
    traffic,
    passengers,
    learning,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
