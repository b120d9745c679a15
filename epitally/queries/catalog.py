"""Query discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epitally.queries import (
    curves,
    estimates,
    ingest,
    maintenance,
    maps,
    quality,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            serving,
            maintenance,
            quality,
            curves,
            maps,
            streams,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
