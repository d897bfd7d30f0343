"""Registry of the built-in analyses."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmesh.queries import (
    files,
    jobs,
    legs,
    matrices,
    models,
    reports,
    streams,
    zones,
    zoning,
)


def list_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            matrices,
            legs,
            files,
            zones,
            zoning,
            reports,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
