"""Named queries: each takes a SparkSession and a data directory and runs one job with its defaults.

Queries that write output use a new path under ``spark.checkpoint.dir`` and return the written data.
To customize the settings or output directory, call the underlying operator or job directly.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from backtrail.queries import (
    activity,
    cohorts,
    decisions,
    estimates,
    predictions,
    results,
    signals,
    streams,
    text,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    results,
    text,
    cohorts,
    decisions,
    activity,
    signals,
    upkeep,
    streams,
    estimates,
    predictions,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
