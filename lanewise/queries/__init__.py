"""Predefined queries over a folder of Parquet tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that write data take an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
The ``sql`` folder holds plain SQL reference implementations of most queries, which the tests compare against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanewise.queries import (
    catalog,
    deliveries,
    predictions,
    projects,
    reports,
    sequencing,
    storage,
    streams,
    transfers,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query in this package, keyed by name."""
    return {
        name: function
        for module in (
            reports,
            transfers,
            deliveries,
            catalog,
            storage,
            sequencing,
            projects,
            predictions,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
