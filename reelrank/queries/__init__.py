"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the site's tables as ``<name>.parquet`` and is never written to. Queries that run
a job use a temporary store under ``spark.checkpoint.dir`` and return the job's output.

Each ``*_sql`` module provides DuckDB reference SQL for the module of the same name, used by the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.queries import (
    browsing,
    maintenance,
    replay,
    search,
    streams,
)

MODULES = (
    browsing,
    maintenance,
    search,
    replay,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by name. Every public function defined in one of ``MODULES`` is a query."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
