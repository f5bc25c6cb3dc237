"""Predefined queries: functions that take a SparkSession and a directory of input tables.

Each query runs an operator or a full job with default settings and returns the result. Job
output is written to a new folder under `spark.checkpoint.dir`. The `sql` folder contains DuckDB
reference implementations of most queries, which the tests use to verify the results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import exploration, features, training

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public queries, keyed by name."""
    return {
        name: query
        for module in (
            features,
            training,
            exploration,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
