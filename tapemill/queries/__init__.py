"""Predefined queries over a folder of input tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that run a service or a job do so in a scratch directory and return its stored output. Each module has a
companion ``_sql`` module with reference implementations in plain DuckDB SQL, which the tests compare the queries to.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapemill.queries import (
    candles,
    delivery,
    ingestion,
    markets,
    models,
    monitoring,
    signals,
    trading,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            candles,
            signals,
            trading,
            delivery,
            monitoring,
            markets,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
