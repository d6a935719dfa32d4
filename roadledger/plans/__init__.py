"""Named queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
scratch directory and return the data read back from it. Where a result can be expressed in SQL, an
adjacent ``*_SQL`` constant holds the DuckDB reference query, and the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir)`` functions by name, excluding the ``inputs`` module."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        if module.name == f"{__name__}.inputs":
            continue
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                queries[name] = function
    return queries
