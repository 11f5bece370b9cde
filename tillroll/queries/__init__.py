"""Predefined queries over a data folder or store, each a function taking ``(spark, folder)``.

Additional parameters, such as a limit, user ID or row key, are optional.
Monetary values are returned as doubles. Queries that write data use scratch storage; call the job
directly to choose the output path. Queries expressible in SQL are followed by a constant with the
DuckDB equivalent, and the tests check that their results match.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_exported = func.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_exported and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "folder",
            ]:
                queries[name] = func
    return queries


def run_named_query(
    spark: SparkSession, folder: str, query_name: str, **kwargs: object
) -> DataFrame:
    """Run the named query with the given keyword arguments, without modifying ``folder``."""
    queries = discover_queries()
    if query_name not in queries:
        raise ValueError(
            f"there is no question {query_name!r}; choose from {', '.join(queries)}"
        )
    return queries[query_name](spark, folder, **kwargs)
